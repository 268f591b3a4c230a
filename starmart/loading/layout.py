"""Partition layout for tables that are updated by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BLOCK = "key_block"
ID_RANGE_BITS = 20
KEY_BLOCKS = 4096


def with_key_block(df: DataFrame, key: str) -> DataFrame:
    """Add the partition column derived from an integer id.

    Each range of about a million consecutive ids shares a block, so a batch of recent ids rewrites
    only a few partitions, whereas hash partitioning would touch them all. Block numbers wrap
    around, which caps the partition count for sparse ids.
    """
    block = F.pmod(
        F.shiftright(F.col(key).cast("bigint"), ID_RANGE_BITS), F.lit(KEY_BLOCKS)
    )
    return df.withColumn(KEY_BLOCK, block.cast("int"))

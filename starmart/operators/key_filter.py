"""Bloom filter for pre-filtering a large table by a key set of any size before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.scratch import materialize

NUM_BUCKETS = 2**20


class KeyBloomFilter:
    """Blocked Bloom filter over a set of keys. Null is treated as a valid key.

    Each key sets three bits in one of `NUM_BUCKETS` buckets, which bounds the broadcast size. The
    false positive rate grows as buckets fill, but rows with the same key get the same result.
    """

    def __init__(self, keys: DataFrame):
        self._types = [field.dataType for field in keys.schema]
        bucket, mask = self._place(keys.columns)
        bitmaps_df = keys.groupBy(bucket.alias("_slot")).agg(
            F.bit_or(mask).alias("_marks")
        )
        self._marks = F.broadcast(materialize(bitmaps_df))

    def passed(self, df: DataFrame, *cols: str) -> DataFrame:
        """Return all rows whose key in `cols` is in the key set, plus any false positives."""
        return df.join(self._marks, self._is_marked(cols), "left_semi")

    def refused(self, df: DataFrame, *cols: str) -> DataFrame:
        """Return the rows excluded by `passed`, whose keys are definitely not in the key set."""
        return df.join(self._marks, self._is_marked(cols), "left_anti")

    def _is_marked(self, cols: Sequence[str]) -> Column:
        bucket, mask = self._place(cols)
        return (bucket == F.col("_slot")) & (F.col("_marks").bitwiseAND(mask) == mask)

    def _place(self, cols: Sequence[str]) -> tuple[Column, Column]:
        typed_cols = (
            F.col(c).try_cast(dtype) for c, dtype in zip(cols, self._types, strict=True)
        )
        key_hash = F.xxhash64(*typed_cols)
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in (32, 40, 48)
        )
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", one, position) for position in positions
        )
        return key_hash.bitwiseAND(NUM_BUCKETS - 1), bit1.bitwiseOR(bit2).bitwiseOR(
            bit3
        )

"""Build fact tables. Every step preserves the row count: unresolved keys map to Unknown.

The joins use no hints. Spark broadcasts a dimension if its measured size is small enough;
otherwise it shuffles and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators.dimensions import UNKNOWN_KEY


def look_up_surrogate_key(
    df: DataFrame,
    foreign_key: str,
    dim_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Add the surrogate key of the dimension member whose natural key matches `foreign_key`."""
    keys_df = dim_df.select(F.col(natural_key).alias("_member"), surrogate_key)
    joined_df = df.join(keys_df, F.col(foreign_key) == F.col("_member"), "left")
    return joined_df.drop("_member").fillna({surrogate_key: UNKNOWN_KEY})


def add_date_keys(df: DataFrame, date_columns: Mapping[str, str]) -> DataFrame:
    """Add a yyyymmdd calendar key for each date; `date_columns` maps key names to date columns."""
    return df.withColumns(
        {
            key: F.coalesce(date_key(col), F.lit(UNKNOWN_KEY))
            for key, col in date_columns.items()
        }
    )


def attach_header(
    lines_df: DataFrame,
    foreign_key: str,
    headers_df: DataFrame,
    header_id: str,
    keys: Sequence[str],
) -> DataFrame:
    """Left join header columns to each line; lines without a header get Unknown for `keys`."""
    headers_df = headers_df.withColumnRenamed(header_id, "_header")
    joined_df = lines_df.join(
        headers_df, F.col(foreign_key) == F.col("_header"), "left"
    )
    return joined_df.drop("_header").fillna(UNKNOWN_KEY, list(keys))

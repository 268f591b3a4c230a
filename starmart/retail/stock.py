"""Stock levels derived from inventory counts, which are point-in-time snapshots, not movements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import Grain
from starmart.operators.cleaning import keep_last
from starmart.operators.periods import PERIOD, forward_fill, period_span
from starmart.sources.database import Database

SHELF_KEY = ["store_id", "product_id"]
_COUNT_SORT_COLUMNS = ["counted_at", "count_id"]


def latest_counts(source: Database) -> DataFrame:
    """Return the latest `quantity` and its `count_date` for each store and product."""
    return keep_last(_get_valid_counts(source), SHELF_KEY, _COUNT_SORT_COLUMNS).drop(
        *_COUNT_SORT_COLUMNS
    )


def closing_levels(source: Database, grain: Grain, period_end_col: str) -> DataFrame:
    """Return period-end `quantity` per store and product, forward-filled since its first count."""
    counts_df = _get_valid_counts(source).withColumn(PERIOD, grain.number("count_date"))
    closing_df = keep_last(counts_df, [*SHELF_KEY, PERIOD], _COUNT_SORT_COLUMNS).drop(
        *_COUNT_SORT_COLUMNS
    )
    filled_df = forward_fill(
        closing_df, SHELF_KEY, period_span(counts_df, "count_date", grain)["last"]
    )
    return filled_df.withColumn(period_end_col, grain.last_day(F.col(PERIOD))).drop(
        PERIOD
    )


def _get_valid_counts(source: Database) -> DataFrame:
    counts_df = source["stock_counts"].where(F.col("quantity").isNotNull())
    return counts_df.withColumn("count_date", F.to_date("counted_at"))

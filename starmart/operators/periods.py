"""Gap filling and as-of lookups for sparse time series.

Each window operates on at most one row per series and period number (see `Grain`), so its size
is bounded by the number of periods, regardless of the source row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import Grain
from starmart.operators.frames import alias_columns, union_all
from starmart.operators.windows import GroupWindows

PERIOD = "period"


def period_span(df: DataFrame, date_col: Column | str, grain: Grain) -> Column:
    """Return a scalar subquery with the `first` and `last` period of a date column."""
    first = grain.number(F.min(date_col))
    last = grain.number(F.max(date_col))
    return df.agg(F.struct(first.alias("first"), last.alias("last"))).scalar()


def forward_fill(df: DataFrame, keys: Sequence[str], last: Column) -> DataFrame:
    """Forward-fill the missing periods in each series through period `last`."""
    return _expand_periods(df, keys, F.col(PERIOD), last).drop("_own_period")


def fill_gaps(
    df: DataFrame, keys: Sequence[str], first: Column, last: Column
) -> DataFrame:
    """Return a row per series and period from `first` to `last`, with nulls for missing periods."""
    is_original = F.col(PERIOD) == F.col("_own_period")
    value_cols = [name for name in df.columns if name not in (*keys, PERIOD)]
    expanded_df = _expand_periods(df, keys, first, last)
    original_values = {name: F.when(is_original, F.col(name)) for name in value_cols}
    return expanded_df.select(*keys, PERIOD, *alias_columns(original_values))


@dataclass(frozen=True)
class LevelInterval:
    """Interval [`start`, `end`) in which a row adds `size` to a level. Null `end` is open-ended."""

    start: Column
    end: Column
    size: Column


def levels_over_time(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, LevelInterval],
    span: Column,
) -> DataFrame:
    """Compute each level (the sum over active intervals) for every period in `span`.

    Each interval emits a positive and a negative delta instead of one row per period, and deltas
    are pre-aggregated before the shuffle. No interval may start before `span`.
    """
    size_cols = {
        f"_{name}": F.when(level.end <= level.start, 0).otherwise(level.size)
        for name, level in levels.items()
    }
    sizes_df = df.withColumns(size_cols)
    null_cols = {
        name: F.lit(None).cast(sizes_df.schema[f"_{name}"].dataType) for name in levels
    }
    deltas = [
        F.struct(period.alias(PERIOD), *alias_columns({**null_cols, name: delta}))
        for name, level in levels.items()
        for period, delta in (
            (level.start, F.col(f"_{name}")),
            (level.end, -F.col(f"_{name}")),
        )
    ]
    changes_df = (
        sizes_df.select(*keys, F.inline(F.array(*deltas)))
        .where(F.col(PERIOD).isNotNull())
        .groupBy(*keys, PERIOD)
        .agg(*(F.sum(name).alias(name) for name in levels))
    )
    dense_df = fill_gaps(changes_df, keys, span["first"], span["last"])
    return GroupWindows(keys).running(
        dense_df, [PERIOD], {name: F.col(name) for name in levels}
    )


def value_as_of(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the latest `value` for each row's series as of the row's period (inclusive).

    Rows and changes are unioned and sorted to avoid join fan-out. Null values are ignored; wrap
    the value in a struct if null is meaningful.
    """
    timeline_df = union_all([df.withColumn("_is_row", F.lit(True)), changes_df])
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(PERIOD, F.col("_is_row").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_value = F.last(value, ignorenulls=True).over(running_window)
    return timeline_df.withColumn(value, latest_value).where("_is_row").drop("_is_row")


def _expand_periods(
    df: DataFrame, keys: Sequence[str], first: Column, last: Column
) -> DataFrame:
    """Explode each row into one per period until the next row, starting each series at `first`."""
    window = Window.partitionBy(*keys).orderBy(PERIOD)
    row_start = F.when(F.lag(PERIOD).over(window).isNotNull(), F.col(PERIOD))
    bounds_df = df.withColumns({"_first": first, "_last": last}).withColumns(
        {
            "_first": F.greatest(row_start, "_first"),
            "_last": F.least(F.lead(PERIOD).over(window) - 1, "_last"),
        }
    )
    periods = F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last"))
    return (
        bounds_df.withColumnRenamed(PERIOD, "_own_period")
        .withColumn(PERIOD, F.explode(periods))
        .drop("_first", "_last")
    )

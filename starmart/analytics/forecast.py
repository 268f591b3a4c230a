"""Daily forecasts for many count series that share a calendar.

    count = level * growth * weekday index * day-of-year index + one-off events

The level is each series' mean over its last year. Growth and seasonal indices are pooled across
all series, since a single series is too noisy to estimate them. Each index is a ratio of exact
sums, shrunk towards 1 where data is sparse, so the result is finite and deterministic. A spike
that does not recur around the same date in another year, such as a misdated import, is treated as
a one-off and excluded from the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DAY
from starmart.functions.numbers import or_zero, ratio
from starmart.operators.frames import with_global_aggregates
from starmart.operators.periods import PERIOD, fill_gaps
from starmart.scratch import materialize

YEAR_DAYS = 365
# A day's seasonal index is estimated from this many days on either side of it.
SEASON_RADIUS_DAYS = 7
# Pseudocount added to both the actual and expected totals to shrink each index towards 1.
PRIOR_EVENTS = 20
# A single date, such as a holiday or an annual promotion, gets its own index only if it
# deviates from its seasonal expectation by more than this many standard deviations.
SPECIAL_DAY_SIGMAS = 4
# A spike is a count above SPIKE_FACTOR * (its year's 90th percentile + 1). It is recurring if
# another year has one within REPEAT_REACH days of its date, which covers sales on a fixed weekday.
SPIKE_FACTOR, REPEAT_REACH = 5, 7

_DECIMAL_TYPE = "decimal(28,9)"


def forecast_counts(
    events_df: DataFrame, series: str, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the daily `forecast` from `start_date` through `end_date`, fitted on earlier events.

    Series with no events before `start_date` are omitted.
    """
    start = DAY.number(F.lit(start_date))
    history = build_daily_history(events_df, series, date_col, start_date)

    comparable_count = F.when(F.col("days_known") >= 2 * YEAR_DAYS, F.col("regular"))
    last_year_total, prior_year_total = (
        or_zero(F.sum(F.when(F.col("age") == age, comparable_count))) for age in (0, 1)
    )
    levels_df = history.where(F.col(PERIOD) == start - 1).select(series, "level")
    horizon_df = (
        with_global_aggregates(
            levels_df,
            history,
            growth=_smoothed_index(last_year_total, prior_year_total),
        )
        .withColumn(PERIOD, F.explode(F.sequence(start, DAY.number(F.lit(end_date)))))
        .withColumns(_seasonal_keys())
        .transform(_with_seasonal_indices, history)
    )
    forecast = F.expr("level * growth * by_week * by_year").alias("forecast")
    return horizon_df.select(
        series, DAY.first_day(F.col(PERIOD)).alias(date_col), forecast
    )


def build_daily_history(
    events_df: DataFrame, series: str, date_col: str, cutoff_date: date
) -> DataFrame:
    """Return daily `regular` and `one_off` counts and `level` per series, before `cutoff_date`.

    Each series is gap-filled from its first day. `age` counts years back from the cutoff, and
    `level` is the mean for that year. The mean of a partial oldest year would be seasonally biased,
    so it is adjusted using the indices from the other years.
    """
    start = DAY.number(F.lit(cutoff_date))
    year_window = Window.partitionBy(series, "age")
    sparse_df = (
        events_df.where(F.col(date_col) < cutoff_date)
        .groupBy(series, DAY.number(date_col).alias(PERIOD))
        .count()
    )
    days = materialize(
        fill_gaps(sparse_df, [series], F.col(PERIOD), start - 1)
        .fillna({"count": 0})
        .withColumn("age", F.floor((start - 1 - F.col(PERIOD)) / YEAR_DAYS))
        .withColumns(_seasonal_keys())
        .transform(_separate_one_off_events, series, start)
        .withColumn("level", F.avg("regular").over(year_window).cast(_DECIMAL_TYPE))
    )
    is_partial_year = (F.col("age") > 0) & (
        (F.col("age") + 1) * YEAR_DAYS > F.col("days_known")
    )
    mean_index = F.avg(F.expr("by_week * by_year").cast(_DECIMAL_TYPE)).over(
        year_window
    )
    level = F.when(
        is_partial_year, ratio("level", mean_index).cast(_DECIMAL_TYPE)
    ).otherwise(F.col("level"))
    adjusted_df = _with_seasonal_indices(days, days.where(~is_partial_year)).withColumn(
        "level", level
    )
    return materialize(adjusted_df.select(*days.columns))


def _separate_one_off_events(days: DataFrame, series: str, start: Column) -> DataFrame:
    series_window = Window.partitionBy(series)
    year_window = Window.partitionBy(series, "age")
    count, period = F.col("count"), F.col(PERIOD)
    is_spike = count > SPIKE_FACTOR * (F.percentile(count, 0.9).over(year_window) + 1)

    def is_annual_recurrence(spike_period: Column) -> Column:
        shifted_gap = F.abs(spike_period - period) + REPEAT_REACH
        return (shifted_gap >= YEAR_DAYS) & (
            shifted_gap % YEAR_DAYS <= 2 * REPEAT_REACH
        )

    is_one_off = F.col("is_spike") & ~F.exists("spikes", is_annual_recurrence)
    median_count = F.round(F.median(count).over(year_window)).cast("bigint")
    return (
        days.withColumns({"is_spike": is_spike, "usual": median_count})
        .withColumn(
            "spikes",
            F.collect_list(F.when(F.col("is_spike"), period)).over(series_window),
        )
        .withColumn("days_known", start - F.min(period).over(series_window))
        .withColumn("regular", F.when(is_one_off, F.col("usual")).otherwise(count))
        .withColumn("one_off", count - F.col("regular"))
        .withColumn("is_ordinary", ~F.col("is_spike") | is_one_off)
        .drop("count", "is_spike", "usual", "spikes")
    )


def _with_seasonal_indices(days: DataFrame, history: DataFrame) -> DataFrame:
    """Add the seasonal indices `by_week` and `by_year`, estimated from `history`.

    An annual spike affects only its own date and is excluded from the weekday and season estimates.
    """
    weekday_index = _smoothed_index(
        _sum_ordinary_days("regular"), _sum_ordinary_days("level")
    ).alias("by_week")
    weekdays_df = materialize(history.groupBy("weekday").agg(weekday_index))
    return (
        days.join(weekdays_df, "weekday", "left")
        .join(
            _day_of_year_indices(history.join(weekdays_df, "weekday")),
            "day_of_year",
            "left",
        )
        .fillna(1.0, ["by_week", "by_year"])
    )


def _day_of_year_indices(history: DataFrame) -> DataFrame:
    history = history.withColumn(
        "expected", F.expr("level * by_week").cast(_DECIMAL_TYPE)
    )
    totals_df = history.groupBy(F.col("day_of_year").alias("observed_on")).agg(
        F.sum("regular").alias("actual"),
        F.sum("expected").alias("expected"),
        _sum_ordinary_days("regular").alias("ordinary_actual"),
        _sum_ordinary_days("expected").alias("ordinary_expected"),
    )
    offset = F.col("offset")
    smoothed_df = (
        totals_df.withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(-SEASON_RADIUS_DAYS), F.lit(SEASON_RADIUS_DAYS))
            ),
        )
        .groupBy(F.pmod(F.col("observed_on") + offset, F.lit(366)).alias("day_of_year"))
        .agg(
            _smoothed_index(F.sum("ordinary_actual"), F.sum("ordinary_expected")).alias(
                "season"
            ),
            F.sum(F.when(offset == 0, F.col("actual"))).alias("actual"),
            F.sum(F.when(offset == 0, F.col("expected"))).alias("expected"),
        )
    )
    seasonal_expected = F.col("expected") * F.col("season")
    is_special_day = F.abs(
        F.col("actual") - seasonal_expected
    ) > SPECIAL_DAY_SIGMAS * F.sqrt(seasonal_expected)
    special_day_index = F.when(
        is_special_day, _smoothed_index(F.col("actual"), seasonal_expected, prior=1)
    ).otherwise(1.0)
    return smoothed_df.select(
        "day_of_year", (F.col("season") * special_day_index).alias("by_year")
    )


def _seasonal_keys() -> dict[str, Column]:
    """Return weekday and day-of-year keys, using a leap year so that dates align across years."""
    day = DAY.first_day(F.col(PERIOD))
    leap_year_date = F.make_date(F.lit(2000), F.month(day), F.dayofmonth(day))
    return {"weekday": F.weekday(day), "day_of_year": F.dayofyear(leap_year_date) - 1}


def _sum_ordinary_days(value_col: str) -> Column:
    return or_zero(F.sum(F.when(F.col("is_ordinary"), F.col(value_col))))


def _smoothed_index(
    actual: Column, expected: Column, prior: int = PRIOR_EVENTS
) -> Column:
    return (actual + prior).cast("double") / (expected + prior).cast("double")

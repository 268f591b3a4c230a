"""Active member counts and cohort retention over time.

Events are first aggregated to one row per member and period. This limits skew, as a member's
window partition never has more rows than the calendar has periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DAY, MONTH
from starmart.functions.numbers import or_zero, ratio
from starmart.operators.periods import (
    PERIOD,
    LevelInterval,
    fill_gaps,
    levels_over_time,
    period_span,
)


def rolling_activity(
    events_df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    date_col: str,
    window_days: int,
) -> DataFrame:
    """Count `events` and exact distinct `members` per group and day over the last `window_days`.

    Each visit marks its member as active until it leaves the window or the member's next visit.
    A member's intervals never overlap, so the distinct count reduces to a running sum.
    """
    dated_df = events_df.where(F.col(date_col).isNotNull())
    visits_df = dated_df.groupBy(
        *group_cols, member_col, DAY.number(date_col).alias(PERIOD)
    ).count()
    period = F.col(PERIOD)
    next_visit = F.lead(PERIOD).over(
        Window.partitionBy(*group_cols, member_col).orderBy(PERIOD)
    )
    intervals = {
        "events": LevelInterval(period, period + window_days, F.col("count")),
        "members": LevelInterval(
            period, F.col("_until"), F.col(member_col).isNotNull().cast("int")
        ),
    }
    visits_df = visits_df.withColumn(
        "_until", F.least(next_visit, period + window_days)
    )
    counts_df = levels_over_time(
        visits_df, group_cols, intervals, period_span(dated_df, date_col, DAY)
    )
    return counts_df.select(
        *group_cols, DAY.first_day(period).alias(date_col), "events", "members"
    )


def cohort_retention(events_df: DataFrame, member_col: str, date_col: str) -> DataFrame:
    """Compute monthly `active` counts and retention for cohorts defined by first active month."""
    events_df = events_df.dropna(subset=[member_col, date_col])
    member_months_df = events_df.select(
        member_col, MONTH.number(date_col).alias(PERIOD)
    ).distinct()
    cohort = F.col("cohort")
    sparse_df = (
        member_months_df.withColumn(
            "cohort", F.min(PERIOD).over(Window.partitionBy(member_col))
        )
        .groupBy("cohort", PERIOD)
        .agg(F.count("*").alias("active"))
    )
    dense_df = fill_gaps(
        sparse_df, ["cohort"], cohort, period_span(events_df, date_col, MONTH)["last"]
    )
    return dense_df.select(
        MONTH.first_day(cohort).alias("cohort_month"),
        (F.col(PERIOD) - cohort).alias("months_since"),
        F.max("active").over(Window.partitionBy("cohort")).alias("cohort_size"),
        or_zero("active").alias("active"),
    ).withColumn("retention", ratio("active", "cohort_size"))

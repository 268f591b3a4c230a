"""Anomaly detection for daily measures, with attribution of each anomaly to segments."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DAY
from starmart.functions.numbers import amount, or_zero, ratio
from starmart.functions.text import UNKNOWN_CODE
from starmart.operators.frames import union_all, with_global_aggregates
from starmart.operators.periods import PERIOD
from starmart.scratch import materialize

# A day is compared with the same weekday in this many weeks before and after it.
BASELINE_WEEKS = 4
# Scale factors from median and mean absolute deviation to standard deviation, assuming normality.
SIGMA_PER_MEDIAN_DEVIATION = 1.4826
SIGMA_PER_MEAN_DEVIATION = 1.2533
# Multiplier applied to a segment's score once per attribute, so that simpler segments are preferred.
DETAIL_DISCOUNT = 0.9
ALL_SEGMENTS = "across the board"
OTHER_SEGMENTS = "everything else"


def detect_anomalous_days(
    daily_df: DataFrame, date_col: str, value_col: str, threshold: float = 3.0
) -> DataFrame:
    """Return the days whose robust z-score (`score`) is at least `threshold` in absolute value.

    `daily_df` has one row per day with a value; gaps count as 0. A square-root transform stabilizes
    the variance across seasons, and medians prevent one outlier from masking another. The
    `baseline` column lists each day's comparison days, excluding those that are also anomalous.
    """
    daily_df = materialize(daily_df)
    series_df = daily_df.select(DAY.number(date_col).alias(PERIOD), value_col)
    calendar_df = series_df.agg(
        F.explode(F.sequence(F.min(PERIOD), F.max(PERIOD))).alias(PERIOD)
    )
    signed_sqrt = F.signum(or_zero(value_col)) * F.sqrt(F.abs(or_zero(value_col)))
    baseline_window = (
        Window.partitionBy(F.pmod(PERIOD, F.lit(7)))
        .orderBy(PERIOD)
        .rowsBetween(-BASELINE_WEEKS, BASELINE_WEEKS)
    )
    sorted_values = F.sort_array(F.collect_list(signed_sqrt).over(baseline_window))
    deviations_df = materialize(
        calendar_df.join(series_df, PERIOD, "left")
        .withColumn("around", sorted_values)
        .withColumn(
            "departure", signed_sqrt - F.expr("around[CAST(size(around) / 2 AS int)]")
        )
    )
    abs_deviation = F.abs("departure")
    sigma = F.coalesce(
        F.nullifzero(F.median(abs_deviation)) * SIGMA_PER_MEDIAN_DEVIATION,
        F.avg(abs_deviation) * SIGMA_PER_MEAN_DEVIATION,
    )
    is_anomalous = F.abs("score") >= threshold
    return (
        with_global_aggregates(deviations_df, deviations_df, sigma=sigma)
        .withColumn("score", ratio("departure", "sigma"))
        .withColumn(
            "baseline",
            F.collect_list(F.when(~is_anomalous, _period_date())).over(baseline_window),
        )
        .where(is_anomalous & (F.size("baseline") > 0))
        .select(_period_date().alias(date_col), "score", "baseline")
    )


def explain_anomalies(
    df: DataFrame,
    anomalies_df: DataFrame,
    date_col: str,
    value_col: str,
    attributes: Sequence[str],
    name_lookups: Mapping[str, DataFrame] | None = None,
    max_attributes: int = 3,
    min_segment_score: float = 0.1,
) -> DataFrame:
    """Attribute the total change on each day from `detect_anomalous_days` to segments.

    A segment has up to `max_attributes` attributes. It is scored by how far its share of the day's
    change exceeds its share of the baseline. Every segment scoring at least `min_segment_score` is
    reported as a reason, unless it is a subset, superset or equivalent of a higher-ranked one. Each
    row is assigned to its highest-ranked matching reason, and a final catch-all covers the
    remainder, so the shares sum to 1.

    `name_lookups` maps id attributes to lookup tables of id and display name.
    """
    anomalies_df = materialize(anomalies_df)
    cells_df = materialize(
        _aggregate_actual_and_baseline(
            df, anomalies_df, date_col, value_col, attributes
        )
    )
    segment_cells_df = cells_df.withColumn(
        "terms", F.explode(_enumerate_segments(attributes, max_attributes))
    )
    sum_exprs = [amount(F.sum(name)).alias(name) for name in ("actual", "usual")]
    daily_totals_df = materialize(
        cells_df.groupBy(date_col)
        .agg(*sum_exprs)
        .toDF(date_col, "day_actual", "day_usual")
        .join(anomalies_df, date_col)
    )

    def with_explained_share(segments_df: DataFrame) -> DataFrame:
        # Broadcast the totals, which have at most one row per calendar day. Shuffling by day would
        # send all of a busy day's segments to one task before the top ones are selected.
        expected_cols = {
            f"{prefix}expected": ratio(f"{prefix}usual", F.size("baseline"))
            for prefix in ("", "day_")
        }
        share = ratio(F.expr("actual - expected"), F.expr("day_actual - day_expected"))
        joined_df = segments_df.join(
            F.broadcast(daily_totals_df), date_col
        ).withColumns(expected_cols)
        return joined_df.withColumn("explained_share", share)

    excess_share = F.col("explained_share") - or_zero(ratio("expected", "day_expected"))
    segment_score = excess_share * F.pow(DETAIL_DISCOUNT, F.size("terms"))
    candidates_df = with_explained_share(
        segment_cells_df.groupBy(date_col, "terms").agg(*sum_exprs)
    ).withColumn("merit", segment_score)
    reasons_df = materialize(
        _drop_redundant_segments(
            candidates_df.where(F.col("merit") >= min_segment_score), date_col
        )
    )

    matches_df = segment_cells_df.join(reasons_df, [date_col, "terms"]).withColumn(
        "reason", F.struct("rank", "terms")
    )
    attributed_df = (
        union_all([cells_df, matches_df])
        .groupBy(*cells_df.columns)
        .agg(F.min("reason").alias("reason"))
        .groupBy(
            date_col,
            F.col("reason.rank").alias("rank"),
            F.col("reason.terms").alias("terms"),
        )
        .agg(*sum_exprs)
    )
    rank_window = Window.partitionBy(date_col).orderBy(F.asc_nulls_last("rank"))
    remainder_label = F.when(F.col("reason_no") == 1, ALL_SEGMENTS).otherwise(
        OTHER_SEGMENTS
    )
    return (
        with_explained_share(attributed_df)
        .join(_format_segment_labels(reasons_df, name_lookups or {}), "terms", "left")
        .withColumn("reason_no", F.row_number().over(rank_window))
        .select(
            *(date_col, "day_actual", "day_expected", "score", "reason_no"),
            F.coalesce("caption", remainder_label).alias("segment"),
            F.col("actual").alias("segment_actual"),
            F.col("expected").alias("segment_expected"),
            "explained_share",
        )
    )


def _period_date() -> Column:
    return DAY.first_day(F.col(PERIOD))


def _aggregate_actual_and_baseline(
    df: DataFrame,
    anomalies_df: DataFrame,
    date_col: str,
    value_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Sum the actual and baseline values, grouped by anomalous day and all attributes."""
    comparison_dates_df = anomalies_df.select(
        F.col(date_col).alias("_unusual"),
        F.explode(F.array_append("baseline", F.col(date_col))).alias(date_col),
    )
    # Collect at most one value per calendar day, so the filter is pushed down ahead of any join.
    required_dates = [
        row[date_col]
        for row in comparison_dates_df.select(date_col).distinct().collect()
    ]
    is_anomaly_date = F.col(date_col) == F.col("_unusual")
    return (
        df.where(F.col(date_col).isin(required_dates))
        .join(comparison_dates_df, date_col)
        .groupBy(F.col("_unusual"), *attributes)
        .agg(
            F.sum(F.when(is_anomaly_date, F.col(value_col))).alias("actual"),
            F.sum(F.when(~is_anomaly_date, F.col(value_col))).alias("usual"),
        )
        .withColumnRenamed("_unusual", date_col)
    )


def _enumerate_segments(attributes: Sequence[str], max_attributes: int) -> Column:
    """Return all segments that a row belongs to, each as an array of attribute-value terms."""
    terms = [
        F.struct(
            F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")
        )
        for name in attributes
    ]
    sizes = range(1, max_attributes + 1)
    return F.array(
        *(F.array(*subset) for size in sizes for subset in combinations(terms, size))
    )


def _drop_redundant_segments(candidates_df: DataFrame, date_col: str) -> DataFrame:
    rank_window = Window.partitionBy(date_col).orderBy(F.desc("merit"), "terms")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    higher_ranked = F.collect_list(F.struct("terms", "actual", "expected")).over(
        preceding_window
    )

    def is_redundant_with(other: Column) -> Column:
        shared_count = F.size(F.array_intersect(other["terms"], "terms"))
        is_nested = shared_count == F.least(F.size(other["terms"]), F.size("terms"))
        has_same_sums = (other["actual"] == F.col("actual")) & (
            other["expected"] == F.col("expected")
        )
        return is_nested | has_same_sums

    return (
        candidates_df.withColumn("_better", higher_ranked)
        .where(~F.exists("_better", is_redundant_with))
        .select(date_col, "terms", F.row_number().over(rank_window).alias("rank"))
    )


def _format_segment_labels(
    reasons_df: DataFrame, name_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Format each segment's terms as a label, such as "store = 7 (Harbour), channel = web"."""
    terms_df = (
        reasons_df.select("terms").distinct().select("terms", F.posexplode("terms"))
    )
    label = F.format_string(
        "%s = %s", "col.attribute", F.coalesce("col.value", F.lit(UNKNOWN_CODE))
    )
    terms_df = terms_df.withColumn("text", label)
    for attribute, lookup_df in name_lookups.items():
        join_condition = (F.col("col.attribute") == attribute) & F.expr(
            "col.value = string(id)"
        )
        label_with_name = F.coalesce(F.expr("text || ' (' || name || ')'"), "text")
        terms_df = terms_df.join(lookup_df.toDF("id", "name"), join_condition, "left")
        terms_df = terms_df.withColumn("text", label_with_name).drop("id", "name")
    ordered_labels = F.sort_array(F.collect_list(F.struct("pos", "text")))["text"]
    return terms_df.groupBy("terms").agg(
        F.array_join(ordered_labels, ", ").alias("caption")
    )

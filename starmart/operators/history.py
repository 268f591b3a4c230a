"""Slowly changing dimensions built from a change log with late, duplicate or unordered events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DAY
from starmart.operators.cleaning import keep_first, keep_last
from starmart.operators.dimensions import IS_DELETED, UNKNOWN_KEY
from starmart.operators.frames import union_all
from starmart.operators.periods import PERIOD, value_as_of
from starmart.operators.windows import GroupWindows, apply_group_windows
from starmart.scratch import materialize


@dataclass(frozen=True)
class ChangeLog:
    """Change events for dimension members, each holding all attribute values after the change.

    `time` is the effective time column, `sequence` breaks ties between events with the same time,
    and `is_delete` identifies delete events.
    """

    rows: DataFrame
    member: str
    time: str
    sequence: str
    is_delete: Column

    def values(self, attributes: Sequence[str]) -> DataFrame:
        """Return the non-delete events with their attribute values."""
        return self.rows.where(~self.is_delete).select(
            self.member, self.time, self.sequence, *attributes
        )

    def first_values(self, attributes: Sequence[str]) -> DataFrame:
        """Return the earliest known attributes for each member."""
        earliest_df = keep_first(
            self.values(attributes), [self.member], [self.time, self.sequence]
        )
        return earliest_df.select(self.member, *attributes)

    def applied_to(self, initial_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Upsert the latest attributes, setting `is_deleted` where the last event is a delete."""
        order_cols = self.time, self.sequence
        latest_df = self.rows.groupBy(self.member).agg(
            F.max(F.when(~self.is_delete, F.struct(*order_cols, *attributes))).alias(
                "_values"
            ),
            F.max(F.struct(*order_cols, self.is_delete.alias("deletes"))).alias(
                "_last"
            ),
        )
        latest_values = F.col("_values")
        updated_cols = {
            name: F.when(latest_values.isNull(), F.col(name)).otherwise(
                latest_values[name]
            )
            for name in attributes
        }
        updated_cols[IS_DELETED] = F.col("_last.deletes").eqNullSafe(True)
        joined_df = initial_df.join(latest_df, self.member, "full")
        return joined_df.withColumns(updated_cols).drop("_values", "_last")


def build_history(
    initial_df: DataFrame, log: ChangeLog, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per member version.

    Members in `initial_df` start with a version whose `valid_from` is null. A delete closes the
    current version, and a no-op change does not create a new one.
    """
    state = F.struct(*attributes)
    changes_df = log.rows.select(
        log.member,
        F.col(log.time).alias("valid_from"),
        log.sequence,
        F.when(~log.is_delete, state).alias("_state"),
    )
    dedup_df = keep_last(changes_df, [log.member, "valid_from"], [log.sequence]).drop(
        log.sequence
    )
    events_df = union_all(
        [dedup_df, initial_df.select(log.member, state.alias("_state"))]
    )
    is_upsert = F.col("_state").isNotNull()

    def build_versions(df: DataFrame, windows: GroupWindows) -> DataFrame:
        lagged_df = windows.running(
            df, ["valid_from"], previous={"_before": F.col("_state")}
        )
        diff_df = lagged_df.where(~F.col("_state").eqNullSafe(F.col("_before")))
        ranked_df = windows.running(
            diff_df, ["valid_from"], {"version_no": is_upsert.cast("int")}
        )
        desc_order = [F.col("valid_from").desc_nulls_last()]
        return windows.running(
            ranked_df, desc_order, previous={"valid_to": F.col("valid_from")}
        )

    return (
        apply_group_windows(events_df, [log.member], build_versions, sized_by=log.rows)
        .where(is_upsert)
        .select(
            log.member,
            F.col("version_no").cast("int"),
            "_state.*",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def join_attributes_as_of(
    df: DataFrame,
    date_col: str,
    initial_df: DataFrame,
    log: ChangeLog,
    attributes: Sequence[str],
) -> DataFrame:
    """Add each member's attributes as of the start of the day in `date_col`, ignoring deletes.

    `df` must have at most one row per member and day. Changes are deduplicated to the same grain,
    so each member's timeline is bounded by the number of days, however often it changes.
    """
    changes_df = log.values(attributes).withColumn(
        PERIOD, _effective_day_number(log.time)
    )
    dedup_df = keep_last(changes_df, [log.member, PERIOD], [log.time, log.sequence])
    # Initial values have a null period, so they sort before every change.
    states = union_all([dedup_df, initial_df.select(log.member, *attributes)]).select(
        log.member, PERIOD, F.struct(*attributes).alias("_state")
    )
    as_of = value_as_of(
        df.withColumn(PERIOD, DAY.number(date_col)), states, [log.member], "_state"
    )
    return as_of.select(*df.columns, "_state.*")


def look_up_version(
    df: DataFrame, id_col: str, date_col: str, history_df: DataFrame, key: str
) -> DataFrame:
    """Add the surrogate `key` of the version valid at the start of the day in `date_col`.

    To avoid a range join, both sides are reduced to one row per member and day and sorted together.
    """
    start_day = _effective_day_number("valid_from")
    end_day = _effective_day_number("valid_to")
    covers_day_start = ~(start_day >= end_day).eqNullSafe(True)
    versions_df = history_df.where(
        covers_day_start & (F.col(key) != UNKNOWN_KEY)
    ).select(
        id_col,
        start_day.alias(PERIOD),
        F.struct(key, end_day.alias("closes")).alias("_version"),
    )
    days = (
        df.select(id_col, date_col)
        .dropna()
        .distinct()
        .withColumn(PERIOD, DAY.number(date_col))
    )
    is_expired = (F.col("_version.closes") <= F.col(PERIOD)).eqNullSafe(True)
    valid_df = value_as_of(days, versions_df, [id_col], "_version").where(~is_expired)
    lookup_df = materialize(valid_df.select(id_col, date_col, f"_version.{key}"))
    return df.join(lookup_df, [id_col, date_col], "left").fillna({key: UNKNOWN_KEY})


def _effective_day_number(timestamp_col: str) -> Column:
    """Return the number of the first day that starts at or after the timestamp."""
    day = F.col(timestamp_col).cast("date")
    return DAY.number(day) + (F.col(timestamp_col) > day).cast("int")

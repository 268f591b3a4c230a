"""Snapshot-based change data capture (CDC) for tables without a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.quoting import identifier

CHANGE_KIND = "change_kind"
CHANGED_COLUMNS = "changed_columns"
INSERTED, UPDATED, DELETED = "I", "U", "D"


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the changed rows with their `change_kind` and, for updates, `changed_columns`.

    Inserts and updates hold the new values; deletes hold the old ones. Values are compared
    directly, not by hash; null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    row_struct = F.struct(*map(identifier, old_df.columns))
    old, new = F.col("_old"), F.col("_new")
    joined_df = old_df.select(key, row_struct.alias("_old")).join(
        new_df.select(key, row_struct.alias("_new")), key, "full"
    )
    change_kind = (
        F.when(old.isNull(), INSERTED).when(new.isNull(), DELETED).otherwise(UPDATED)
    )
    changed_cols = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in old_df.columns
    )
    return (
        joined_df.where(~old.eqNullSafe(new))
        .withColumn("_row", F.coalesce(new, old))
        .select(
            "_row.*",
            change_kind.alias(CHANGE_KIND),
            F.when(change_kind == UPDATED, F.concat_ws(",", *changed_cols)).alias(
                CHANGED_COLUMNS
            ),
        )
    )


def apply_changes(old_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to the old snapshot and return the new one."""
    upserts_df = changes_df.where(F.col(CHANGE_KIND) != DELETED).drop(
        CHANGE_KIND, CHANGED_COLUMNS
    )
    return upserts_df.unionByName(old_df.join(changes_df, key, "left_anti"))

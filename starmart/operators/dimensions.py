"""Build dimensions with denormalized attributes, gap-free surrogate keys and an Unknown member."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.text import UNKNOWN_LABEL
from starmart.operators.snapshots import CHANGE_KIND, DELETED, INSERTED, diff_snapshots
from starmart.operators.windows import add_row_numbers
from starmart.scratch import materialize

UNKNOWN_KEY = -1
IS_DELETED = "is_deleted"


@dataclass(frozen=True)
class Lookup:
    """A join from column `on` to a lookup table's `key`; `columns` maps aliases to its columns."""

    table: str
    on: str
    key: str
    columns: Mapping[str, str]


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join a sequence of lookup tables to `df`. Unmatched rows are kept, with nulls.

    A lookup may join on a column added by an earlier one.
    """
    for lookup in lookups:
        lookup_df = tables[lookup.table].select(
            F.col(lookup.key).alias("_entry"),
            *(F.col(column).alias(name) for name, column in lookup.columns.items()),
        )
        df = df.join(lookup_df, F.col(lookup.on) == F.col("_entry"), "left").drop(
            "_entry"
        )
    return df


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], key: str, start: int = 1
) -> DataFrame:
    """Assign sequential surrogate keys in natural-key order, so that they are deterministic."""
    return add_row_numbers(df, natural_key, key, start).select(key, *df.columns)


def add_unknown_member(dim_df: DataFrame, key: str) -> DataFrame:
    """Add the Unknown member, which unmatched fact rows reference.

    Its key is -1, its string columns are 'Unknown' and all other columns are null.
    """

    def get_default(field):
        if field.name == key:
            return UNKNOWN_KEY
        return UNKNOWN_LABEL if isinstance(field.dataType, StringType) else None

    schema = dim_df.schema
    columns = [
        F.lit(get_default(field)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return dim_df.union(dim_df.sparkSession.range(1, numPartitions=1).select(*columns))


def to_dimension(df: DataFrame, natural_key: Sequence[str], key: str) -> DataFrame:
    """Build a dimension with surrogate keys 1 to n, plus the Unknown member."""
    return add_unknown_member(assign_surrogate_keys(df, natural_key, key), key)


def build_junk_dimension(codes_df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Build a dimension with one member per observed combination of codes, with its row count."""
    combinations_df = codes_df.groupBy(*codes_df.columns).agg(
        F.count("*").alias(count_col)
    )
    return to_dimension(combinations_df, codes_df.columns, key).fillna({count_col: 0})


def next_surrogate_key(dim_df: DataFrame, key: str) -> int:
    """Return the dimension's next available surrogate key."""
    return dim_df.agg(F.greatest(F.max(key), F.lit(0))).first()[0] + 1


def merge_members(
    dim_df: DataFrame, snapshot_df: DataFrame, natural_key: str, key: str
) -> DataFrame | None:
    """Upsert a newer snapshot into a dimension (SCD Type 1); return None if nothing changed.

    Existing surrogate keys are preserved, and new members get the next ones. Members missing from
    the snapshot are kept, as facts still reference them, and flagged if `is_deleted` exists.
    """
    known_df = dim_df.where(F.col(key) != UNKNOWN_KEY)
    change_kind = F.col(CHANGE_KIND)
    diff_df = diff_snapshots(
        known_df.select(*snapshot_df.columns), snapshot_df, natural_key
    )
    if IS_DELETED in snapshot_df.columns:
        diff_df = diff_df.where((change_kind != DELETED) | ~F.col(IS_DELETED))
        diff_df = diff_df.withColumn(
            IS_DELETED, F.col(IS_DELETED) | (change_kind == DELETED)
        )
    else:
        diff_df = diff_df.where(change_kind != DELETED)
    diff_df = materialize(diff_df)
    if diff_df.isEmpty():
        return None
    new_df = diff_df.where(change_kind == INSERTED).select(*snapshot_df.columns)
    updated_df = diff_df.select(*snapshot_df.columns).join(
        known_df.select(natural_key, key), natural_key
    )
    return (
        dim_df.join(diff_df, natural_key, "left_anti")
        .unionByName(updated_df)
        .unionByName(
            assign_surrogate_keys(
                new_df, [natural_key], key, next_surrogate_key(dim_df, key)
            )
        )
    )

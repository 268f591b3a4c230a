"""Primary key, foreign key and join cardinality profiling.

Columns are always compared by their value counts, never by joining their rows. A hot key is
therefore reduced to one row per task before the shuffle, and a many-to-many pair cannot cause a
row explosion.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.functions.numbers import or_zero, ratio
from starmart.functions.quoting import identifier
from starmart.operators.frames import (
    all_of,
    literal_dataframe,
    alias_columns,
    union_all,
)
from starmart.profiling.columns import ColumnSet, Tables, get_session


@dataclass(frozen=True)
class ForeignKey:
    """A known or candidate foreign key from a child column to a parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def check_primary_keys(
    tables: Tables, candidates: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Check whether each (table, columns) candidate is a primary key, with supporting counts."""

    def check_candidate(table: str, key: Sequence[str]) -> DataFrame:
        columns = [F.col(identifier(column)) for column in key]
        is_not_null = all_of(column.isNotNull() for column in columns)
        row_count = F.col("_rows")
        counts_df = tables[table].groupBy(*columns).agg(F.count("*").alias("_rows"))
        return counts_df.agg(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            or_zero(F.sum(row_count)).alias("row_count"),
            or_zero(F.sum(F.when(~is_not_null, row_count))).alias("null_key_rows"),
            F.count_if(is_not_null).alias("distinct_keys"),
            F.count_if(is_not_null & (row_count > 1)).alias("duplicated_keys"),
        )

    checks_df = union_all(check_candidate(table, key) for table, key in candidates)
    return checks_df.withColumn("is_key", F.col("distinct_keys") == F.col("row_count"))


def describe_structure(tables: Tables) -> DataFrame:
    """Return each column's position, data type and inferred primary or foreign key role.

    A table's first column is its primary key if it is unique and non-null. A column references the
    table whose primary key has the same name, or the first alphabetically if several match.
    """
    columns_df = literal_dataframe(
        get_session(tables),
        [
            (
                column.table,
                column.name,
                column.position,
                column.data_type.simpleString(),
            )
            for column in ColumnSet.of(tables)
        ],
        table_name="string",
        column_name="string",
        column_position="int",
        data_type="string",
    )
    checks_df = check_primary_keys(
        tables, [(name, tables[name].columns[:1]) for name in tables]
    )
    key_checks = checks_df.agg(
        F.collect_list(F.struct("table_name", "key_columns", "row_count", "is_key"))
    ).scalar()

    def is_same_table(check: Column) -> Column:
        return check["table_name"] == F.col("table_name")

    def is_matching_key(check: Column) -> Column:
        return check["is_key"] & (check["key_columns"] == F.col("column_name"))

    table_check = F.filter("_verdicts", is_same_table)[0]
    parents = F.filter(
        "_verdicts", lambda check: is_matching_key(check) & ~is_same_table(check)
    )
    return columns_df.withColumn("_verdicts", key_checks).select(
        *columns_df.columns,
        table_check["row_count"].alias("row_count"),
        is_matching_key(table_check).alias("is_primary_key"),
        F.array_min(parents["table_name"]).alias("refers_to"),
    )


def check_foreign_keys(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Return each foreign key's null and orphan counts and the share of parent keys it uses."""
    child_count = F.col("in_child")
    parent_count = F.col("in_parent")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (parent_count == 0)
    is_parent_key = ~is_null & (parent_count > 0)
    counts_df = _aggregate_per_foreign_key(
        tables,
        keys,
        child_rows=F.sum(child_count),
        null_rows=F.sum(F.when(is_null, child_count)),
        orphan_rows=F.sum(F.when(is_orphan, child_count)),
        orphan_keys=F.count_if(is_orphan),
        used_keys=F.count_if(is_parent_key & (child_count > 0)),
        parent_keys=F.count_if(is_parent_key),
    )
    return counts_df.withColumns(
        {
            "parent_used_share": ratio("used_keys", "parent_keys"),
            "holds": F.col("orphan_rows") == 0,
        }
    ).drop("parent_column", "used_keys", "parent_keys")


def find_orphan_values(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the foreign key values missing from the parent table, with their row counts."""
    orphans_df = count_key_values(tables, keys).where(
        "value IS NOT NULL AND in_parent = 0"
    )
    return orphans_df.join(_foreign_keys_to_df(tables, keys), "key_no").select(
        "child_table",
        "child_column",
        "parent_table",
        F.col("value").alias("key_value"),
        F.col("in_child").alias("row_count"),
    )


def measure_cardinality(tables: Tables, pairs: Sequence[ForeignKey]) -> DataFrame:
    """Return each pair's cardinality and inner join row count, with the child as the left side.

    `joined_rows` is null if the count overflows a bigint.
    """
    is_not_null = F.col("value").isNotNull()
    left = F.when(is_not_null, F.col("in_child"))
    right = F.when(is_not_null, F.col("in_parent"))
    counts_df = _aggregate_per_foreign_key(
        tables,
        pairs,
        left_max=F.max(left),
        right_max=F.max(right),
        joined_rows=F.sum(left.cast("decimal(18,0)") * right),
    )
    many_left = F.col("left_max") > 1
    many_right = F.col("right_max") > 1
    cardinality = (
        F.when(many_left & many_right, "N:M")
        .when(many_left, "N:1")
        .when(many_right, "1:N")
        .otherwise("1:1")
    )
    return counts_df.select(
        F.col("child_table").alias("left_table"),
        F.col("parent_table").alias("right_table"),
        "left_max",
        "right_max",
        cardinality.alias("cardinality"),
        F.col("joined_rows").try_cast("bigint"),
    )


def count_key_values(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Count child rows (`in_child`) and parent rows (`in_parent`) per `key_no` and `value`.

    All keys share one scan of each table and one shuffle.
    """
    key_columns = defaultdict(list)
    for key_no, key in enumerate(keys):
        key_columns[key.child_table].append((key_no, True, key.child_column))
        key_columns[key.parent_table].append((key_no, False, key.parent_column))
    types = [
        tables[name].schema[column].dataType
        for name in key_columns
        for _, _, column in key_columns[name]
    ]
    common_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in types)
        else "string"
    )

    def unpivot_keys(name: str) -> DataFrame:
        stack_args = ", ".join(
            f"{key_no}, {is_child}, CAST({identifier(column)} AS {common_type})"
            for key_no, is_child, column in key_columns[name]
        )
        stack_expr = f"stack({len(key_columns[name])}, {stack_args}) AS (key_no, is_child, value)"
        return tables[name].selectExpr(stack_expr)

    return (
        union_all(map(unpivot_keys, key_columns))
        .groupBy("key_no", "value")
        .agg(
            F.count_if("is_child").alias("in_child"),
            F.count_if(~F.col("is_child")).alias("in_parent"),
        )
    )


def _foreign_keys_to_df(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    return literal_dataframe(
        tables[keys[0].child_table].sparkSession,
        [(key_no, *astuple(key)) for key_no, key in enumerate(keys)],
        key_no="int",
        child_table="string",
        child_column="string",
        parent_table="string",
        parent_column="string",
    )


def _aggregate_per_foreign_key(
    tables: Tables, keys: Sequence[ForeignKey], **aggregates: Column
) -> DataFrame:
    counts_df = (
        count_key_values(tables, keys).groupBy("key_no").agg(*alias_columns(aggregates))
    )
    return (
        _foreign_keys_to_df(tables, keys)
        .join(counts_df, "key_no", "left")
        .drop("key_no")
        .fillna(0)
    )

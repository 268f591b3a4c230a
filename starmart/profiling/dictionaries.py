"""Detect lookup tables and code columns, and identify candidate measures and dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
)

from starmart.concurrency import run_in_parallel
from starmart.functions.numbers import or_zero
from starmart.functions.quoting import identifier
from starmart.operators.frames import literal_dataframe, union_all
from starmart.profiling.columns import (
    COLUMN_KEY,
    TIMESTAMP_TYPES,
    ColumnSet,
    SourceColumn,
    Tables,
    get_session,
)
from starmart.profiling.keys import check_primary_keys

MAX_DICTIONARY_VALUES = 50


@dataclass(frozen=True)
class Dictionary:
    """A lookup table and the tables that reference its key through a column of the same name."""

    table: str
    key: str
    label: str
    users: Sequence[str]


def list_dictionaries(
    tables: Tables, max_values: int = MAX_DICTIONARY_VALUES
) -> DataFrame:
    """List lookup tables (kind 'table') and low-cardinality columns in other tables (kind 'code').

    A lookup table is small, has a primary key and a label, and is referenced by another table.
    """
    lookups = _find_lookup_tables(tables, max_values)
    columns = ColumnSet.of(tables).where(
        lambda column: column.is_a(StringType, IntegerType)
    )
    low_cardinality = find_low_cardinality_columns(columns, max_values)
    code_columns = low_cardinality.where(F.col("value_count") > 0).join(
        lookups, "table_name", "left_anti"
    )
    return union_all([lookups, code_columns.withColumn("kind", F.lit("code"))])


def count_entry_references(
    tables: Tables, dictionaries: Sequence[Dictionary]
) -> DataFrame:
    """Count references to each lookup entry per referencing table, with 0 for unused entries."""

    def count_references(dictionary: Dictionary) -> DataFrame:
        entry_id = F.col(identifier(dictionary.key)).alias("entry_id")
        entries = tables[dictionary.table].select(
            F.lit(dictionary.table).alias("dictionary_name"),
            entry_id,
            F.col(identifier(dictionary.label)).alias("entry_name"),
            F.explode(F.lit(list(dictionary.users))).alias("used_by"),
        )
        references = union_all(
            tables[name].select(entry_id, F.lit(name).alias("used_by"))
            for name in dictionary.users
        )
        counts = references.groupBy("entry_id", "used_by").count()
        return entries.join(counts, ["entry_id", "used_by"], "left").select(
            *entries.columns, or_zero("count").alias("row_count")
        )

    return union_all(map(count_references, dictionaries))


def column_roles(tables: Tables, max_values: int = MAX_DICTIONARY_VALUES) -> DataFrame:
    """Classify each column as 'key', 'date', 'measure', 'attribute' or 'other'.

    Name and data type take precedence. Remaining low-cardinality columns are attributes.
    """

    def infer_role_from_schema(column: SourceColumn) -> str | None:
        if column.name.endswith("_id"):
            return "key"
        if column.is_a(DateType, *TIMESTAMP_TYPES):
            return "date"
        return "measure" if column.is_a(FractionalType) else None

    def infer_high_cardinality_role(column: SourceColumn) -> str:
        return infer_role_from_schema(column) or (
            "measure" if column.is_a(IntegralType) else "other"
        )

    columns = ColumnSet.of(tables)
    roles = literal_dataframe(
        get_session(tables),
        [
            (column.table, column.name, infer_high_cardinality_role(column))
            for column in columns
        ],
        table_name="string",
        column_name="string",
        column_role="string",
    )
    attributes = find_low_cardinality_columns(
        columns.where(lambda column: not infer_role_from_schema(column)), max_values
    )
    role = F.when(F.col("value_count").isNotNull(), "attribute").otherwise(
        F.col("column_role")
    )
    return roles.join(attributes, COLUMN_KEY, "left").select(
        *COLUMN_KEY, role.alias("column_role")
    )


def find_low_cardinality_columns(columns: ColumnSet, max_values: int) -> DataFrame:
    """Return columns with at most `max_values` distinct values, with their exact `value_count`.

    A first pass hashes each column into a small bitmap. The number of set bits is a lower bound on
    the distinct count, so columns over the limit are safely pruned without shuffling their values.
    """
    num_words = max_values // 32 + 1

    def build_lower_bound_metric(column: SourceColumn) -> dict[str, str]:
        bit_index = f"if({column.sql} IS NULL, NULL, pmod(hash({column.sql}), {64 * num_words}))"
        bit_counts = (
            f"bit_count(bit_or(if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index}), 0L)))"
            for word in range(num_words)
        )
        return {"at_least": " + ".join(bit_counts)}

    if columns.columns:
        high_cardinality = columns.summarize(build_lower_bound_metric).where(
            F.col("at_least") > max_values
        )
        pruned = {tuple(row) for row in high_cardinality.select(*COLUMN_KEY).collect()}
        columns = columns.where(
            lambda column: (column.table, column.name) not in pruned
        )
    distinct_counts = union_all(
        column_set.value_counts().groupBy("column_no").count()
        for column_set in columns.by_type().values()
    )
    return (
        columns.names()
        .join(distinct_counts, "column_no", "left")
        .select(*COLUMN_KEY, or_zero("count").alias("value_count"))
        .where(F.col("value_count") <= max_values)
    )


def _find_lookup_tables(tables: Tables, max_values: int) -> DataFrame:
    def find_referencing_tables(name: str) -> list[str]:
        key = tables[name].columns[0]
        return sorted(
            other for other in tables if other != name and key in tables[other].columns
        )

    def has_label(name: str) -> bool:
        return any(
            isinstance(field.dataType, StringType) for field in tables[name].schema
        )

    spark = get_session(tables)
    referenced = [
        name for name in tables if has_label(name) and find_referencing_tables(name)
    ]
    row_counts = dict(
        zip(
            referenced,
            run_in_parallel(spark, lambda name: tables[name].count(), referenced),
        )
    )
    small_tables = [name for name in referenced if 1 <= row_counts[name] <= max_values]
    candidates = [(name, tables[name].columns[:1]) for name in small_tables]
    valid_keys = (
        check_primary_keys(tables, candidates).where("is_key").collect()
        if candidates
        else []
    )
    return literal_dataframe(
        spark,
        [
            (name, key, "table", row_count, ",".join(find_referencing_tables(name)))
            for name, key, row_count, *_ in valid_keys
        ],
        table_name="string",
        column_name="string",
        kind="string",
        value_count="bigint",
        used_by="string",
    )

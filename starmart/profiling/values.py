"""Exact profiling of column values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from starmart.functions.numbers import ratio
from starmart.functions.text import value_pattern
from starmart.operators.frames import alias_columns, union_all
from starmart.operators.sizing import TableSize
from starmart.profiling.columns import (
    COLUMN_KEY,
    FLOAT_TYPES,
    NESTED_TYPES,
    TIMESTAMP_TYPES,
    ColumnSet,
    SourceColumn,
    Tables,
)


def missing_values(tables: Tables) -> DataFrame:
    """Return each column's null, blank and NaN counts, and their combined share of the rows."""

    def build_aggregates(column: SourceColumn) -> dict[str, str]:
        is_string = column.is_a(StringType)
        is_float = column.is_a(*FLOAT_TYPES)
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column.sql})",
            "blank_count": f"count_if(trim({column.sql}) = '')" if is_string else "0L",
            "nan_count": f"count_if(isnan({column.sql}))" if is_float else "0L",
        }

    missing_count = F.col("null_count") + F.col("blank_count") + F.col("nan_count")
    counts_df = ColumnSet.of(tables).summarize(build_aggregates)
    return counts_df.withColumn("missing_share", ratio(missing_count, "row_count"))


def column_statistics(tables: Tables) -> DataFrame:
    """Return each column's exact distinct count, range and numeric mean, ignoring nulls and NaN."""

    def compute_stats(data_type: DataType, column_group: ColumnSet) -> DataFrame:
        counts_df = column_group.value_counts()
        if isinstance(data_type, FLOAT_TYPES):
            counts_df = counts_df.where(~F.isnan("value"))
        aggregates = {"distinct_count": F.count("*"), **_range_aggregates(data_type)}
        return counts_df.groupBy("column_no").agg(*alias_columns(aggregates))

    columns = ColumnSet.of(tables)
    stats_df = union_all(compute_stats(*group) for group in columns.by_type().items())
    profile_df = columns.names().join(stats_df, "column_no", "left")
    return profile_df.drop("column_no").fillna({"distinct_count": 0})


def top_values(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the most frequent values per string or integer column; ties sort lexicographically."""
    columns = ColumnSet.of(tables).where(
        lambda column: column.is_a(StringType, IntegralType)
    )
    counts_df = _count_values_as_text(columns)
    # Spark applies a filter on the row number inside every task before the shuffle, so only
    # `limit` rows per task and column reach this window.
    rank_window = Window.partitionBy("column_no").orderBy(
        F.desc("row_count"), "value_text"
    )
    share = ratio("row_count", "size").alias("row_share")
    return (
        counts_df.withColumn("value_rank", F.row_number().over(rank_window))
        .where(F.col("value_rank") <= limit)
        .join(columns.sizes(filled_only=False), "column_no")
        .select(*COLUMN_KEY, "value_rank", "value_text", "row_count", share)
    )


def value_patterns(
    tables: Tables, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the format patterns of the given string columns, with row shares and examples."""
    columns = ColumnSet.of(tables).listed_in(columns_by_table)
    share = ratio("row_count", "size").alias("row_share")
    return (
        columns.values()
        .groupBy("column_no", value_pattern("value").alias("pattern"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
        .join(columns.sizes(filled_only=True), "column_no")
        .select(*COLUMN_KEY, "pattern", "row_count", share, "example")
    )


def _count_values_as_text(columns: ColumnSet) -> DataFrame:
    """Return the `row_count` per column and `value_text`, keeping partition sizes bounded.

    Partial aggregation barely reduces a large column without hot keys, so it is repartitioned
    first. The other columns are aggregated first, so that a hot key cannot skew one partition.
    """

    def count_values(subset: ColumnSet, num_partitions: int | None = None) -> DataFrame:
        exprs = "column_no", "string(value) AS value_text", "row_count"
        groups = subset.by_type().values()
        return union_all(
            group.value_counts(num_partitions).selectExpr(*exprs) for group in groups
        )

    sizes = {name: TableSize(df) for name, df in columns.tables.items()}
    if not any(size.is_large for size in sizes.values()):
        return count_values(columns)
    num_partitions = max(size.tasks for size in sizes.values())
    unskewed = columns.where(lambda column: sizes[column.table].splits_by(column.name))
    other_counts_df = count_values(columns.where(lambda column: column not in unskewed))
    return count_values(unskewed, num_partitions).unionByName(
        other_counts_df.repartition(num_partitions, "column_no", "value_text")
    )


def _range_aggregates(data_type: DataType) -> dict[str, Column]:
    """Build min, max and mean aggregates over value counts, null where the type does not apply."""
    value = F.col("value")
    row_count = F.col("row_count")
    null_value = F.lit(None)
    numeric_aggs = dict.fromkeys(
        ["min_number", "max_number", "mean_number"], null_value
    )
    text_aggs = dict.fromkeys(["min_text", "max_text"], null_value)
    if isinstance(data_type, NumericType):
        # Decimal arithmetic preserves exact types and avoids overflow when summing large IDs.
        mean = ratio(F.sum(value * row_count.cast("decimal(18,0)")), F.sum(row_count))
        numeric_aggs = dict(zip(numeric_aggs, (F.min(value), F.max(value), mean)))
    elif not isinstance(data_type, NESTED_TYPES):
        text_aggs = dict(zip(text_aggs, (F.min(value), F.max(value))))
    if isinstance(data_type, TIMESTAMP_TYPES):
        text_aggs = {
            name: F.substring_index(agg.cast("string"), ".", 1)
            for name, agg in text_aggs.items()
        }
    return {
        **{name: agg.cast("double") for name, agg in numeric_aggs.items()},
        **{name: agg.cast("string") for name, agg in text_aggs.items()},
    }

"""Approximate profiling. Each task shuffles one fixed-size sketch per column, never raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.profiling.columns import COLUMN_KEY, ColumnSet, SourceColumn, Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. This
# many counters per reportable value keep the error under a quarter of the reporting threshold.
COUNTERS_PER_HOT_VALUE = 30
# Partially merge sketches across this many tasks, so no single task receives all of them.
MERGE_TASKS = 256


def approximate_distinct(tables: Tables) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_aggregates(column: SourceColumn) -> dict[str, str]:
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        hashed = f"if({column.sql} IS NULL, NULL, xxhash64({column.sql}))"
        return {
            "rows": f"count({column.sql})",
            "sketch": f"hll_sketch_agg({hashed}, {HLL_BITS})",
        }

    columns = ColumnSet.of(tables)
    estimates_df = (
        columns.summarize_parts(build_aggregates, MERGE_TASKS)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("rows").alias("value_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    return (
        columns.names()
        .drop("column_no")
        .join(estimates_df, COLUMN_KEY, "left")
        .fillna(0)
    )


def find_hot_keys(
    tables: Tables,
    columns_by_table: Mapping[str, Sequence[str]],
    min_share: float = 0.01,
) -> DataFrame:
    """Find the hot keys (heavy hitters) in the given integer columns.

    Every value that occurs in at least `min_share` of a column's non-null rows is reported. Values
    below half that threshold are never reported.
    """
    num_counters = math.ceil(COUNTERS_PER_HOT_VALUE / min_share)
    top_k = math.ceil(2 / min_share)

    def build_aggregates(column: SourceColumn) -> dict[str, str]:
        sketch = (
            f"approx_top_k_accumulate(CAST({column.sql} AS bigint), {num_counters})"
        )
        return {
            "rows": f"count({column.sql})",
            "sketch": f"{sketch} FILTER (WHERE {column.sql} IS NOT NULL)",
        }

    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        ColumnSet.of(tables)
        .listed_in(columns_by_table)
        .summarize_parts(build_aggregates, MERGE_TASKS)
        .groupBy(*COLUMN_KEY)
        .agg(F.expr(top_k_expr).alias("leaders"), F.sum("rows").alias("column_rows"))
        .select(
            *COLUMN_KEY,
            F.inline("leaders").alias("key_value", "approx_rows"),
            "column_rows",
        )
        .where(F.col("approx_rows") >= F.col("column_rows") * 0.75 * min_share)
    )

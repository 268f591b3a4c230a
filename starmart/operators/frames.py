"""Helpers for creating, filtering and combining DataFrames."""

import json
import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; the result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def isin_null_safe(column: str, values: Collection[Any]) -> Column:
    """Build an `isin` predicate where None in `values` matches null."""
    is_in_values = F.col(column).isin([value for value in values if value is not None])
    return is_in_values | F.col(column).isNull() if None in values else is_in_values


def filter_to_key_range(
    rows: DataFrame, column: str, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter to rows whose integer `column` is between the min and max of `key` in `keys_df`.

    The bounds are literals, so a scan of data stored roughly in key order skips most of its files.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return rows.where(F.col(column).between(min_key, max_key))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, as in GROUP BY, keeping the left key columns."""
    if not keys:
        raise ValueError("a join needs at least one key")
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_global_aggregates(
    rows: DataFrame, other_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all of `other_df` to every row, using a single scalar subquery."""
    subquery = other_df.agg(F.struct(*alias_columns(aggregates))).scalar()
    return (
        rows.withColumn("_overall", subquery).select("*", "_overall.*").drop("_overall")
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting Python workers."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], **types: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata without starting Python workers."""
    records_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    parsed = F.from_json(
        F.lit(records_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))

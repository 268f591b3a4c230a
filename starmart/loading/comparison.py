"""Reconciliation of a stored fact table against its source, without shuffling matching rows."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.checksums import row_hash
from starmart.loading.star import Fact, Star
from starmart.loading.update import rebuilt
from starmart.operators.audit import compare_rows
from starmart.operators.frames import union_all
from starmart.operators.key_filter import KeyBloomFilter
from starmart.operators.sizing import TableSize
from starmart.sources.database import Database, OverlayDatabase


def compare_fact(
    star: Star,
    fact: Fact,
    source: Database,
    warehouse: Database,
    key: str,
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compare a fact's expected and stored rows with `compare_rows`, for `reconcile` to aggregate.

    For a large fact table, the rows of a `key` are compared individually if their row count or
    64-bit checksum differs. Every other row is reported as present once on each side. If the fact
    has a header, `key` must be the join key to it. `project` selects the columns to compare.
    """
    actual_df = warehouse[fact.name]
    expected_df = rebuilt(star, fact, source, warehouse)
    if not TableSize(actual_df).is_large or dict(expected_df.dtypes) != dict(
        actual_df.dtypes
    ):
        return compare_rows(project(expected_df), project(actual_df))

    suspect_filter = KeyBloomFilter(
        _find_suspect_keys(star, fact, source, warehouse, key)
    )
    join_keys = {fact.source: key} | (
        {fact.header.fact.source: fact.header.key} if fact.header else {}
    )
    filtered_tables = {
        name: partial(suspect_filter.passed, source[name], col)
        for name, col in join_keys.items()
    }
    expected_df = rebuilt(
        star, fact, OverlayDatabase(source, filtered_tables), warehouse
    )
    comparison_df = compare_rows(
        project(expected_df), project(suspect_filter.passed(actual_df, key))
    )
    match_counts = dict.fromkeys(["in_source", "in_target"], F.lit(1))
    return comparison_df.unionByName(
        project(suspect_filter.refused(actual_df, key)).withColumns(match_counts)
    )


def _find_suspect_keys(
    star: Star, fact: Fact, source: Database, warehouse: Database, key: str
) -> DataFrame:
    """Return the keys whose stored rows may differ from the rows rebuilt from the source.

    Line-level columns and inherited header columns are hashed separately to avoid a join.
    """
    actual_df = warehouse[fact.name]
    header = fact.header
    lines_df = rebuilt(star, replace(fact, header=None), source, warehouse)
    line_hash = row_hash(lines_df.schema).alias("_hash")
    expected_dfs = [lines_df.select(key, line_hash, F.lit(1).alias("_sign"))]
    actual_columns = [key, line_hash, F.lit(-1).alias("_sign")]
    has_mismatch = F.expr(
        "sum(_sign) <> 0 OR sum(_sign * (_hash >> 32)) <> 0 "
        "OR sum(_sign * (_hash & 4294967295)) <> 0"
    )
    if header:
        headers_df = rebuilt(star, header.fact, source, warehouse)
        inherited_schema = headers_df.select(*header.fact.keys, *header.carried).schema
        header_hash = row_hash(inherited_schema).alias("_inherited")
        expected_dfs.append(
            headers_df.select(F.col(header.key).alias(key), header_hash)
        )
        actual_columns.append(header_hash)
        has_mismatch |= F.expr(
            "count_if(_sign IS NULL) <> 1 OR min(_inherited) <> max(_inherited)"
        )
    grouped = union_all([*expected_dfs, actual_df.select(*actual_columns)]).groupBy(key)
    return grouped.agg(has_mismatch.alias("_differs")).where("_differs").select(key)

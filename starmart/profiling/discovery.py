"""Discover undeclared candidate keys, foreign keys and drill-down hierarchies in a source."""

from collections.abc import Collection, Mapping, Sequence
from itertools import compress, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmart.concurrency import run_in_parallel
from starmart.functions.numbers import ratio
from starmart.functions.quoting import identifier
from starmart.operators.frames import literal_dataframe, union_all
from starmart.profiling.columns import ColumnSet, Tables, get_session
from starmart.scratch import materialize

ColumnIndexes = frozenset[int]

# Maximum agree sets (columns on which colliding rows match) per failed candidate, largest first.
# The cap only affects pruning: any candidate left unpruned is tested on all rows in a later pass.
COUNTEREXAMPLES_PER_CANDIDATE = 100
# Candidates are first pruned on a sample of this many rows, in one task and without a shuffle.
SCREENED_ROWS = 20_000


def find_minimal_keys(tables: Tables) -> DataFrame:
    """Find all minimal column sets unique over each table's distinct rows. Nulls compare equal."""

    def describe_keys(table_name: str) -> list[tuple]:
        df = tables[table_name]
        count_exprs = [F.count(identifier(column)) for column in df.columns]
        *non_null_counts, row_count = df.agg(*count_exprs, F.count("*")).first()
        return [
            (
                table_name,
                ",".join(df.columns[position] for position in sorted(key)),
                len(key),
                any(non_null_counts[position] < row_count for position in key),
            )
            for key in (_find_table_keys(df, row_count) if row_count else ())
        ]

    spark = get_session(tables)
    return literal_dataframe(
        spark,
        [key for keys in run_in_parallel(spark, describe_keys, tables) for key in keys],
        table_name="string",
        key_columns="string",
        column_count="int",
        has_nulls="boolean",
    )


def _find_table_keys(df: DataFrame, rows: int) -> set[ColumnIndexes]:
    """Find a table's minimal keys, pruning candidates on a sample first.

    A candidate that fails on the sample also fails on the full table, so it needs no shuffle.
    """
    single_columns = {frozenset([position]) for position in range(len(df.columns))}
    sample_keys = _search_keys(
        materialize(df.limit(SCREENED_ROWS)).coalesce(1), single_columns
    )
    return sample_keys if rows <= SCREENED_ROWS else _search_keys(df, sample_keys)


def _search_keys(df: DataFrame, candidates: set[ColumnIndexes]) -> set[ColumnIndexes]:
    """Iteratively test minimal key candidates and refine them using counterexamples.

    If two distinct rows agree on some columns, every key must include at least one other column.
    A few such counterexamples prune most of the 2^n column sets without testing them.
    """
    all_columns = frozenset(range(len(df.columns)))
    validated = {all_columns}
    while untested := sorted(candidates - validated, key=sorted):
        failed, agree_sets = _test_candidates(df, untested)
        validated.update(set(untested) - failed)
        for agree_set in [*agree_sets, *failed]:
            candidates = _extend_candidates(candidates, all_columns - agree_set)
    return candidates


def _extend_candidates(
    candidates: Collection[ColumnIndexes], difference_set: ColumnIndexes
) -> set[ColumnIndexes]:
    """Return the minimal column sets that contain a candidate and intersect `difference_set`."""
    retained = {candidate for candidate in candidates if candidate & difference_set}
    extended = {
        failed | {position}
        for failed in set(candidates) - retained
        for position in difference_set
    }
    return retained | {
        larger
        for larger in extended
        if not any(smaller <= larger for smaller in retained)
    }


def _test_candidates(
    df: DataFrame, candidates: Sequence[ColumnIndexes]
) -> tuple[set[ColumnIndexes], list[ColumnIndexes]]:
    """Return the non-unique candidates and the column sets on which their colliding rows agree."""
    aliases = [f"c{position}" for position in range(len(df.columns))]
    candidate_masks = [
        [i in candidate for i in range(len(aliases))] for candidate in candidates
    ]
    # Group by the actual values of the candidate's columns. Detect differences in the remaining
    # columns using 64-bit hashes, which keeps the aggregation state fixed-width.
    key_exprs = [
        f"if(candidate[{i}], {name}, NULL) AS {name}" for i, name in enumerate(aliases)
    ]
    hash_exprs = [
        f"if(candidate[{i}], 0, xxhash64({name} IS NULL, {name})) AS {name}_hash"
        for i, name in enumerate(aliases)
    ]
    agree_sql = ", ".join(f"min({name}_hash) = max({name}_hash)" for name in aliases)
    largest_first_window = Window.partitionBy("no").orderBy(
        F.size(F.array_remove("agrees", True))
    )
    counterexamples = (
        df.toDF(*aliases)
        .select("*", F.posexplode(F.lit(candidate_masks)).alias("no", "candidate"))
        .selectExpr("no", *key_exprs, *hash_exprs)
        .groupBy("no", *aliases)
        .agg(F.expr(f"array({agree_sql}) AS agrees"))
        .where(F.array_contains("agrees", False))
        .select("no", "agrees")
        .distinct()
        .withColumn("place", F.row_number().over(largest_first_window))
        .where(F.col("place") <= COUNTEREXAMPLES_PER_CANDIDATE)
        .collect()
    )
    agree_sets = {
        frozenset(compress(range(len(aliases)), row.agrees)) for row in counterexamples
    }
    return {candidates[row.no] for row in counterexamples}, sorted(
        agree_sets, key=len, reverse=True
    )


def suggest_foreign_keys(
    tables: Tables,
    parents: Collection[str],
    min_match_rate: float = 0.98,
    min_coverage: float = 0.9,
) -> DataFrame:
    """Suggest foreign keys by value overlap between bigint columns and each parent's first column.

    Dense IDs overlap by chance, so a pair is suggested only if nearly all non-null child rows match
    and they cover most of the parent's keys. The supporting metrics are returned with each pair.
    """
    columns = ColumnSet.of(tables).where(lambda column: column.is_a(LongType))
    parent_keys = columns.where(
        lambda column: column.position == 1 and column.table in parents
    )
    parent_column_ids = [column.number for column in parent_keys]
    # Each value has at most one entry per column, so list size is bounded by the column count.
    inverted_index = (
        columns.value_counts()
        .groupBy("value")
        .agg(F.collect_list(F.struct("column_no", "row_count")).alias("holders"))
    )
    matching_parents = F.filter(
        "holders.column_no", lambda column_id: column_id.isin(parent_column_ids)
    )
    overlaps = (
        inverted_index.select(F.explode(matching_parents).alias("parent_no"), "holders")
        .select("parent_no", F.inline("holders"))
        .where(F.col("column_no") != F.col("parent_no"))
        .groupBy("column_no", "parent_no")
        .agg(
            F.count("*").alias("shared_values"),
            F.sum("row_count").alias("matched_rows"),
        )
    )
    non_null_counts = columns.sizes(filled_only=True)
    parent_counts = non_null_counts.selectExpr(
        "column_no AS parent_no", "table_name AS parent_table", "size AS parent_rows"
    )
    match_rate = ratio("matched_rows", "size")
    coverage = ratio("shared_values", "parent_rows")
    return (
        overlaps.join(non_null_counts, "column_no")
        .join(parent_counts, "parent_no")
        .select(
            F.col("table_name").alias("child_table"),
            F.col("column_name").alias("child_column"),
            "parent_table",
            "shared_values",
            match_rate.alias("matched_share"),
            coverage.alias("parent_used_share"),
            ((match_rate >= min_match_rate) & (coverage >= min_coverage)).alias(
                "suggested"
            ),
        )
    )


def suggest_hierarchies(
    tables: Tables, attributes: Mapping[str, Sequence[str]], min_strength: float = 0.95
) -> DataFrame:
    """Measure the functional dependency for each (child, parent) pair of a table's `attributes`.

    `strength` is the share of rows that have the most frequent parent value for their child value.
    """
    pairs = [
        (name, *pair)
        for name in attributes
        for pair in permutations(attributes[name], 2)
    ]

    def unpivot_pairs(table_name: str) -> DataFrame:
        stack_args = [
            f"{pair_no}, string({identifier(child)}), string({identifier(parent)})"
            for pair_no, (table, child, parent) in enumerate(pairs)
            if table == table_name
        ]
        grouped = tables[table_name].groupBy(*map(identifier, attributes[table_name]))
        return grouped.agg(F.count("*").alias("_rows")).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (pair_no, child, parent)",
            "_rows",
        )

    pair_metrics = (
        union_all(map(unpivot_pairs, attributes))
        .dropna()
        .groupBy("pair_no", "child", "parent")
        .agg(F.sum("_rows").alias("rows"))
        .groupBy("pair_no", "child")
        .agg(F.sum("rows").alias("rows"), F.max("rows").alias("agreeing"))
        .groupBy("pair_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("child_values"),
            F.count_if(F.col("agreeing") < F.col("rows")).alias("conflicting_values"),
            ratio(F.sum("agreeing"), F.sum("rows")).alias("strength"),
        )
    )
    pair_lookup = literal_dataframe(
        pair_metrics.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        pair_no="int",
        table_name="string",
        child_column="string",
        parent_column="string",
    )
    return (
        pair_lookup.join(pair_metrics, "pair_no", "left")
        .drop("pair_no")
        .fillna(0, ["row_count", "child_values", "conflicting_values"])
        .withColumn(
            "is_hierarchy", (F.col("strength") >= min_strength).eqNullSafe(True)
        )
    )

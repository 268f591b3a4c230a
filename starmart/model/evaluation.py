"""Measure evaluation with grouping and filters."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import exact_ratio, or_zero, ratio
from starmart.model.definition import Model
from starmart.model.joins import (
    Columns,
    FactView,
    combine_conditions,
    joined_column,
    output_names,
    referenced_columns,
)
from starmart.model.measures import Aggregate, Condition, Measure, Ratio
from starmart.model.relationships import unqualified_name, table_of
from starmart.operators.frames import alias_columns, union_all

Measures = Sequence[str] | Mapping[str, Measure]

TOTAL_LEVEL = "total_level"

# Functions that merge partial aggregates computed over disjoint sets of rows.
_MERGE_FUNCTIONS: dict[str, Callable[[Column | str], Column]] = {
    "sum": F.sum,
    "count": F.sum,
    "distinct": F.sum,
    "min": F.min,
    "max": F.max,
}


def resolve_measures(model: Model, measures: Measures) -> dict[str, Measure]:
    """Return measures by output name, given model measure names or a mapping of ad hoc measures."""
    if isinstance(measures, Mapping):
        return dict(measures)
    return {name: model.measure(name) for name in measures}


def evaluate(
    model: Model,
    measures: Measures,
    group_by: Columns = (),
    filters: Sequence[Condition] = (),
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the measures for each `group_by` combination present in the filtered fact rows.

    Each fact is aggregated at its own grain before the results are merged, which prevents fan-out
    between facts. For empty input, counts are 0 and all other measures are null.

    `levels` selects grouping sets for totals. Each level is a bitmask of the `group_by` columns to
    roll up, with the last column as the lowest bit, and is returned in `total_level`.
    """
    resolved_measures = resolve_measures(model, measures)
    group_cols = output_names(group_by)
    unique_aggs = dict.fromkeys(
        agg for measure in resolved_measures.values() for agg in measure.parts
    )
    aliases = {agg: f"_value_{i}" for i, agg in enumerate(unique_aggs)}
    aggs_by_fact = defaultdict(dict)
    for agg, alias in aliases.items():
        aggs_by_fact[agg.fact, agg.using][alias] = agg
    result_dfs = [
        _aggregate(
            FactView(model, fact, using), aggregates, group_cols, filters, levels
        )
        for (fact, using), aggregates in aggs_by_fact.items()
    ]

    keys = list(group_cols) if levels is None else [TOTAL_LEVEL, *group_cols]
    merged_df = result_dfs[0]
    if len(result_dfs) > 1:
        merge_exprs = {alias: F.max(alias) for alias in aliases.values()}
        merged_df = (
            union_all(result_dfs).groupBy(*keys).agg(*alias_columns(merge_exprs))
        )
    measure_exprs = {
        name: _measure_expression(measure, aliases)
        for name, measure in resolved_measures.items()
    }
    return merged_df.select(*keys, *alias_columns(measure_exprs))


def _aggregate(
    view: FactView,
    aggregates: Mapping[str, Aggregate],
    group_cols: Mapping[str, str],
    filters: Sequence[Condition],
    levels: Sequence[int] | None,
) -> DataFrame:
    """Compute one fact's aggregates per group, each in a column named by its alias."""
    df, distinct_cols, partition_key = _build_aggregate_inputs(
        view, aggregates, group_cols, filters
    )
    merge_exprs = _merge_expressions(aggregates)
    agg_exprs = alias_columns(
        merge_exprs | {alias: F.count_distinct(alias) for alias in distinct_cols}
    )
    if levels is None:
        return df.groupBy(*group_cols).agg(*agg_exprs)

    # Distinct counts are additive only across columns functionally dependent on the counted key:
    # an order has one year but many brands. Expand fact rows only for totals over the non-additive
    # columns, then roll up the remaining totals from those much smaller partial results.
    non_additive_mask = sum(
        bit
        for name, bit in _grouping_bits(group_cols).items()
        if not all(
            view.determines(key, group_cols[name]) for key in distinct_cols.values()
        )
    )
    base_levels = sorted({level & non_additive_mask for level in levels})

    def aggregate_base_levels(input_df: DataFrame) -> DataFrame:
        expanded_df = _expand_grouping_sets(input_df, group_cols, base_levels)
        return expanded_df.groupBy(
            F.col(TOTAL_LEVEL).alias("_recounted"), *group_cols
        ).agg(*agg_exprs)

    partial_df = aggregate_base_levels(df)
    size = view.model.size(view.fact)
    if size.is_large and len(base_levels) > 1 and len(distinct_cols) == 1:
        [(alias, key)] = distinct_cols.items()
        if key != partition_key and view.model.size(table_of(key)).has_many(
            unqualified_name(key)
        ):
            # Repartition by the counted key so rows are expanded and counted within each task.
            # Pre-aggregate first so a hot key contributes only one row per group.
            preaggregated_df = _aggregate_by_key(df, group_cols, alias, merge_exprs)
            partial_df = aggregate_base_levels(
                preaggregated_df.repartition(size.tasks, alias)
            ).to(partial_df.schema)
    if size.is_large and any(
        table_of(column) == view.fact for column in group_cols.values()
    ):
        # Grouping by a fact column may barely reduce the row count, so repartition before expanding.
        partial_df = partial_df.repartition(size.tasks, *group_cols)
    return (
        _expand_grouping_sets(partial_df, group_cols, levels)
        .where(F.col(TOTAL_LEVEL).bitwiseAND(non_additive_mask) == F.col("_recounted"))
        .groupBy(TOTAL_LEVEL, *group_cols)
        .agg(*alias_columns(merge_exprs))
    )


def _build_aggregate_inputs(
    view: FactView,
    aggregates: Mapping[str, Aggregate],
    group_cols: Mapping[str, str],
    filters: Sequence[Condition],
) -> tuple[DataFrame, dict[str, str], str | None]:
    """Return the filtered rows with their grouping columns and an input column per aggregate.

    Also return a mapping of alias to qualified column for inputs that still need a distinct count,
    and the column the rows were repartitioned by during the joins, if any.
    """
    local_aggs = {alias: agg for alias, agg in aggregates.items() if _is_row_local(agg)}
    non_local_aggs = [
        agg for alias, agg in aggregates.items() if alias not in local_aggs
    ]
    conditions = [
        condition for agg in aggregates.values() for condition in agg.conditions
    ]
    context_cols = [
        *group_cols.values(),
        *(agg.column for agg in non_local_aggs),
        *referenced_columns(conditions),
    ]
    required_cols = [*context_cols, *referenced_columns(filters)]
    origin_cols = sorted({view.origin(column) for column in required_cols})

    measure_cols = [agg.column for agg in local_aggs.values() if agg.column]
    df = view.read(view.fact, [*origin_cols, *measure_cols], filters)
    # Aggregates that differ only in their conditions, such as cross-tab cells, share one input
    # column until after the joins.
    shared_aliases = {
        (agg.function, agg.column): alias for alias, agg in local_aggs.items()
    }
    shared_aggs = {alias: local_aggs[alias] for alias in shared_aliases.values()}
    df = df.withColumns(
        {alias: _aggregate_input(agg) for alias, agg in shared_aggs.items()}
    )
    unique_key = None
    if (
        len(origin_cols) == 1
        and local_aggs
        and not any(agg.is_additive for agg in non_local_aggs)
    ):
        # All required columns depend on one key (e.g. order attributes on the order id), so
        # pre-aggregate the fact to one row per key before joining. The join reuses that shuffle.
        (unique_key,) = origin_cols
        if view.split_key(required_cols, [agg.column for agg in non_local_aggs]):
            df = view.split(df, unique_key)
        df = df.groupBy(joined_column(unique_key)).agg(
            *alias_columns(_merge_expressions(shared_aggs))
        )

    columns = {name: joined_column(column) for name, column in group_cols.items()}
    distinct_cols = {}
    for alias, agg in aggregates.items():
        if alias in local_aggs:
            value = F.col(shared_aliases[agg.function, agg.column])
        elif agg.function == "distinct" and agg.column != unique_key:
            value, distinct_cols[alias] = joined_column(agg.column), agg.column
        else:
            value = _aggregate_input(agg)
        columns[alias] = (
            F.when(combine_conditions(agg.conditions), value)
            if agg.conditions
            else value
        )
    # Joins and distinct counts hold their keys in memory, so partition to limit the keys per task.
    partition_key = (
        None if unique_key else view.split_key(required_cols, distinct_cols.values())
    )
    return (
        view.join(df, context_cols, filters, partition_key).select(
            *alias_columns(columns)
        ),
        distinct_cols,
        partition_key,
    )


def _aggregate_by_key(
    df: DataFrame,
    group_cols: Mapping[str, str],
    key: str,
    merge_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per group and `key` value, merging all other aggregate columns."""
    agg_exprs = alias_columns(
        {alias: expr for alias, expr in merge_exprs.items() if alias != key}
    )
    return df.groupBy(*group_cols, key).agg(*agg_exprs) if agg_exprs else df.distinct()


def _merge_expressions(aggregates: Mapping[str, Aggregate]) -> dict[str, Column]:
    return {
        alias: _MERGE_FUNCTIONS[agg.function](alias)
        for alias, agg in aggregates.items()
    }


def _is_row_local(aggregate: Aggregate) -> bool:
    is_on_fact = (
        aggregate.column is None or table_of(aggregate.column) == aggregate.fact
    )
    return is_on_fact and aggregate.function != "distinct"


def _aggregate_input(aggregate: Aggregate) -> Column:
    if aggregate.column is None:
        return F.lit(1)
    value = joined_column(aggregate.column)
    return value.isNotNull().cast("int") if aggregate.is_count else value


def _grouping_bits(group_cols: Mapping[str, str]) -> dict[str, int]:
    return {
        name: 1 << position for position, name in enumerate(reversed(list(group_cols)))
    }


def _expand_grouping_sets(
    df: DataFrame, group_cols: Mapping[str, str], levels: Sequence[int]
) -> DataFrame:
    """Emit each row once per level, setting that level's rolled-up columns to null."""
    level = F.col(TOTAL_LEVEL)
    masked_cols = {
        name: F.when(level.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in _grouping_bits(group_cols).items()
    }
    return df.withColumn(TOTAL_LEVEL, F.explode(F.lit(list(levels)))).withColumns(
        masked_cols
    )


def _measure_expression(measure: Measure, aliases: Mapping[Aggregate, str]) -> Column:
    if isinstance(measure, Ratio):
        operands = [_measure_expression(agg, aliases) for agg in measure.parts]
        return (
            ratio(*operands)
            if measure.decimals is None
            else exact_ratio(*operands, measure.decimals)
        )
    value = or_zero(aliases[measure]) if measure.is_count else F.col(aliases[measure])
    return value.cast(measure.data_type) if measure.data_type else value

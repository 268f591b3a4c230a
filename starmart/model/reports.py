"""Report tables: the shapes in which charts and pivot tables read a model."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import ModelError
from starmart.functions.numbers import or_zero, ratio
from starmart.model.definition import Field, Model
from starmart.model.evaluation import TOTAL_LEVEL, Measures, evaluate
from starmart.model.joins import Columns, output_names
from starmart.model.measures import Condition, equals, row_count
from starmart.model.relationships import Relationship, unqualified_name
from starmart.operators.frames import join_null_safe, union_all, with_global_aggregates
from starmart.operators.ranking import top_n_per_group
from starmart.operators.sizing import TableSize
from starmart.operators.windows import SlicedWindows
from starmart.scratch import materialize

Filters = Sequence[Condition]


def subtotals(
    model: Model, measures: Measures, path: Columns, filters: Filters = ()
) -> DataFrame:
    """A drill-down table. `total_level` counts the last columns of `path` that are left out."""
    levels = [2**left_out - 1 for left_out in range(len(path) + 1)]
    table = evaluate(model, measures, path, filters, levels)
    return table.withColumn(TOTAL_LEVEL, F.bit_count(TOTAL_LEVEL))


def cube(
    model: Model, measures: Measures, slicers: Columns, filters: Filters = ()
) -> DataFrame:
    """The measures for every subset of the slicers; `total_level` has a bit for each left out."""
    return evaluate(model, measures, slicers, filters, range(2 ** len(slicers)))


def crosstab(
    model: Model,
    measure: str,
    rows: Columns,
    across: str,
    values: Sequence[object],
    filters: Filters = (),
) -> DataFrame:
    """A cross-tab with a column for each listed value of `across`, and a total over all values."""
    whole = model.measure(measure)
    cells = {
        f"{measure}_{value}": whole.only(equals(across, value)) for value in values
    }
    return evaluate(model, {**cells, f"{measure}_total": whole}, rows, filters)


def with_shares(
    table: DataFrame, within: Sequence[str], shares: Mapping[str, str]
) -> DataFrame:
    """Add each row's share of additive measures among all the rows that agree in `within`."""
    totals = {name: F.sum(measure) for name, measure in shares.items()}
    summed = SlicedWindows(within).totals(materialize(table), **totals)
    return summed.withColumns(
        {name: ratio(measure, name) for name, measure in shares.items()}
    )


def top_n(
    model: Model,
    measure: str,
    item: str,
    n: int,
    within: Columns = (),
    filters: Filters = (),
) -> DataFrame:
    """The best items of each group and, marked `is_overall`, of all groups together.

    Ties share a `rank` and are all kept. A null item is not ranked, but counts towards the total
    that `share` is taken of.
    """
    groups = output_names(within)
    item_name = unqualified_name(item)
    # The item is the lowest bit of a level, and the groups are the bits above it.
    overall = 2 ** (len(groups) + 1) - 2
    over_items = [1, overall + 1]
    levels = sorted({0, overall, *over_items})
    table = materialize(
        evaluate(model, [measure], {**groups, item_name: item}, filters, levels)
    )
    table = table.withColumn("is_overall", F.col(TOTAL_LEVEL) >= overall)
    keys = ["is_overall", *groups]
    is_total = F.col(TOTAL_LEVEL).isin(over_items)
    totals = table.where(is_total).select(*keys, F.col(measure).alias("_total"))
    leaders = top_n_per_group(
        table.where(F.col(item_name).isNotNull()), keys, measure, n
    )
    return join_null_safe(leaders, totals, keys, "left").select(
        *keys, item_name, measure, "rank", ratio(measure, "_total").alias("share")
    )


def evaluate_through_bridge(
    model: Model,
    measures: Measures,
    bridge: Relationship,
    by: str,
    filters: Filters = (),
) -> DataFrame:
    """The measures by a column on the far side of a many-to-many relationship.

    A fact row counts in full under each value it is linked to, and under null if there is none. The
    rows therefore do not add up; one more, marked `is_total`, counts every fact row once.
    """
    links = model.tables[bridge.target_table].select(
        F.col(unqualified_name(bridge.target)).alias("_link"),
        F.col(unqualified_name(by)).alias("_linked"),
    )
    near = bridge.source_table
    # Stored links reach the join through a shuffle of their own, so that a hot key can be split.
    links = materialize(links.distinct())
    fanned_out = model.tables[near].join(
        TableSize(links).as_lookup(links),
        F.col(unqualified_name(bridge.source)) == F.col("_link"),
        "left",
    )
    bridged = replace(
        model,
        tables=ChainMap({near: fanned_out}, model.tables),
        sized_by={**model.sized_by, near: model.size(near)},
    )
    parts = evaluate(
        bridged, measures, {unqualified_name(by): f"{near}._linked"}, filters
    )
    whole = evaluate(model, measures, filters=filters)
    return union_all(
        table.select(F.lit(is_total).alias("is_total"), "*")
        for is_total, table in ((False, parts), (True, whole))
    )


def relationship_coverage(
    model: Model, relationship: Relationship, measure: str
) -> DataFrame:
    """One row on how many of a dimension's members a fact uses, and how much of it finds one."""
    if not model.measure(measure).is_additive:
        raise ModelError(f"'{measure}' does not add up over members")
    measures = {
        "rows": row_count(relationship.source_table),
        measure: model.measure(measure),
    }
    matched = F.col("member").isNotNull()
    summary = evaluate(model, measures, {"member": relationship.target}).agg(
        F.count("member").alias("used_members"),
        or_zero(F.sum(F.when(matched, F.col("rows")))).alias("matched_rows"),
        or_zero(F.sum(F.when(~matched, F.col("rows")))).alias("unmatched_rows"),
        or_zero(F.sum(F.when(matched, F.col(measure)))).alias(f"matched_{measure}"),
    )
    members = model.tables[relationship.target_table]
    counted = with_global_aggregates(summary, members, member_count=F.count("*"))
    return counted.select("member_count", *summary.columns)


def build_formatted_report(
    model: Model, measures: Sequence[str], by: Sequence[str], filters: Filters = ()
) -> DataFrame:
    """A table as readers see it: the model's names and formats applied, hidden fields left out.

    A hidden column still groups. Each column's heading is in its metadata, as `caption`.
    """
    groups = {f"_group_{no}": column for no, column in enumerate(by)}
    shown = []
    for result, address in [*groups.items(), *zip(measures, measures)]:
        field = model.fields.get(address, Field())
        if not field.hidden:
            name = field.name or address.rpartition(".")[2]
            value = field.format(F.col(result)) if field.format else F.col(result)
            shown.append(value.alias(name, metadata={"caption": field.caption or name}))
    return evaluate(model, measures, groups, filters).select(*shown)

"""Operators for parent-child hierarchies of any depth, which may contain orphans and cycles.

Both operators use pointer doubling: each iteration doubles the distance to a member's tracked
ancestor, so a chain of depth d takes about log2(d) iterations and no closure table is ever built.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import flag_foreign_key_match
from starmart.operators.frames import alias_columns, union_all
from starmart.scratch import materialize

PATH_SEPARATOR = "|"


def flatten_hierarchy(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each member's `chain_status`, `top_id`, `depth`, `path` from the root and `children`.

    An ancestor chain is 'ok' if it ends at a member without a parent, 'orphan' if it ends at one
    whose parent is unknown, and 'cycle' if it never ends; a cycle has no root, depth or path.
    """
    chains_df = materialize(
        _resolve_parents(df, key, parent_key).select(
            "_member",
            "_above",
            F.col("_member").alias("top_id"),
            F.when(F.col(parent_key).isNull(), "ok")
            .otherwise("orphan")
            .alias("chain_status"),
            F.lit(0).alias("depth"),
            F.col("_member").cast("string").alias("path"),
        )
    )
    at_root = F.col("_above").isNull()
    # Each iteration resolves at least one chain while any finite chain is pending. Once an
    # iteration resolves none, all remaining chains lead into cycles.
    prev_pending_count = None
    pending_count = chains_df.where(~at_root).count()
    while pending_count not in (0, prev_pending_count):
        extended_df = _join_parent(chains_df.where(~at_root), chains_df).select(
            "own._member",
            "upper._above",
            "upper.top_id",
            "upper.chain_status",
            (F.col("own.depth") + F.col("upper.depth") + 1).alias("depth"),
            F.concat_ws(PATH_SEPARATOR, "upper.path", "own.path").alias("path"),
        )
        chains_df = materialize(
            chains_df.where(at_root).unionByName(extended_df).hint("rebalance")
        )
        prev_pending_count = pending_count
        pending_count = chains_df.where(~at_root).count()

    child_counts_df = (
        df.where(F.col(parent_key) != F.col(key))
        .groupBy(F.col(parent_key).alias(key))
        .agg(F.count("*").alias("children"))
    )
    flattened_df = chains_df.select(
        F.col("_member").alias(key),
        F.when(at_root, F.col("chain_status")).otherwise("cycle").alias("chain_status"),
        *(
            F.when(at_root, F.col(name)).alias(name)
            for name in ("top_id", "depth", "path")
        ),
    )
    return flattened_df.join(child_counts_df, key, "left").fillna({"children": 0})


def subtree_totals(
    df: DataFrame, key: str, parent_key: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum `amounts` over each member and all of its descendants.

    Each member counts once, so all members of a cycle get the total of the cycle and its subtrees.
    """
    sums = [F.sum(name).alias(name) for name in amounts]
    # After k iterations, `_above` is the ancestor 2^k levels up, the amounts cover descendants
    # fewer than 2^k levels down, and `_least` is the minimum ID fewer than 2^k levels up.
    state_df = materialize(
        _resolve_parents(df, key, parent_key).select(
            "_member",
            "_above",
            F.col("_member").alias("_least"),
            *alias_columns(amounts),
        )
    )
    prev_reached_count = None
    while True:
        has_smaller_id = F.col("upper._least") < F.col("own._least")
        advanced_df = _join_parent(state_df, state_df).select(
            "own._member",
            "upper._above",
            F.least("own._least", "upper._least").alias("_least"),
            (has_smaller_id & F.col("upper._above").isNotNull()).alias("_lowered"),
            *(f"own.{name}" for name in amounts),
        )
        propagated_df = state_df.where(F.col("_above").isNotNull()).select(
            F.col("_above").alias("_member"), F.lit(True).alias("_reached"), *amounts
        )
        state_aggs = [
            F.max(col).alias(col)
            for col in ("_above", "_least", "_lowered", "_reached")
        ]
        state_df = materialize(
            union_all([advanced_df, propagated_df])
            .groupBy("_member")
            .agg(*state_aggs, *sums)
        )
        reached_count, changed_count = state_df.agg(
            F.count_if("_reached"), F.count_if("_lowered")
        ).first()
        # Once the reached count stops decreasing, the reached members are exactly those on cycles.
        # Once `_least` has converged, it identifies their cycle.
        if reached_count in (0, prev_reached_count) and not changed_count:
            break
        prev_reached_count = reached_count

    totals_df = state_df.where(F.col("_reached").isNull()).select("_member", *amounts)
    if reached_count:
        cyclic_df = state_df.where("_reached").select(
            "_member", F.col("_least").alias("_loop")
        )
        amounts_df = df.select(F.col(key).alias("_member"), *alias_columns(amounts))
        incoming_df = (
            amounts_df.join(state_df.select("_member", "_above"), "_member")
            .groupBy(F.col("_above").alias("_member"))
            .agg(*sums)
        )
        cycle_totals_df = materialize(
            incoming_df.join(cyclic_df, "_member").groupBy("_loop").agg(*sums)
        )
        totals_df = totals_df.unionByName(
            cyclic_df.join(cycle_totals_df, "_loop").drop("_loop")
        )
    return totals_df.withColumnRenamed("_member", key)


def _resolve_parents(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Set `_above` to each member's parent, or to null if it has none or the parent is unknown."""
    return flag_foreign_key_match(df, parent_key, df, key, "_has_parent").withColumns(
        {
            "_member": F.col(key),
            "_above": F.when(F.col("_has_parent"), F.col(parent_key)),
        }
    )


def _join_parent(df: DataFrame, all_members_df: DataFrame) -> DataFrame:
    """Left join each row (aliased `own`) to the ancestor in its `_above` (aliased `upper`)."""
    join_condition = F.col("own._above") == F.col("upper._member")
    return df.alias("own").join(all_members_df.alias("upper"), join_condition, "left")

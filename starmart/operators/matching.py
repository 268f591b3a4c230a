"""Entity resolution for records that share an identifier."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.scratch import materialize


def match_records(df: DataFrame, key: str, identifiers: Sequence[Column]) -> DataFrame:
    """Return each record's `master_id` (minimum key in its connected component) and `group_size`.

    Records match when any of the string `identifiers` is equal and non-null. Each is linked only
    to the minimum key with that value, so a value shared by n records produces n edges, not n^2.
    """
    ids_df = materialize(
        df.select(
            F.col(key).alias("node"),
            F.posexplode(F.array(*identifiers)).alias("kind", "value"),
        ).where(F.col("value").isNotNull())
    )
    shared_df = materialize(
        ids_df.groupBy("kind", "value")
        .agg(F.min("node").alias("other"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    labels = connected_components(
        ids_df.join(shared_df, ["kind", "value"]).select("node", "other")
    )
    groups_df = materialize(
        labels.groupBy("component").agg(
            F.min("node").alias("master_id"), F.count("*").alias("group_size")
        )
    )
    matched_df = labels.join(groups_df, "component").withColumnRenamed("node", key)
    return (
        df.select(key)
        .join(matched_df, key, "left")
        .select(
            key,
            F.coalesce("master_id", key).alias("master_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (`node`, `other`) edge list with its connected `component`.

    Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the lowest-ranked node among itself and
    its neighbours. The graph shrinks by a constant factor on average, so even a long chain
    converges in a logarithmic number of progressively cheaper iterations.
    """
    contractions = []
    for iteration in count():
        edges = materialize(_deduplicate_edges(edges))
        if edges.isEmpty():
            break
        # Rank by node ID first, so stars centred on their minimum node collapse in one iteration.
        rank = F.xxhash64("other", F.lit(iteration)) if iteration else F.col("other")
        endpoints = F.explode(F.array("node", "other"))
        neighbours = edges.withColumn("end", endpoints).select(
            "end", endpoints.alias("other")
        )
        parents = materialize(
            neighbours.groupBy(F.col("end").alias("node")).agg(
                F.min_by("other", rank).alias("component")
            )
        )
        contractions.append(parents)
        edges = _relabel_nodes(_relabel_nodes(edges, "node", parents), "other", parents)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    while contractions:
        labels = _relabel_nodes(contractions.pop(), "component", labels)
    return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate undirected edges and self-loops."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component label, if it has one."""
    lookup_df = labels.select(
        F.col("node").alias("_old"), F.col("component").alias("_new")
    )
    joined_df = df.join(lookup_df, F.col(node_col) == F.col("_old"), "left")
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).drop(
        "_old", "_new"
    )

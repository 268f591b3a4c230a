"""Near-duplicate clustering from verified links, without materializing all pairs in a cluster.

After comparing a set of nodes, a task emits two values per node: the number of rows it is linked
to, and the smallest node in its local connected component. This takes one row per node however
dense the graph is, and preserves both the exact link counts and the connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.matching import connected_components
from starmart.scratch import materialize

LINK_REPORT_SCHEMA = "node long, other long, n_links long"


def summarize_links(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return the local component root and link count of each linked node.

    `left` and `right` list each edge once, as indices into `nodes`. `row_counts` is the number of
    rows that each node represents.
    """
    src = np.append(left, right)
    dst = np.append(right, left)
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, row_counts[dst])
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, src, dst)
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        crosses_components = parent[src] != parent[dst]
        src = parent[src[crosses_components]]
        dst = parent[dst[crosses_components]]
    has_links = n_links > 0
    return pa.table({"node": nodes, "other": nodes[parent], "n_links": n_links}).filter(
        has_links
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to an `other` with its component's smallest node as `class_id`."""
    members = connected_components(edges.select("node", "other"))
    min_nodes = materialize(
        members.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    return members.join(min_nodes, "component").drop("component")


def assign_components(
    members: DataFrame, components: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each member's `id`, `n_links` and `class_id`, flagging representatives as `kept`.

    `members` maps each id to the `node` that represents all its exact `copies`, or to null if it
    cannot be linked. `link_counts` may have any number of rows per `node`; `n_links` is summed.
    """
    totals = materialize(
        link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    class_id = F.coalesce("class_id", "node", "id")
    return (
        members.join(totals, "node", "left")
        .join(components, "node", "left")
        .select(
            "id",
            F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
            class_id.alias("class_id"),
            class_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )

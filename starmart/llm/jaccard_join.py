"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

The forest follows Bawa, Condie and Ganesan (2005).

1. Deduplicate texts with identical shingle sets, keeping one representative and a copy count.
2. Label each text with a string of MinHash digits per tree. The sorted labels represent the tree's
   prefix trie, where a text's longest prefix match is always with one of its two neighbours.
3. Shorten the required prefix one digit at a time until the target recall is reached. Texts under
   the same trie node at that depth are candidates.
4. Verify candidates on their full shingle sets. Texts that share trie nodes are partitioned into
   bounded blocks, and two blocks are compared as a tile if they share a node. Each text is shuffled
   once per tile instead of once per pair, and large groups are spread across many tasks.
5. If a group exceeds one block, first compare it with its centroid: the shingles found in most of
   its texts. Jaccard distance is a metric, so texts within half the allowed distance of the
   centroid (the core) are all linked to each other. These links are simply counted, in linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import join_annotations, pack_columns, unpack_columns
from starmart.llm.links import (
    LINK_REPORT_SCHEMA,
    assign_components,
    find_connected_components,
    summarize_links,
)
from starmart.llm.minhash import (
    minhash_signatures,
    majority_shingles,
    overlaps,
    shingle_sets,
    jaccard_similarities,
)
from starmart.llm.words import mix64
from starmart.llm.workers import text_bytes, make_text_udf
from starmart.operators.frames import join_null_safe
from starmart.scratch import materialize, stored

_DIGIT, _DIGITS = np.dtype(">u2"), 8
_LABEL_BYTES = _DIGITS * _DIGIT.itemsize
# Prevents floating-point error from including a text that is just outside the core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class LshForestConfig:
    """Settings for finding pairs with Jaccard similarity >= `threshold` at the target `recall`.

    A block holds about `block_texts` texts or `block_shingles` shingles, whichever comes first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    block_texts: int = 512
    block_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= self.expected_recall(1)):
            raise ValueError("so few trees cannot reach that recall at that threshold")

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares `depth` digits in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees


def link_similar_texts(
    documents: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Cluster near-duplicate texts, returning `n_links`, `class_id` and `kept` per `doc_id`.

    `n_links` counts the other documents at or above the threshold, `class_id` identifies the
    connected component, and `kept` marks its smallest id. Words are split on ASCII whitespace, with
    ASCII letters lowercased. A `text` shorter than a shingle counts as one shingle. Documents with
    null text, no words or a null id have no links. Rows with the same id are deduplicated to the
    text with the smallest hash. Other columns are ignored. Empty input returns an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    sketch_udf = make_text_udf(
        documents.sparkSession,
        partial(_compute_sketches, forest),
        "fingerprint binary, size long, labels binary, probe_depth int",
    )
    sketches = stored(
        texts.select("id", "text_hash", sketch_udf("text").alias("sketch"))
        .groupBy("id")
        .agg(F.min(F.struct("text_hash", "sketch.*")).alias("chosen"))
        .select("id", "chosen.*")
    )
    is_linkable = F.col("id").isNotNull() & (F.col("size") > 0)
    representative = F.min(
        F.struct(
            F.col("id").alias("node"), "text_hash", "size", "labels", "probe_depth"
        )
    )
    distinct = stored(
        sketches.where(is_linkable)
        .groupBy("fingerprint")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select("fingerprint", "copies", "first.*")
    )

    matches = _find_prefix_matches(
        distinct, forest, choose_prefix_depth(distinct, forest)
    )
    link_reports = materialize(
        _compute_links(texts.withColumnRenamed("id", "node"), matches, distinct, forest)
    )
    members = sketches.select(
        "id", F.when(is_linkable, F.col("fingerprint")).alias("fingerprint")
    )
    members = members.join(
        distinct.select("fingerprint", "node", "copies"), "fingerprint", "left"
    )
    return assign_components(
        members, find_connected_components(link_reports), link_reports
    ).withColumnRenamed("id", "doc_id")


def drop_similar_texts(
    documents: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Drop the near-duplicates identified by `link_similar_texts`, preserving all input columns."""
    duplicate_ids = (
        link_similar_texts(documents, forest).where("not kept").select("doc_id")
    )
    packed = pack_columns(documents, doc_id=F.col("doc_id"))
    return unpack_columns(
        join_annotations(packed, duplicate_ids, ["doc_id"], "left_anti")
    )


def choose_prefix_depth(sketches: DataFrame, forest: LshForestConfig) -> int:
    """Shorten the prefix until both the expected and the measured recall reach the target.

    Recall is measured by comparing each text with a probe: a copy with just enough shingles removed
    to put it at the threshold. `probe_depth` is the length of their longest common prefix.
    """
    depth_counts = dict(sketches.groupBy("probe_depth").count().collect())
    n_matched = 0
    for depth in range(_DIGITS, 1, -1):
        n_matched += depth_counts.get(depth, 0)
        measured_recall = n_matched / sum(depth_counts.values()) if depth_counts else 1
        if min(measured_recall, forest.expected_recall(depth)) >= forest.recall:
            return depth
    return 1


def _compute_sketches(forest: LshForestConfig, texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, forest.shingle_words)
    signatures = minhash_signatures(shingles, forest.trees * _DIGITS, forest.seed)
    n_removed = shingles.counts - np.ceil(shingles.counts * forest.threshold).astype(
        np.int64
    )
    probe_cutoffs = (
        np.append(shingles.hashes, np.uint64(0))[shingles.bounds[:-1] + n_removed] >> 32
    )
    matches_probe = (signatures >= probe_cutoffs[:, None]).reshape(
        -1, forest.trees, _DIGITS
    )
    fingerprints = [
        xxhash.xxh3_128_digest(shingles.hashes[start:end])
        for start, end in pairwise(shingles.bounds)
    ]
    columns = {
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "size": shingles.counts,
        "labels": pa.array(
            [row.tobytes() for row in mix64(signatures).astype(_DIGIT)], pa.binary()
        ),
        "probe_depth": matches_probe.cumprod(axis=2)
        .sum(axis=2)
        .max(axis=1)
        .astype(np.int32),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_prefix_matches(
    distinct: DataFrame, forest: LshForestConfig, depth: int
) -> DataFrame:
    """Return one row per text and shared trie `branch` at `depth`, with its min id as `leader`."""
    prefix_bytes = depth * _DIGIT.itemsize

    def filter_adjacent_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = text_bytes(batch["label"])[0].reshape(-1, _LABEL_BYTES)[
                :, :prefix_bytes
            ]
            # Keep the first and last rows for now, since they may match rows in adjacent batches.
            same_prefix = np.concatenate(
                [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
            )
            yield batch.filter(same_prefix[1:] | same_prefix[:-1])

    label = F.substring("labels", F.col("tree") * _LABEL_BYTES + 1, _LABEL_BYTES)
    leaves = stored(
        distinct.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
        )
        .select("tree", label.alias("label"), "node")
        .orderBy("tree", "label", "node")
        .mapInArrow(filter_adjacent_matches, "tree int, label binary, node long")
        .select(
            "node",
            F.xxhash64("tree", F.substring("label", 1, prefix_bytes)).alias("branch"),
        )
    )
    branches = leaves.groupBy("branch").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return stored(leaves.join(stored(branches.where("n > 1").drop("n")), "branch"))


def _compute_links(
    texts: DataFrame, matches: DataFrame, distinct: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Build link reports by counting pairs within cores and verifying other candidates in tiles.

    Texts are grouped by their smallest leader id (`home`). This is only an optimization: with any
    grouping, every candidate pair is either within one core or compared in exactly one tile.
    """
    node_groups = matches.groupBy("node").agg(F.min("leader").alias("home"))
    nodes = stored(
        node_groups.join(distinct.select("node", "text_hash", "size", "copies"), "node")
    )
    core_members = _find_core_members(
        texts,
        stored(_assign_blocks(nodes, ["home"], forest).where("parts > 1")),
        forest,
    )
    nodes_with_core = nodes.join(core_members.select("node", "core"), "node", "left")
    blocks = stored(_assign_blocks(nodes_with_core, ["home", "core"], forest))

    core_totals = core_members.groupBy("core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    core_links = core_members.join(stored(core_totals), "core").withColumn(
        "n_links", F.expr("total - copies")
    )
    verified_links = _verify(texts, _plan_block_comparisons(matches, blocks), forest)
    return verified_links.unionByName(core_links.select(verified_links.columns))


def _assign_blocks(
    nodes: DataFrame, group_cols: list[str], forest: LshForestConfig
) -> DataFrame:
    """Hash-partition each group into blocks of the target size, adding `parts`, `part` and `block`."""
    blocks_needed = F.greatest(
        F.count("*") / forest.block_texts, F.sum("size") / forest.block_shingles
    )
    block_counts = stored(
        nodes.groupBy(*group_cols).agg(F.ceil(blocks_needed).alias("parts"))
    )
    return (
        join_null_safe(nodes, block_counts, group_cols, "inner")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("block", F.xxhash64("part", *group_cols))
    )


def _find_core_members(
    texts: DataFrame, oversized_groups: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Find the texts close enough to their group's centroid to be in its core.

    The `core` id is the group's `home` id. The centroid is estimated from one block. Links are exact
    for any centroid; a poor estimate only makes the core smaller.
    """

    def compute_centroid(table: pa.Table) -> pa.Table:
        centroid = majority_shingles(
            shingle_sets(table["text"].combine_chunks(), forest.shingle_words)
        )
        return table.select(["home", "parts"])[:1].append_column(
            "centre", [[centroid.tobytes()]]
        )

    def filter_near_centroid(table: pa.Table, centroids: pa.Table) -> pa.Table:
        members = table.select(["node", "copies", "home"])
        if not (table and centroids):
            return members[:0]
        shingles = shingle_sets(table["text"].combine_chunks(), forest.shingle_words)
        similarities = jaccard_similarities(
            shingles, np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        )
        return members.filter(similarities >= (1 + forest.threshold) / 2 + _CORE_MARGIN)

    members = stored(
        texts.join(oversized_groups, ["node", "text_hash"]).dropDuplicates(["node"])
    )
    centroids = stored(
        members.where("part = 0")
        .groupBy("home")
        .applyInArrow(compute_centroid, "home long, parts long, centre binary")
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return stored(
        members.groupBy("home", "part")
        .cogroup(centroids.groupBy("home", "part"))
        .applyInArrow(filter_near_centroid, "node long, copies long, home long")
        .withColumnRenamed("home", "core")
    )


def _plan_block_comparisons(matches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each text with candidates outside its core, its `block` and their blocks (`meets`)."""
    block_matches = matches.join(blocks.select("node", "core", "block"), "node")
    outside_core = F.filter(
        "present", lambda x: F.coalesce(x["core"] != F.col("core"), F.lit(True))
    )
    candidate_blocks = stored(
        block_matches.groupBy("branch")
        .agg(F.collect_set(F.struct("core", "block")).alias("present"))
        .withColumn("core", F.explode(F.array_distinct("present.core")))
        .select("branch", "core", F.sort_array(outside_core["block"]).alias("blocks"))
        .where(F.size("blocks") > 0)
    )
    paired_blocks = (
        join_null_safe(block_matches, candidate_blocks, ["branch", "core"], "inner")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("meets"))
    )
    return stored(
        blocks.select("node", "text_hash", "copies", "block").join(
            paired_blocks, "node"
        )
    )


def _verify(texts: DataFrame, visits: DataFrame, forest: LshForestConfig) -> DataFrame:
    def compare_tile(key: tuple, table: pa.Table) -> pa.Table:
        shingles = shingle_sets(table["text"].combine_chunks(), forest.shingle_words)
        overlap_matrix = overlaps(shingles)
        block_ids = table["block"].to_numpy()
        left, right = np.nonzero(np.triu(overlap_matrix, 1))
        intersection = overlap_matrix[left, right]
        is_linked = (
            intersection
            / (shingles.counts[left] + shingles.counts[right] - intersection)
            >= forest.threshold
        )
        if key[0] != key[1]:
            is_linked &= block_ids[left] != block_ids[right]
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        return summarize_links(nodes, copies, left[is_linked], right[is_linked])

    return (
        join_annotations(texts, visits, ["node", "text_hash"], "inner")
        .dropDuplicates(["node", "text_hash"])
        .select("node", "copies", "text", "block", F.explode("meets").alias("met"))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .groupBy("low", "high")
        .applyInArrow(compare_tile, LINK_REPORT_SCHEMA)
    )

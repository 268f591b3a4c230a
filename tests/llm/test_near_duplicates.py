"""Compare text and embedding near-duplicate detection with a brute-force pairwise reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import jaccard_join, jobs
from starmart.llm.embedding_dedup import ProjectionSearch, link_near_vectors
from starmart.llm.jaccard_join import (
    LshForestConfig,
    link_similar_texts,
    choose_prefix_depth,
)
from starmart.llm.minhash import minhash_signatures, overlaps, shingle_sets
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def shingles(text):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def text_adjacency_matrix(texts):
    sets = list(map(shingles, texts))

    def is_near_duplicate(left, right):
        min_size, max_size = sorted([len(left), len(right)])
        return 0 < 4 * max_size <= 5 * min_size and 5 * len(left & right) >= 4 * len(
            left | right
        )

    return np.array(
        [[is_near_duplicate(left, right) for right in sets] for left in sets]
    )


def reference_clusters(adjacency):
    """Return each node's ID, degree, minimum ID in its component and whether it is that minimum."""
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1)
    ):
        labels = next_labels
    return row_multiset(
        (i, row.sum() - 1, labels[i], labels[i] == i) for i, row in enumerate(adjacency)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_finds_all_text_links_in_clusters_larger_than_block(large, texts):
    cluster = [
        apply_random_edits(random_text(1, 200), seed, seed % 5) for seed in range(60)
    ]
    chain = [
        " ".join(random_text(2, 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    same_passage = [
        f"{random_text(3, 100)} {random_text(100 + seed, 30)}" for seed in range(20)
    ]
    # The first of these shares exactly 4 of 5 shingles with the second, and 4 of 6 with the third.
    borderline = [random_text(4, n_words) for n_words in (8, 9, 10)]
    corpus = [
        *texts,
        *cluster,
        *chain,
        *same_passage,
        *borderline,
        "two words",
        "one",
        None,
        "",
    ]
    result = link_similar_texts(
        documents(large, corpus), LshForestConfig(block_texts=8)
    )
    assert row_multiset(result) == reference_clusters(text_adjacency_matrix(corpus))


def test_counts_tight_cluster_links_without_pairwise_comparison(large, monkeypatch):
    original_verify = jaccard_join._verify
    block_counts = []

    def verify_spy(texts, plan, config):
        block_counts.extend(len(row.meets) for row in plan.collect())
        return original_verify(texts, plan, config)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    tight = [
        apply_random_edits(random_text(seed % 2, 300), seed, 1 + seed % 3)
        for seed in range(320)
    ]
    loose = [
        apply_random_edits(random_text(0, 300), 1000 + n_edits, n_edits)
        for n_edits in (4, 5, 6, 7)
    ]
    result = link_similar_texts(
        documents(large, tight + loose + tight[:9]), LshForestConfig(block_texts=8)
    )
    assert row_multiset(result) == reference_clusters(
        text_adjacency_matrix(tight + loose + tight[:9])
    )
    # Tiling alone would replicate each text to all twenty blocks of its cluster.
    assert 0 < sum(block_counts) < 2 * len(tight)


def test_job_finds_all_links_in_sample(compiled, sample):
    assert row_multiset(jobs.similar_texts(compiled, sample)) == reference_clusters(
        text_adjacency_matrix(read_sample_texts(sample))
    )


def test_prefix_depth_decreases_until_probe_recall_meets_target(spark):
    def choose_depth(*probe_depths, recall):
        probes = table(spark, "probe_depth int", [(depth,) for depth in probe_depths])
        return choose_prefix_depth(probes, LshForestConfig(recall=recall))

    assert choose_depth(8, 8, recall=0.99) == 8
    assert choose_depth(8, 8, recall=0.9999) == 6
    assert choose_depth(8, 3, recall=0.99) == 3
    with pytest.raises(ValueError):
        LshForestConfig(trees=2)


def test_overlaps_are_exact_and_minhash_approximates_jaccard():
    corpus = [
        apply_random_edits(random_text(i % 2, 300, vocabulary=9), i, 6)
        for i in range(100)
    ]
    sets = shingle_sets(pa.array(corpus), 5)
    expected = list(map(shingles, corpus))
    exact_overlaps = np.array(
        [[len(left & right) for right in expected] for left in expected]
    )
    assert np.array_equal(np.triu(overlaps(sets), 1), np.triu(exact_overlaps, 1))
    signatures = minhash_signatures(sets, 4000, seed=0)
    similarity = exact_overlaps[0, 2] / len(expected[0] | expected[2])
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_handles_texts_with_null_or_duplicate_ids_and_conflicting_columns(spark):
    text = random_text(1, 40)
    rows = [
        (None, None, text),
        (1, "a", text),
        (1, "a", text),
        (2, None, text),
        (3, "a", None),
    ]
    assert row_multiset(
        link_similar_texts(
            with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
        )
    ) == row_multiset(
        [(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_finds_all_vector_links_in_clusters_larger_than_window(large):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((200, 32))
    neighbors = base[:60] + rng.standard_normal((60, 32)) * 0.32
    tight = base[60] + rng.standard_normal((70, 32)) * 0.02
    loose = (
        base[61] + rng.standard_normal((70, 32)) * np.linspace(0.05, 0.35, 70)[:, None]
    )
    arc = [
        math.cos(angle) * base[62] + math.sin(angle) * base[63]
        for angle in np.arange(20) / 5
    ]
    duplicates = np.vstack([tight[:9], 7 * loose[:9]])
    vectors = rng.permutation(
        np.vstack([base, neighbors, tight, loose, arc, duplicates])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    search = ProjectionSearch(window=16, tile_vectors=10, recall=0.9999)
    result = link_near_vectors(
        table(large, VECTOR_SCHEMA, enumerate(vectors.tolist())), search
    )
    assert row_multiset(result) == reference_clusters(
        unit_vectors @ unit_vectors.T >= 0.95
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_finds_pairs_in_dense_region_of_non_duplicate_vectors(large):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((300, 64)))
    dense = rotate_vectors(np.tile(base[0], (900, 1)), math.sqrt(0.85), rng)
    neighbors = rotate_vectors(dense[:200], 0.955, rng)
    tight = rotate_vectors(np.tile(dense[-1], (100, 1)), 0.999, rng)
    borderline = rotate_vectors(tight[:20], 0.9501, rng)
    unit_vectors = rng.permutation(
        np.vstack([base, dense, neighbors, tight, borderline])
    )
    search = ProjectionSearch(window=4, tile_vectors=100, recall=0.9999)
    result = link_near_vectors(
        table(large, VECTOR_SCHEMA, enumerate(unit_vectors.tolist())), search
    )
    assert row_multiset(result) == reference_clusters(
        unit_vectors @ unit_vectors.T >= 0.95
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    linked_rows = [
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, None),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *linked_rows,
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, None)
    ]
    result = link_near_vectors(
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    )
    assert row_multiset(result) == row_multiset(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_pass_count_grows_with_vector_count():
    search = ProjectionSearch()
    assert search.passes(0) == 1 < search.passes(10**4) < search.passes(10**9) < 100


def test_empty_input_returns_empty_result(spark):
    assert link_similar_texts(documents(spark, [])).isEmpty()
    assert link_near_vectors(table(spark, VECTOR_SCHEMA, [])).isEmpty()

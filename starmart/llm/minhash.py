"""Shingle sets, MinHash signatures and exact intersection sizes for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.words import HashedTexts, hash_windows, hash_words
from starmart.llm.workers import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    text_slices,
)

# Maximum number of matrix cells or pairs that `overlaps` holds in memory per batch.
_CELLS_PER_BATCH = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> HashedTexts:
    """Return the sorted, distinct `width`-word shingle hashes of each ASCII-lowercased text."""
    sets = []
    for batch in text_slices(texts):
        windows = hash_windows(hash_words(batch, lower=True), width)
        for start, end in pairwise(windows.bounds):
            shingles = np.sort(windows.hashes[start:end])
            sets.append(shingles[run_starts(shingles)])
    hashes = np.concatenate([np.empty(0, np.uint64), *sets])
    return HashedTexts(hashes, sizes_to_offsets([len(shingles) for shingles in sets]))


def minhash_signatures(sets: HashedTexts, n_hashes: int, seed: int) -> np.ndarray:
    """Return the top 32 bits of the lowest-ranked shingle for each text and random permutation."""
    hash_params = np.random.default_rng(seed).integers(
        2**32, size=(n_hashes, 2), dtype=np.uint32
    )
    shingles = (sets.hashes >> 32).astype(np.uint32)
    nonempty = np.flatnonzero(sets.counts)
    signatures = np.zeros((n_hashes, len(sets.counts)), np.uint64)
    ranks = np.empty_like(shingles)
    for row, (multiplier, mask) in zip(signatures, hash_params):
        np.bitwise_xor(shingles, mask, out=ranks)
        ranks *= multiplier | 1
        inverse = np.uint32(pow(int(multiplier | 1), -1, 2**32))
        row[nonempty] = (
            np.minimum.reduceat(ranks, sets.bounds[nonempty]) * inverse ^ mask
        )
    return signatures.T


def majority_shingles(sets: HashedTexts) -> np.ndarray:
    """Return the shingles that occur in more than half of the texts."""
    shingles, doc_freq = np.unique(sets.hashes, return_counts=True)
    return shingles[2 * doc_freq > len(sets.counts)]


def jaccard_similarities(sets: HashedTexts, shingles: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of each text to one set of distinct shingles."""
    n_shared = np.bincount(
        sets.owners[np.isin(sets.hashes, shingles)], minlength=len(sets.counts)
    )
    return n_shared / np.maximum(sets.counts + len(shingles) - n_shared, 1)


def overlaps(sets: HashedTexts) -> np.ndarray:
    """Return the matrix of pairwise shingle intersection sizes. The diagonal is undefined.

    Frequent shingles are counted by matrix multiplication, and rare ones by enumerating pairs.
    """
    n_texts = len(sets.counts)
    order = np.argsort(sets.hashes)
    text_ids = sets.owners[order]
    starts = run_starts(sets.hashes[order])
    doc_freq = np.diff(starts, append=len(order))
    is_frequent = doc_freq > max(1, n_texts // 32)
    n_shared = np.zeros((n_texts, n_texts), np.int64)

    for batch in _split_into_batches(
        np.flatnonzero(is_frequent), _CELLS_PER_BATCH // n_texts
    ):
        incidence = np.zeros((len(batch), n_texts), np.float32)
        shingle_ids = np.repeat(np.arange(len(batch)), doc_freq[batch])
        incidence[
            shingle_ids, text_ids[concat_ranges(starts[batch], doc_freq[batch])]
        ] = 1
        n_shared += (incidence.T @ incidence).astype(np.int64)

    rare = np.flatnonzero((doc_freq > 1) & ~is_frequent)
    for batch in _split_into_batches(
        rare, _CELLS_PER_BATCH // doc_freq[rare].max(initial=1) ** 2
    ):
        group_sizes = np.repeat(doc_freq[batch], doc_freq[batch])
        left = np.repeat(
            text_ids[concat_ranges(starts[batch], doc_freq[batch])], group_sizes
        )
        right = text_ids[
            concat_ranges(np.repeat(starts[batch], doc_freq[batch]), group_sizes)
        ]
        n_shared += np.bincount(
            left * n_texts + right, minlength=n_shared.size
        ).reshape(n_shared.shape)
    return n_shared


def _split_into_batches(items: np.ndarray, batch_size: int) -> list[np.ndarray]:
    batch_size = max(batch_size, 1)
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]

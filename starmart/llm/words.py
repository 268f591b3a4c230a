"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.workers import sizes_to_offsets, concat_ranges, text_bytes

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Words up to this length use vectorized hashing, eight bytes at a time; longer ones are rare.
_SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class HashedTexts:
    """Word or n-gram hashes for a batch of texts; text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array, lower: bool = False) -> HashedTexts:
    """Split texts on ASCII whitespace and hash each word, optionally lowercasing ASCII letters."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return HashedTexts(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def hash_windows(words: HashedTexts, width: int) -> HashedTexts:
    """Hash each sliding window of `width` words.

    A shorter text produces a single window of all its words, or none if it has no words.
    """
    padded_offsets = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    hashes = combine_hashes(padded[shift : shift - width] for shift in range(width))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return HashedTexts(
        hashes[concat_ranges(padded_offsets[:-1], counts)], sizes_to_offsets(counts)
    )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one hash per row. A single column is returned unchanged."""
    columns = iter(columns)
    combined = next(columns)
    for column in columns:
        combined = mix64(combined) + column
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = sizes.astype(np.uint64) * _GOLDEN_GAMMA
    hashes = mix64(
        hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + sizes[i]])
    return hashes

"""Segment-level tokenization with caching, so that a worker encodes each distinct word only once.

Text is split where a space or newline follows a non-whitespace character, and where a full stop or
comma follows an ASCII letter. No byte-level or whitespace-split BPE token spans such a boundary, so
concatenating the token ids of the segments gives exactly the token ids of the full text.
"""

import hashlib
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starmart.llm.workers import text_bytes
from starmart.sources.storage import Storage

TOKENIZER_DIR = "TOKENIZER_DIR"
# A tokenizer cannot use segment-level encoding if any of its tokens matches this pattern.
SEGMENT_BOUNDARY_PATTERN = re.compile(r"[^\x00-\x20][ \n]|[A-Za-z][.,]")

# Limits on entry count and segment length, which keep a worker's cache to about 150 MB.
_REMEMBERED_SEGMENTS = 1_000_000
_REMEMBERED_BYTES = 32


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file broadcast to the workers. Equality is based on the content hash."""

    sha256: str
    content: Broadcast = field(compare=False)

    @staticmethod
    def read(spark: SparkSession, location: str) -> "TokenizerFile":
        """Read and broadcast a tokenizer file. Its size depends on the vocabulary, not the corpus."""
        content = Storage(spark).read_bytes(location)
        digest = hashlib.sha256(content).hexdigest()
        return TokenizerFile(digest, spark.sparkContext.broadcast(content))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to $TOKENIZER_DIR."""
    return f"{directory or os.environ[TOKENIZER_DIR]}/{filename}"


class SegmentEncoder:
    """Encodes full texts using a function that maps segments to packed little-endian int32 ids."""

    def __init__(self, encode_segments: Callable[[list[str]], Iterable[bytes]]):
        self._encode_segments = encode_segments
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        segments, text_offsets = _split_into_segments(texts)
        dict_encoded = segments.dictionary_encode()
        packed_ids = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, byte_offsets = text_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        list_offsets = pa.array(byte_offsets[text_offsets] // 4, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, id_bytes.view("<i4"))

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_SEGMENTS:
            self._known.clear()
        results = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        encoded = self._encode_segments(
            [segments[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, encoded, strict=True):
            results[i] = ids
            if len(segments[i]) <= _REMEMBERED_BYTES:
                self._known[segments[i]] = ids
        return results


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all segments and each text's offsets into that array."""
    data, offsets = text_bytes(texts)
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3, as does U+2581.
    may_follow_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 & 0xFC == 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_space]] = is_boundary[offsets] = True
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punctuation - 1] | 0x20
    is_boundary[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, offsets)

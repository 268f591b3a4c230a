"""Encode text as token ids using a byte-level BPE file from the `tokenizers` library."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.errors import SchemaError
from starmart.llm.segments import (
    SEGMENT_BOUNDARY_PATTERN,
    SegmentEncoder,
    TokenizerFile,
)
from starmart.llm.workers import sizes_to_offsets, text_slices

# Use larger slices than usual: more words repeat within a slice, and each is looked up only once.
_SLICE_BYTES = 8 << 20
_SEGMENTS_PER_CALL = 256


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer that appends `end_id` to each text and adds no other special tokens.

    As in `tokenizers`, a special token string in the input is encoded as that token unless
    `specials_as_text` is set.
    """

    file: TokenizerFile
    end_id: int
    specials_as_text: bool = False

    def id_type(self) -> np.dtype:
        """Return the smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        max_id = max(self.end_id, *_load(self).get_vocab().values())
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the untruncated token ids of each text. Null or empty texts yield only `end_id`."""
        for batch in text_slices(texts, _SLICE_BYTES):
            encoded = _build_encoder(self).encode(batch)
            end_offsets = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy(), end_offsets, self.end_id)
            yield from np.split(ids, end_offsets + np.arange(1, len(end_offsets) + 1))[
                :-1
            ]


@lru_cache(2)
def _load(settings: ByteBpe) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(settings.file.content.value)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
        or pre_tokenizer.add_prefix_space
        or any(
            SEGMENT_BOUNDARY_PATTERN.search(token.content)
            or token.lstrip
            or token.rstrip
            for token in added_tokens
        )
    ):
        raise SchemaError(
            "the tokenizer must be byte-level, with no token that spans words"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = settings.specials_as_text
    return tokenizer


@lru_cache(2)
def _build_encoder(settings: ByteBpe) -> SegmentEncoder:
    tokenizer = _load(settings)
    token_byte_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(token)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())

    def encode_segments(segments: list[str]) -> Iterator[bytes]:
        """Encode concatenated segments, then split the ids back into segments by byte offset."""
        for batch in batched(segments, _SEGMENTS_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                _concat_segments(batch), add_special_tokens=False
            )
            ids = np.array(
                [token_id for encoding in encodings for token_id in encoding.ids], "<i4"
            )
            segment_offsets = sizes_to_offsets(
                [len(segment.encode()) for segment in batch]
            )
            id_offsets = (
                np.searchsorted(
                    sizes_to_offsets(token_byte_lengths[ids]), segment_offsets
                )
                * ids.itemsize
            )
            id_bytes = ids.tobytes()
            yield from (
                id_bytes[start:end] for start, end in pairwise(id_offsets.tolist())
            )

    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SegmentEncoder(encode_segments)


def _concat_segments(segments: Sequence[str]) -> list[str]:
    """Concatenate adjacent segments wherever the pre-tokenizer would split them again anyway."""
    texts = [segments[0]]
    for previous, segment in pairwise(segments):
        if segment[0] in " \n" and previous[-1].isalnum():
            texts[-1] += segment
        else:
            texts.append(segment)
    return texts

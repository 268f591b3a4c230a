"""SentencePiece BPE encoding (using a prefix table) and decoding as Spark column functions.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding the pair on its own returns the same two pieces. Each prefix of a
text therefore has exactly one valid last piece: the one that ends there and is compatible with the
last piece of the preceding prefix. An Aho-Corasick automaton finds the pieces that end at each
position, a forward pass fills the table of last pieces, and backtracking recovers the token ids.
Runtime is linear in the length of the text.

The sentencepiece library loads the model, normalises text and decodes ids. It is not used to
encode documents.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from struct import pack

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.errors import SchemaError
from starmart.llm.corpus import pack_columns, unpack_columns
from starmart.llm.segments import (
    SEGMENT_BOUNDARY_PATTERN,
    SegmentEncoder,
    TokenizerFile,
)
from starmart.llm.workers import ship_package, make_text_udf

SPACE_MARKER = "▁"

_SLICE_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1_000_000
# Long and repetitive enough that a unigram model tokenizes it differently from BPE.
_VALIDATION_TEXT = (
    "Unbelievably,  antidisestablishmentarians reinterpreted 1234567 aaaaaaa thethethe"
)


class PieceModel:
    """Shuffle-free column functions for a SentencePiece BPE model with byte fallback."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._file = TokenizerFile.read(spark, location)
        _require_supported(_load_processor(self._file), _table(self._file))
        ship_package(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode a full text without BOS or EOS ids. Null or empty text gives an empty array."""
        encode_batch = partial(_encode, self._file)
        return make_text_udf(self._spark, encode_batch, "array<int>", _SLICE_BYTES)(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids, skipping null ids. A null array gives an empty string."""
        file = self._file

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode(file, id_lists)

        return F.arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF call, returning a struct of `ids` and `decoded`."""
        round_trip_batch = partial(_round_trip, self._file)
        return_type = "ids array<int>, decoded string"
        return make_text_udf(self._spark, round_trip_batch, return_type, _SLICE_BYTES)(
            text
        )


def encode_documents(
    documents: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Tokenize `text` and add the `ids`, `n_tokens` and, optionally, `decoded` columns.

    Null or empty text produces no ids, and long text is not truncated. Rows are encoded
    independently, including duplicates. Other columns pass through unless an output column has the
    same name.
    """
    encoded = (
        model.round_trip("text")
        if decode
        else F.struct(model.encode("text").alias("ids"))
    )
    packed_df = pack_columns(documents, coded=encoded)
    output_columns = {
        name: F.col("coded")[name] for name in packed_df.schema["coded"].dataType.names
    }
    return unpack_columns(
        packed_df, **output_columns, n_tokens=F.size(output_columns["ids"]).cast("long")
    )


class PrefixTable:
    """BPE encoder for normalised text in which `SPACE_MARKER` is replaced by a plain space."""

    def __init__(self, processor: SentencePieceProcessor):
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece_id, piece in self.pieces.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in self.pieces.items():
            self._automaton.add_word(piece, (piece_id, len(piece)))
        self._automaton.make_automaton()
        self._history = lru_cache(None)(self._merge_history)
        self._compatible: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        pair_cache = self._compatible
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        # -1 marks the start of the text and out-of-vocabulary characters, which never merge.
        last_ids = [-1] * (len(text) + 1)
        for pos, (piece_id, length) in self._automaton.iter(text):
            if last_ids[pos + 1] < 0:
                prev_id = last_ids[pos + 1 - length]
                pair_key = prev_id << 32 | piece_id
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._may_follow(
                        prev_id, piece_id
                    )
                if is_compatible:
                    last_ids[pos + 1] = piece_id

        ids, end = [], len(text)
        while end:
            if last_ids[end] < 0:
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
                end -= 1
            else:
                ids.append(last_ids[end])
                end -= len(self.pieces[last_ids[end]])
        return ids[::-1]

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in BPE order and check that no cross-boundary merge wins."""
        right_steps = self._history(right_id)
        if left_id < 0 or not right_steps:
            return bool(right_steps)
        left_steps = self._history(left_id)
        left_idx = 0
        right_idx = 0
        while True:
            _, left_symbol, left_score = left_steps[left_idx]
            right_symbol, _, right_score = right_steps[right_idx]
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            # On a tie, the leftmost merge takes priority.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per step from characters to piece.

        The list is empty if the piece is unreachable through BPE merges.
        """
        symbols, steps = list(self.pieces[piece_id]), []
        while True:
            scores = [
                self._scores.get("".join(pair), -math.inf) for pair in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps if len(symbols) == 1 else []
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _require_supported(processor: SentencePieceProcessor, table: PrefixTable) -> None:
    spans_segments = any(map(SEGMENT_BOUNDARY_PATTERN.search, table.pieces.values()))
    has_byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    actual_ids = table.encode(
        processor.normalize(_VALIDATION_TEXT).replace(SPACE_MARKER, " ")
    )
    if (
        spans_segments
        or not has_byte_fallback
        or actual_ids != processor.encode(_VALIDATION_TEXT)
    ):
        raise SchemaError("the model must be BPE, split into words, with byte fallback")


@lru_cache(2)
def _load_processor(file: TokenizerFile) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=file.content.value)


@lru_cache(2)
def _table(file: TokenizerFile) -> PrefixTable:
    return PrefixTable(_load_processor(file))


@lru_cache(2)
def _build_encoder(file: TokenizerFile) -> SegmentEncoder:
    def encode_segments(segments: list[str]) -> Iterator[bytes]:
        return (
            pack(f"<{len(ids)}i", *ids) for ids in map(_table(file).encode, segments)
        )

    return SegmentEncoder(encode_segments)


def _encode(file: TokenizerFile, texts: pa.Array) -> pa.Array:
    return _build_encoder(file).encode(
        pa.array(_normalize_texts(file, texts), pa.large_binary())
    )


def _decode(file: TokenizerFile, id_lists: pa.Array) -> pa.Array:
    id_arrays = (
        row.values.drop_null().to_numpy() if row.is_valid else [] for row in id_lists
    )
    return pa.array(map(_load_processor(file).decode, id_arrays), pa.string())


def _round_trip(file: TokenizerFile, texts: pa.Array) -> pa.Array:
    ids = _encode(file, texts)
    return pa.StructArray.from_arrays([ids, _decode(file, ids)], ["ids", "decoded"])


def _normalize_texts(file: TokenizerFile, texts: pa.Array) -> Iterator[bytes]:
    normalize = _load_processor(file).normalize
    space_marker = SPACE_MARKER.encode()
    for text in texts.cast(pa.large_binary()).to_pylist():
        yield normalize(text).replace(space_marker, b" ") if text else b""

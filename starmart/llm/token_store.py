"""On-disk storage for token ids, compressed per document to allow random access.

    store.json        id dtype, tokenizer and dictionary hashes, totals; written last
    data-*/dictionary one zstandard dictionary, trained on serialized id arrays
    data-*/shards/    MAGIC, the dictionary's SHA-256, then one frame per document
    data-*/index/     Parquet: doc_id, start, n_tokens, and the frame's shard, offset and length

Short documents compress poorly on their own; the shared dictionary compensates for that. Shards are
range-partitioned by ascending `doc_id`. Each task attempt writes to a unique file name, and the
index only references shards from attempts that Spark accepted, so writes tolerate executor loss.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import LocationError, SchemaError
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.workers import resolve_file_system, ship_package
from starmart.operators.frames import literal_dataframe
from starmart.scratch import stored
from starmart.sources.storage import Storage

MANIFEST = "store.json"
MAGIC = b"TOKZSTD1"

_FRAME_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, length long"
)
_READ_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "n_tokens": pa.int64(),
    "ids": pa.binary(),
}
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression settings.

    The dictionary is trained on at most `sample_documents` texts of up to `sample_text_bytes` each.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_documents: int = 2_000
    sample_text_bytes: int = 8_192


@dataclass(frozen=True)
class _ShardFormat:
    """The location and encoding settings that a task needs to read or write shards."""

    folder: str
    id_type: np.dtype
    dictionary: bytes

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    @property
    def shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


class TokenStore:
    """Reader for a committed token store."""

    def __init__(self, spark: SparkSession, location: str):
        storage = Storage(spark)
        self.manifest = storage.read_json(f"{location}/{MANIFEST}")
        if self.manifest is None:
            raise LocationError(f"{location} holds no finished token store")
        data_dir = f"{storage.resolve(location)}/{self.manifest['folder']}"
        dictionary = storage.read_bytes(f"{data_dir}/dictionary")
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise SchemaError(f"{location} was written with another dictionary")
        self._format = _ShardFormat(
            data_dir, np.dtype(self.manifest["id_type"]), dictionary
        )
        self.index = spark.read.schema(_FRAME_INDEX_SCHEMA).parquet(f"{data_dir}/index")
        ship_package(spark)

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read only the documents whose index rows match `condition`, or all of them by default.

        Returns `doc_id`, `start` (the document's global token offset), `n_tokens`, and `ids` as
        little-endian unsigned 32-bit integers.
        """
        index_df = self.index if condition is None else self.index.where(condition)
        # The index is much smaller than the frames, so size-based partitioning gives too few tasks.
        partitioned_df = index_df.repartitionByRange(
            max(self.manifest["shards"], 1), "start"
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return partitioned_df.sortWithinPartitions("start").mapInArrow(
            partial(_read_frames, self._format), schema
        )


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer: ByteBpe,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Tokenize each `text` in full and write the token ids in ascending `doc_id` order.

    Null or empty text is stored as just the EOS id. Null `doc_id`s sort first, ties are broken by
    text hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces an
    empty store, and too few training samples produce an empty dictionary. Raises `LocationError` if
    `location` already holds a committed store; the location of an interrupted write can be reused.
    """
    spark = documents.sparkSession
    storage = Storage(documents.sparkSession)
    if storage.exists(f"{location}/{MANIFEST}"):
        raise LocationError(f"{location} already holds a token store")
    ship_package(spark)
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    data_dir = storage.new_folder(storage.resolve(location), "data")
    id_type = tokenizer.id_type()
    layout = _ShardFormat(
        data_dir, id_type, _train_dictionary(texts_df, tokenizer, id_type, compression)
    )
    storage.make_folder(f"{data_dir}/shards")
    storage.write_bytes(f"{data_dir}/dictionary", layout.dictionary)

    frames_df = stored(
        texts_df.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(
            partial(_write_shard, layout, tokenizer, compression.level),
            _FRAME_INDEX_SCHEMA,
        )
    )
    # Safe to collect: one row per shard, and one shard per shuffle partition.
    token_counts = dict(sorted(frames_df.groupBy("shard").sum("n_tokens").collect()))
    shard_offsets = zip(token_counts, accumulate(token_counts.values(), initial=0))
    index_df = frames_df.join(
        literal_dataframe(spark, shard_offsets, shard="string", first="long"), "shard"
    )
    index_df = index_df.withColumn("start", F.expr("first + start")).drop("first")
    index_df.write.parquet(f"{data_dir}/index")
    manifest = {
        "folder": data_dir.rpartition("/")[2],
        "id_type": id_type.str,
        "end_id": tokenizer.end_id,
        "tokenizer_sha256": tokenizer.file.sha256,
        "dictionary_sha256": hashlib.sha256(layout.dictionary).hexdigest(),
        "shards": len(token_counts),
        "tokens": sum(token_counts.values()),
    }
    storage.write_json(f"{location}/{MANIFEST}", manifest)
    return TokenStore(spark, location)


def _train_dictionary(
    texts_df: DataFrame,
    tokenizer: ByteBpe,
    id_type: np.dtype,
    compression: CompressionConfig,
) -> bytes:
    """Train a zstd dictionary on a deterministic sample of short documents, which need it most."""
    short_texts_df = texts_df.where(
        F.octet_length("text").between(1, compression.sample_text_bytes)
    )
    # Downsample first so that each task does not send a full-size sample to the final top-k.
    fraction = 4 * compression.sample_documents / max(texts_df.count(), 1)
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**53)
    candidates_df = short_texts_df.where(sample_key < fraction * 2**53)
    sample_df = candidates_df.orderBy(sample_key, "text").limit(
        compression.sample_documents
    )
    sample_texts = pa.array([row.text for row in sample_df.collect()], pa.string())
    serialized = [
        ids.astype(id_type).tobytes() for ids in tokenizer.encode(sample_texts)
    ]
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, serialized
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    layout: _ShardFormat,
    tokenizer: ByteBpe,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its index rows, with a shard-relative `start`."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, layout.shared, write_checksum=True, write_dict_id=False
    )
    shard = f"{TaskContext.get().partitionId():010}-{uuid.uuid4().hex}.tok"
    filesystem, path = resolve_file_system(f"{layout.folder}/shards/{shard}")
    with filesystem.open_output_stream(path, buffer_size=_BUFFER_BYTES) as stream:
        token_offset, byte_offset = 0, stream.write(layout.header)
        for batch in chain([first_batch], batches):
            rows = []
            for ids in tokenizer.encode(batch["text"]):
                length = stream.write(
                    compressor.compress(ids.astype(layout.id_type).tobytes())
                )
                frame_location = {
                    "shard": shard,
                    "offset": byte_offset,
                    "length": length,
                }
                rows.append(
                    {"start": token_offset, "n_tokens": len(ids)} | frame_location
                )
                token_offset, byte_offset = (
                    token_offset + len(ids),
                    byte_offset + length,
                )
            yield pa.RecordBatch.from_pylist(rows).add_column(
                0, "doc_id", batch["doc_id"]
            )


def _read_frames(
    layout: _ShardFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(layout.shared).decompress
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for shard, shard_entries in groupby(entries, itemgetter("shard")):
        filesystem, path = resolve_file_system(f"{layout.folder}/shards/{shard}")
        with filesystem.open_input_file(path) as file:
            if file.read(len(layout.header)) != layout.header:
                raise SchemaError(f"shard {shard} was written with another dictionary")
            for entry in shard_entries:
                frame = file.read_at(entry["length"], entry["offset"])
                ids = np.frombuffer(decompress(frame), layout.id_type).astype("<u4")
                rows.append(entry | {"n_tokens": len(ids), "ids": ids.tobytes()})
                buffered_bytes += ids.nbytes
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(_READ_FIELDS))
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_READ_FIELDS))

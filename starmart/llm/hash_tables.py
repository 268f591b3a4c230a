"""Out-of-core count tables, aggregated through a Spark shuffle and stored as sorted hash arrays.

Tables are sharded by hash range. Tasks pre-aggregate their counts and send one compressed block to
each shard, so a hot key takes only one entry per block and does not skew the shards.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles

from starmart.llm.words import combine_hashes
from starmart.llm.workers import resolve_file_system, run_starts

# Well below the default Linux limit of 65,530 memory mappings per process.
_MAX_MAPPED_SHARDS = 40_000


@dataclass(frozen=True)
class Tally:
    """Counts keyed by hash sequence. Both arrays have one column per entry."""

    words: np.ndarray
    counts: np.ndarray

    def summed(self) -> "Tally":
        """Sum the counts for each distinct sequence, sorted by combined hash."""
        keys = combine_hashes(self.words)
        order = np.argsort(keys)
        group_starts = run_starts(keys[order])
        counts = np.add.reduceat(
            self.counts.take(order, axis=1), group_starts, axis=1, dtype=np.uint64
        )
        return Tally(self.words.take(order[group_starts], axis=1), counts)

    def blocks(self, shards: int) -> Iterator[tuple[int, bytes]]:
        """Aggregate the entries and yield (shard, compressed block) for each non-empty shard."""
        aggregated = self.summed()
        compressor = zstandard.ZstdCompressor()
        header = bytes([len(aggregated.words), len(aggregated.counts)])
        for shard, shard_slice in _iter_shard_slices(
            combine_hashes(aggregated.words), shards
        ):
            entries = np.vstack(
                [aggregated.words[:, shard_slice], aggregated.counts[:, shard_slice]]
            )
            # Sorting by first word makes the entries compress much better.
            sorted_entries = entries.take(np.argsort(entries[0]), axis=1)
            yield shard, header + compressor.compress(sorted_entries.tobytes())

    @staticmethod
    def of_blocks(blocks: Sequence[bytes]) -> "Tally":
        """Decompress and aggregate the blocks of one shard."""
        n_words, n_counts = blocks[0][:2]
        decompress = zstandard.ZstdDecompressor().decompress
        arrays = (np.frombuffer(decompress(block[2:]), np.uint64) for block in blocks)
        entries = np.hstack([array.reshape(n_words + n_counts, -1) for array in arrays])
        return Tally(entries[:n_words], entries[n_words:]).summed()

    def store(self, folder: str, prefix: str) -> str:
        """Write already aggregated counts as a shard and return its file name, unique per attempt."""
        name = f"{prefix}-{uuid.uuid4().hex}.arrow"
        counts = self.counts.astype(np.min_scalar_type(self.counts.max()))
        columns = {f"count_{i}": column for i, column in enumerate(counts)}
        batch = pa.record_batch({"key": combine_hashes(self.words), **columns})
        fs, path = resolve_file_system(f"{folder}/{name}")
        with fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        return name


@dataclass(frozen=True)
class HashTable:
    """A persisted count table. `shards` holds each shard's file name, or None if it is empty."""

    folder: str
    shards: Sequence[str | None]
    n_counts: int

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a column of counts per key, or zeros if missing. Shards are probed in file order."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        group_starts = run_starts(sorted_keys)
        unique_keys = sorted_keys[group_starts]
        counts = np.zeros((self.n_counts, len(unique_keys)))
        for shard, shard_slice in _iter_shard_slices(unique_keys, len(self.shards)):
            if self.shards[shard]:
                shard_keys, *shard_counts = _mmap_shard(self.folder, self.shards[shard])
                indices = np.minimum(
                    np.searchsorted(shard_keys, unique_keys[shard_slice]),
                    len(shard_keys) - 1,
                )
                is_match = shard_keys[indices] == unique_keys[shard_slice]
                counts[:, shard_slice] = [
                    column[indices] * is_match for column in shard_counts
                ]
        inverse_indices = np.empty(len(keys), np.int64)
        inverse_indices[order] = np.repeat(
            np.arange(len(unique_keys)), np.diff(group_starts, append=len(keys))
        )
        return counts.take(inverse_indices, axis=1)


def is_mounted(folder: str) -> bool:
    """Return whether workers can memory-map the files in place. If not, Spark must fetch them."""
    return folder.startswith("file:")


@lru_cache(_MAX_MAPPED_SHARDS)
def _mmap_shard(folder: str, name: str) -> tuple[np.ndarray, ...]:
    """Memory-map a shard's keys and counts. The mapping stays valid without an open descriptor."""
    if is_mounted(folder):
        local_dir = folder.removeprefix("file:")
    else:
        local_dir = SparkFiles.get(folder.rpartition("/")[2])
    with pa.memory_map(f"{local_dir}/{name}") as file:
        return tuple(
            column.to_numpy() for column in pa.ipc.open_file(file).get_batch(0).columns
        )


def _iter_shard_slices(
    sorted_keys: np.ndarray, shards: int
) -> Iterator[tuple[int, slice]]:
    shard_ids = ((sorted_keys >> 32) * np.uint64(shards)) >> 32
    for start, end in pairwise([*run_starts(shard_ids), len(sorted_keys)]):
        yield int(shard_ids[start]), slice(start, end)

"""Tests comparing persisted hash tables against their input counts."""

from pathlib import Path

import numpy as np
import pytest

from starmart.llm.hash_tables import HashTable, Tally

NUM_SHARDS = 1000
PROC_SELF = Path("/proc/self")


@pytest.fixture
def counted(tmp_path):
    rng = np.random.default_rng(1)
    table_uri = f"file:{tmp_path}"
    keys = rng.integers(2**64, size=(1, 20 * NUM_SHARDS), dtype=np.uint64)
    tally = Tally(keys, rng.integers(1, 70_000, size=(2, keys.size), dtype=np.uint64))
    shard_files = {
        shard_id: Tally.of_blocks([block]).store(table_uri, "counts")
        for shard_id, block in tally.blocks(NUM_SHARDS)
    }
    return tally, HashTable(
        table_uri,
        [shard_files.get(shard_id) for shard_id in range(NUM_SHARDS)],
        n_counts=2,
    )


def test_lookup_returns_stored_counts_and_zero_for_missing_keys(counted):
    tally, table = counted
    assert np.array_equal(
        table.look_up(np.tile(tally.words[0], 2)), np.tile(tally.counts, 2)
    )
    assert not table.look_up(tally.words[0] + 1).any()


@pytest.mark.skipif(
    not PROC_SELF.exists(), reason="reads the process's mappings from /proc"
)
def test_all_shards_stay_memory_mapped_without_open_file_descriptors(counted, tmp_path):
    tally, table = counted
    table.look_up(tally.words[0])
    assert (PROC_SELF / "maps").read_text().count(str(tmp_path)) == NUM_SHARDS
    assert tmp_path not in {fd.resolve().parent for fd in (PROC_SELF / "fd").iterdir()}

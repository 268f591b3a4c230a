"""Tests for backup, verification and restore. All data corruption here is simulated."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.errors import BackupError, LocationError
from starmart.plans.backups.full_backups import backup_database
from starmart.retail.source import ALL_TABLES
from starmart.sources.backup import Backup, BackupTarget, fingerprint
from starmart.sources.files import FileSource
from starmart.sources.storage import Storage
from starmart.sources.warehouse import Warehouse
from tests.support import Stop, row_multiset, get_file_mtimes, fail_on_nth_call, table


@pytest.fixture
def source(spark, awkward):
    return FileSource(spark, awkward)


@pytest.fixture
def target(spark, tmp_path):
    return BackupTarget(spark, str(tmp_path / "backup"))


def test_manifest_describes_every_source_table(spark, awkward, target):
    manifest_df = backup_database(spark, awkward, target.location)
    metadata = {
        name: pq.read_metadata(f"{awkward}/{name}.parquet") for name in ALL_TABLES
    }
    assert row_multiset(manifest_df.drop("checksum")) == row_multiset(
        ("Full Backup of Retail", name, meta.num_columns, meta.num_rows)
        for name, meta in metadata.items()
    )
    order_items_df = FileSource(spark, awkward)["order_items"]
    checksums = dict(manifest_df.select("table_name", "checksum").collect())
    assert (
        checksums["order_items"] == fingerprint(order_items_df.repartition(7)).checksum
    )


def test_checksum_detects_value_and_row_count_changes(spark):
    row = (1, None, "ab", "", 0.0, [1, None])
    modified_rows = [
        (None, 1, *row[2:]),
        (1, None, "a", "b", *row[4:]),
        (1, None, "ab", None, *row[4:]),
        (*row[:4], -0.0, row[5]),
        (*row[:5], [None, 1]),
    ]
    datasets = [
        [],
        [row],
        [row] * 2,
        [row] * 3,
        *([modified] for modified in modified_rows),
    ]
    schema = "a int, b int, c string, d string, e double, f array<int>"
    checksums = {fingerprint(table(spark, schema, rows)).checksum for rows in datasets}
    assert len(checksums) == len(datasets)


def test_rejects_target_overlapping_source(spark, source, tmp_path):
    (tmp_path / "link").symlink_to(source.location)
    child_uri = f"file:{source.location}/backup"
    parent_dir = str(Path(source.location).parent)
    for location in (source.location, child_uri, parent_dir, f"{tmp_path}/link/backup"):
        with pytest.raises(LocationError):
            BackupTarget(spark, location).write(source, "Refused")


def test_replacement_requires_overwrite_and_removes_old_backup(source, target):
    target.write(source, "Old", ["brands", "stores"])
    with pytest.raises(BackupError):
        target.write(source, "New", ["staff"])
    for _ in range(2):
        backup = target.write(source, "New", ["staff"], overwrite=True)
    assert (backup.name, list(backup)) == ("New", ["staff"])
    assert row_multiset(backup["staff"]) == row_multiset(source["staff"])
    assert not [path for path in get_file_mtimes(target.location) if "/brands/" in path]
    assert target.superseded_folders() == []


def test_interrupted_backup_is_invalid_until_rerun(spark, source, target, monkeypatch):
    fail_on_nth_call(monkeypatch, Storage, "write_json")
    with pytest.raises(Stop):
        target.write(source, "First", ["brands"])
    with pytest.raises(BackupError):
        Backup(spark, target.location)

    retry_target = BackupTarget(spark, target.location)
    assert row_multiset(
        retry_target.write(source, "First", ["brands"])["brands"]
    ) == row_multiset(source["brands"])
    assert len(retry_target.superseded_folders()) == 1


def test_interrupted_overwrite_preserves_old_backup(spark, source, target, monkeypatch):
    target.write(source, "Old", ["brands"])
    fail_on_nth_call(monkeypatch, Storage, "write_json")
    with pytest.raises(Stop):
        target.write(source, "New", ["brands", "stores"], overwrite=True)
    old_backup = Backup(spark, target.location)
    assert (old_backup.name, row_multiset(old_backup.verify())) == (
        "Old",
        row_multiset([("brands", 6, 6, "ok")]),
    )


def test_all_verification_failures_are_reported_and_block_restore(
    spark, source, target, tmp_path
):
    valid_backup = target.write(
        source, "Sound", ["brands", "categories", "stores", "staff", "products"]
    )
    location = tmp_path / "damaged"
    location.mkdir()
    (location / "manifest.json").write_text(
        Path(target.location, "manifest.json").read_text()
    )
    corrupt_backup = Backup(spark, str(location))
    valid_backup["brands"].repartition(3).write.parquet(
        f"{corrupt_backup.folder}/brands"
    )
    valid_backup["categories"].limit(3).write.parquet(
        f"{corrupt_backup.folder}/categories"
    )
    valid_backup["stores"].withColumn("city", F.lit("x")).write.parquet(
        f"{corrupt_backup.folder}/stores"
    )
    Path(corrupt_backup.folder, "staff").mkdir()
    Path(corrupt_backup.folder, "staff", "part-0.parquet").write_text(
        "cut off in the middle of a copy"
    )

    assert dict(corrupt_backup.verify().select("table_name", "verdict").collect()) == {
        "brands": "ok",
        "categories": "row_count",
        "stores": "content",
        "staff": "unreadable",
        "products": "missing",
    }
    with pytest.raises(BackupError):
        corrupt_backup.restore(str(tmp_path / "restored"))
    assert not (tmp_path / "restored").exists()


def test_warehouse_restore_preserves_schema_and_partitioning(
    source, target, tmp_path, monkeypatch
):
    warehouse = Warehouse.create(source, str(tmp_path / "warehouse"))
    warehouse.overwrite("lines", source["order_items"])
    warehouse.overwrite("nothing", source["staff"].limit(0))
    months_df = table(
        source.spark, "id int, month date", [(1, date(2024, 1, 1)), (2, None)]
    )
    warehouse.overwrite("months", months_df, ["month"])
    warehouse.write_state("lines.bookmark", {"runs": 3})
    backup = target.write(warehouse, "Analytics")

    fail_on_nth_call(monkeypatch, Warehouse, "overwrite", call_no=2)
    with pytest.raises(Stop):
        backup.restore(str(tmp_path / "restored"))
    restored = backup.restore(str(tmp_path / "restored"))
    assert list(restored) == list(warehouse)
    assert restored.read_state("lines.bookmark") == {"runs": 3}
    for name in warehouse:
        assert restored[name].dtypes == warehouse[name].dtypes
        assert restored.partition_columns(name) == warehouse.partition_columns(name)
        assert row_multiset(restored[name]) == row_multiset(warehouse[name])
    with pytest.raises(BackupError):
        backup.restore(warehouse.location)

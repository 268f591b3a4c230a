"""Tests for writing and updating warehouse tables."""

import pytest
from pyspark.sql.types import StructType

from starmart.errors import LoadError, LocationError, SchemaError
from starmart.sources.files import FileSource
from starmart.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    row_multiset,
    get_file_mtimes,
    session_with,
    fail_on_nth_call,
    table,
)

SCHEMA = "id int, value string, part int"
EXISTING_ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (None, "d", None), (5, "e", 3)]


@pytest.fixture
def source(spark, awkward):
    return FileSource(spark, awkward)


@pytest.fixture
def warehouse(source, tmp_path):
    new_warehouse = Warehouse.create(source, str(tmp_path / "ware house"))
    new_warehouse.overwrite(
        "things", table(source.spark, SCHEMA, EXISTING_ROWS), ["part"]
    )
    return new_warehouse


def test_create_preserves_existing_tables_and_rows(source, warehouse):
    reopened = Warehouse.create(source, warehouse.location)
    reopened.create_table("things", StructType.fromDDL(SCHEMA), ["part"])
    assert row_multiset(reopened["things"]) == row_multiset(EXISTING_ROWS)
    with pytest.raises(SchemaError):
        reopened.create_table("things", StructType.fromDDL("id bigint"))


def test_existing_warehouse_is_queryable_from_new_catalog_database(
    spark, warehouse, source, tmp_path
):
    Warehouse(spark, warehouse.location, "reopened")
    assert row_multiset(spark.sql("SELECT * FROM reopened.things")) == row_multiset(
        EXISTING_ROWS
    )
    with pytest.raises(LocationError):
        Warehouse.create(source, str(tmp_path / "elsewhere"), "reopened")


def test_rejects_writes_to_source_and_unmanaged_directories(source, tmp_path):
    with pytest.raises(LocationError):
        Warehouse.create(source, f"{source.location}/warehouse")
    (tmp_path / "things").mkdir()
    (tmp_path / "things" / "notes.txt").write_text("not ours")
    with pytest.raises(LocationError):
        Warehouse.create(source, str(tmp_path)).overwrite("things", source["brands"])
    assert (tmp_path / "things" / "notes.txt").exists()


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, warehouse):
    dynamic_session = session_with(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    df = table(dynamic_session, SCHEMA, [(9, "z", 1)])
    Warehouse(dynamic_session, warehouse.location).overwrite("things", df, ["part"])
    assert row_multiset(warehouse["things"]) == row_multiset([(9, "z", 1)])


def test_overwrite_can_change_schema_and_partitioning(spark, source, warehouse):
    for schema, partition_cols in (
        ("name string, size bigint", []),
        ("code string, kind int", ["kind"]),
    ):
        warehouse.overwrite("things", table(spark, schema, [("z", 1)]), partition_cols)
        assert row_multiset(
            Warehouse.create(source, warehouse.location)["things"]
        ) == row_multiset([("z", 1)])


def test_replace_partitions_modifies_only_specified_partitions(
    spark, source, warehouse
):
    mtimes_before = get_file_mtimes(f"{warehouse.location}/things/part=3")
    for _ in range(2):
        warehouse.replace_partitions(
            "things", table(spark, SCHEMA, [(9, "z", 1)]), [1, 2, None]
        )
    assert get_file_mtimes(f"{warehouse.location}/things/part=3") == mtimes_before != {}
    reopened = Warehouse.create(source, warehouse.location)
    assert row_multiset(reopened["things"]) == row_multiset([(9, "z", 1), (5, "e", 3)])
    with pytest.raises(LoadError):
        warehouse.replace_partitions("things", table(spark, SCHEMA, [(9, "z", 3)]), [1])


def test_upsert_updates_inserts_and_deletes(spark, warehouse):
    mtimes_before = get_file_mtimes(f"{warehouse.location}/things/part=3")
    upsert_rows = [(2, "B", 1), (None, "D", None), (6, "F", 4)]
    deletes_df = table(spark, SCHEMA, [(3, "c", 2)])
    for _ in range(2):
        warehouse.upsert(
            "things",
            table(spark, SCHEMA, upsert_rows),
            ["id"],
            "part",
            delete=deletes_df,
        )
        assert row_multiset(warehouse["things"]) == row_multiset(
            [(1, "a", 1), (5, "e", 3), *upsert_rows]
        )
    assert get_file_mtimes(f"{warehouse.location}/things/part=3") == mtimes_before
    assert get_file_mtimes(f"{warehouse.location}/_staging") == {}


def test_upsert_interrupted_during_overwrite_recovers_without_data_loss(
    source, warehouse, monkeypatch
):
    fail_on_nth_call(monkeypatch, Warehouse, "_insert_overwrite")
    with pytest.raises(Stop):
        warehouse.upsert(
            "things", table(source.spark, SCHEMA, [(2, "B", 1)]), ["id"], "part"
        )
    # Simulate the worst case: the partition's old files are deleted and the new ones not yet committed.
    warehouse.replace_partitions("things", table(source.spark, SCHEMA, []), [1])

    reopened = Warehouse.create(source, warehouse.location)
    assert row_multiset(reopened["things"]) == row_multiset(
        [EXISTING_ROWS[0], (2, "B", 1), *EXISTING_ROWS[2:]]
    )


def test_append_ignores_uncommitted_files_from_killed_append(spark, warehouse):
    stale_task_dir = f"{warehouse.location}/things/_temporary/0/task_202401010000_0001_m_000000/part=1"
    table(spark, "id int, value string", [(7, "g")]).write.parquet(stale_task_dir)
    warehouse.append("things", table(spark, SCHEMA, [(7, "g", 1)]), ["part"])
    assert row_multiset(warehouse["things"]) == row_multiset(
        [*EXISTING_ROWS, (7, "g", 1)]
    )


def test_insert_missing_preserves_existing_rows(spark, warehouse):
    df = table(spark, SCHEMA, [(1, "other", 1), (7, "g", 1)])
    for _ in range(2):
        warehouse.insert_missing("things", df, ["id"], "part")
    assert row_multiset(warehouse["things"]) == row_multiset(
        [*EXISTING_ROWS, (7, "g", 1)]
    )

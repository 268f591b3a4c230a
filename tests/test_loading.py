"""Tests for load idempotency, recovery after interruption and out-of-order input."""

from dataclasses import replace
from datetime import datetime

import pytest

from starmart.errors import LoadError, SchemaError
from starmart.loading.full import LoadLog, load_star
from starmart.loading.incremental import IncrementalFact
from starmart.loading.star import Calendar, Dimension, Fact, HeaderLink, Star
from starmart.loading.stored_dimension import StoredDimension
from starmart.plans.loads import updates
from starmart.plans.loads.full_loads import (
    create_warehouse,
    load_warehouse,
    source_to_report,
)
from starmart.retail import orders as order_tables
from starmart.retail.source import customer_changes
from starmart.sources.files import FileSource
from starmart.sources.warehouse import Warehouse
from tests.support import Stop, row_multiset, get_file_mtimes, fail_on_nth_call, table

STORE = Dimension("store", "stores", "store_id", "store_key", ["city"])
ORDERS = Fact(
    "orders",
    "shop_orders",
    ["order_id"],
    {"store_id": STORE},
    {"day_key": "order_date"},
)
LINES = Fact(
    "lines",
    "order_items",
    ["order_id", "quantity"],
    header=HeaderLink(ORDERS, "order_id", "order_id"),
    control_totals=["quantity"],
)
STAR = Star([STORE, Calendar("day", "shop_orders", ["order_date"])], [ORDERS, LINES])


@pytest.fixture
def source(spark, awkward):
    return FileSource(spark, awkward)


@pytest.fixture
def warehouse(source, tmp_path):
    return Warehouse.create(source, str(tmp_path / "warehouse"))


def collect_table_rows(tables):
    return {name: row_multiset(df) for name, df in tables.items()}


def test_resumed_load_reloads_only_unfinished_tables(source, warehouse, monkeypatch):
    fail_on_nth_call(monkeypatch, LoadLog, "record", call_no=3)
    with pytest.raises(Stop):
        load_star(STAR, source, warehouse)
    mtimes_before = get_file_mtimes(f"{warehouse.location}/store")

    reopened = Warehouse.create(source, warehouse.location)
    load_star(STAR, source, reopened, resume=True)
    assert LoadLog(reopened).finished == {"store": 1, "day": 1, "orders": 2, "lines": 2}
    assert get_file_mtimes(f"{warehouse.location}/store") == mtimes_before
    assert collect_table_rows(reopened) == collect_table_rows(STAR.build(source))

    load_star(STAR, source, reopened, resume=True)
    assert set(LoadLog(reopened).finished.values()) == {3}
    assert collect_table_rows(reopened) == collect_table_rows(STAR.build(source))


def test_load_validates_source_schema_before_writing(source, warehouse):
    with pytest.raises(SchemaError, match="stores.floor_area"):
        load_star(
            Star([replace(STORE, attributes=["floor_area"])], []), source, warehouse
        )
    assert list(warehouse) == []


def test_load_with_join_fanout_fails_and_is_not_marked_finished(source, warehouse):
    non_unique_dim = Dimension("store", "staff", "store_id", "store_key", [])
    star = Star(
        [non_unique_dim], [replace(ORDERS, dimensions={"store_id": non_unique_dim})]
    )
    with pytest.raises(LoadError):
        load_star(star, source, warehouse)
    assert "orders" not in LoadLog(warehouse).finished


def test_rerun_overwrites_published_report(spark, awkward, tmp_path):
    paths = awkward, str(tmp_path / "warehouse"), str(tmp_path / "reports")
    assert row_multiset(source_to_report(spark, *paths)) == row_multiset(
        source_to_report(spark, *paths)
    )


@pytest.mark.parametrize(
    "job",
    [
        updates.reload_periods,
        updates.resolve_late_members,
        updates.refresh_sales_summary,
    ],
)
def test_update_job_is_idempotent(spark, awkward, tmp_path, job):
    assert row_multiset(job(spark, awkward, str(tmp_path))) == row_multiset(
        job(spark, awkward, str(tmp_path))
    )


def test_incremental_loads_append_each_line_exactly_once(spark, warehouse, monkeypatch):
    noon = datetime(2024, 1, 1, 12, 0, 0, 500)
    evening = datetime(2024, 1, 1, 18)
    header_rows = [(1, noon), (2, noon), (3, noon), (4, evening), (5, evening)]
    lines_df = table(
        spark, "id int", [(header_id,) for header_id in (1, 1, 2, 3, 4, 4, 5, 99)]
    )
    fact = IncrementalFact(warehouse, "lines", "id", "recorded_at")

    def load_first_headers(count):
        fact.load(
            table(spark, "id int, recorded_at timestamp_ntz", header_rows[:count]),
            lines_df,
        )

    # Headers 2 and 3 have the same timestamp as header 1 but arrive in later loads.
    for count in (1, 2, 3):
        load_first_headers(count)
    fail_on_nth_call(monkeypatch, Warehouse, "write_state")
    with pytest.raises(Stop):
        load_first_headers(4)
    load_first_headers(5)
    load_first_headers(5)
    assert row_multiset(warehouse["lines"].select("id", "load_no")) == row_multiset(
        [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 4)]
    )


def test_dimension_merges_are_commutative_and_idempotent(source, warehouse):
    def merge_batches(table_name, *batch_filters):
        dimension = StoredDimension(
            warehouse, table_name, "customer_id", "key", ["city"]
        )
        dimension.initialize(source["shop_customers"])
        for batch_filter in batch_filters:
            dimension.merge(
                customer_changes(source["customer_updates"].where(batch_filter))
            )
        return dimension.read()

    batched_df = merge_batches("in_parts", "update_id % 2 = 1", "update_id % 2 = 0")
    assert row_multiset(batched_df.drop("key")) == row_multiset(
        merge_batches("at_once", "true").drop("key")
    )
    assert sorted(row.key for row in batched_df.collect()) == [
        -1,
        *range(1, batched_df.count()),
    ]
    assert row_multiset(batched_df) == row_multiset(
        merge_batches("in_parts", "update_id % 2 = 1")
    )


def test_filling_placeholders_preserves_surrogate_keys(spark, warehouse):
    dimension = StoredDimension(warehouse, "people", "id", "key", ["city"])
    dimension.initialize(table(spark, "id bigint, city string", [(5, "Ax")]))
    for _ in range(2):
        dimension.add_placeholders(
            table(spark, "id bigint", [(9,), (2,), (2,), (5,), (None,)])
        )
    dimension.fill_placeholders(
        table(spark, "id bigint, city string", [(9, "By"), (5, "Cz")])
    )
    assert row_multiset(
        dimension.read().select("key", "id", "city", "is_placeholder")
    ) == row_multiset(
        [
            (-1, None, "Unknown", False),
            (1, 5, "Ax", False),
            (2, 2, None, True),
            (3, 9, "By", False),
        ]
    )


def test_replaying_status_messages_does_not_rewrite_files(source, warehouse):
    order_tables.init_order_status(warehouse, source["shop_orders"])
    order_tables.merge_status_messages(warehouse, source["order_feed"])
    mtimes_before = get_file_mtimes(f"{warehouse.location}/{order_tables.ORDER_STATUS}")
    order_tables.merge_status_messages(warehouse, source["order_feed"])
    assert (
        get_file_mtimes(f"{warehouse.location}/{order_tables.ORDER_STATUS}")
        == mtimes_before
    )

"""Tests for updating a warehouse as a small, hand-written source dataset changes."""

import re
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.cli import main
from starmart.loading.versioned import VersionedTable
from starmart.model.evaluation import evaluate
from starmart.model.measures import equals, where
from starmart.plans.loads import extensions, updates
from starmart.plans.reports.sales import report_cube, report_subtotals
from starmart.retail.models import (
    FIELDS,
    SOURCE_MEASURES,
    WAREHOUSE_MEASURES,
    build_warehouse_model,
)
from starmart.sources.files import FileSource
from starmart.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.support import Stop, row_multiset, explain_plan, fail_on_nth_call, table


def order(month, **overrides):
    """Build the single order for a month of 2024. Months above 12 roll over into 2025."""
    day = date(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 10)
    ids = {
        "order_id": month,
        "customer_id": 10,
        "store_id": 10,
        "staff_id": 10,
        "order_status": 4,
    }
    time_fields = {
        "order_date": day,
        "recorded_at": datetime(day.year, day.month, day.day),
    }
    return ids | time_fields | {"channel": "web"} | overrides


def line(month, **overrides):
    defaults = {
        "line_no": 1,
        "product_id": 10,
        "quantity": month,
        "list_price": Decimal(5),
    }
    return {"order_id": month} | defaults | overrides


INITIAL_TABLES = {
    "brands": [{"brand_id": 1, "brand_name": "Ax"}],
    "categories": [{"category_id": 1}],
    "stores": [{"store_id": store_id, "state_code": "QA"} for store_id in (10, 20)],
    "staff": [{"staff_id": staff_id} for staff_id in (10, 20)],
    "shop_customers": [
        {"customer_id": customer_id, "city": "Old"} for customer_id in (10, 20)
    ],
    "products": [
        {"product_id": product_id, "brand_id": 1, "category_id": 1}
        for product_id in (10, 20, 30)
    ],
    "shop_orders": [order(month) for month in range(1, 9)],
    "order_items": [line(month) for month in (*range(1, 9), 8, 13)],
    "customer_updates": [],
    "return_slips": [(1, 1, 10, "05.02.2024", "1", "5,00", "broken")],
    "stock_counts": [
        (month, 10, 10, datetime(2024, month, 1), 10 * month) for month in (1, 3)
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    report_df = extensions.extend_warehouse(
        spark, write_tables(source_dir, INITIAL_TABLES), str(warehouse_dir)
    )
    return warehouse_dir, report_df


@pytest.fixture
def changed(loaded, tmp_path):
    """Factory that writes a source with table overrides, copies the warehouse and returns both paths."""

    def prepare_dirs(**table_overrides):
        (tmp_path / "source").mkdir()
        warehouse_copy = shutil.copytree(loaded[0], tmp_path / "warehouse")
        return write_tables(tmp_path / "source", INITIAL_TABLES | table_overrides), str(
            warehouse_copy
        )

    return prepare_dirs


def test_sales_returns_and_stock_join_without_fan_out(loaded):
    assert row_multiset(
        loaded[1].where("calendar_month < '2024-04-01'")
    ) == row_multiset(
        [
            (date(2024, 1, 1), 10, 1, 1, 5, 0, 10),
            (date(2024, 2, 1), 10, 1, 2, 10, 1, 10),
            (date(2024, 3, 1), 10, 1, 3, 15, 0, 30),
        ]
    )


def test_reports_after_incremental_load_match_full_source(spark, changed):
    source_dir, warehouse_dir = changed(
        stores=[{"store_id": 5, "state_code": "QB"}, *INITIAL_TABLES["stores"]],
        shop_orders=[*INITIAL_TABLES["shop_orders"], order(13, store_id=5)],
    )
    increment_df = updates.load_increment(
        spark, source_dir, warehouse_dir, cutoffs=[None, None]
    )
    assert row_multiset(increment_df) == row_multiset([(1, date(2025, 1, 1), 1, 1, 65)])
    for report in (report_cube, report_subtotals):
        assert row_multiset(report(spark, warehouse_dir)) == row_multiset(
            report(spark, source_dir)
        )
    warehouse = Warehouse(spark, warehouse_dir)
    assert dict(warehouse["dim_store"].select("store_key", "store_id").collect()) == {
        -1: None,
        1: 10,
        2: 20,
        3: 5,
    }
    for key in ("order_date_key", "shipped_date_key"):
        dates_df = warehouse["dim_date"].withColumnRenamed("date_key", key)
        assert warehouse["fact_sales"].join(dates_df, key).count() == len(
            INITIAL_TABLES["order_items"]
        )


def test_period_reload_and_customer_upsert_keep_star_schema_consistent(spark, changed):
    timestamp = datetime(2024, 1, 1)
    paths = changed(
        customer_updates=[
            (i, i, "U", timestamp, timestamp, None, "New", None) for i in (5, 20)
        ],
        order_items=[line(month, quantity=100) for month in range(1, 9)],
        shop_orders=[
            *INITIAL_TABLES["shop_orders"][:7],
            order(8, order_date=date(2024, 2, 20)),
        ],
    )
    customers_df = updates.upsert_customer_dimension(spark, *paths)
    assert row_multiset(
        customers_df.select("customer_key", "customer_id", "city")
    ) == row_multiset([(1, 10, "Old"), (2, 20, "New"), (3, 5, "New")])
    updates.reload_periods(spark, *paths, reloaded=["2024-02"])
    warehouse = Warehouse(spark, paths[1])
    # Order 8 has moved into February, so August must be reloaded too.
    reloaded_df = warehouse["fact_sales"].where("quantity = 100 OR order_id = 8")
    assert row_multiset(
        reloaded_df.selectExpr("order_id", "month(order_month)")
    ) == row_multiset([(2, 2), (8, 2)])
    assert (
        warehouse["dim_customer"].where("city = 'New' AND NOT is_deleted").count() == 2
    )


def test_calendar_filter_prunes_sales_fact_partitions(spark, loaded):
    model = build_warehouse_model(Warehouse(spark, str(loaded[0])))
    february_df = evaluate(
        model, ["net"], filters=[equals("order_calendar.month_no", 2)]
    )
    assert re.search(
        r"PartitionFilters: \[.*order_month.*2024-02-01", explain_plan(february_df)
    )
    assert february_df.first().net == 10
    null_year_filter = where("calendar.calendar_year", test=lambda year: year.isNull())
    assert evaluate(model, ["net"], filters=[null_year_filter]).first().net == 65


def test_cli_queries_warehouse(spark, loaded, tmp_path):
    query_args = [
        "refunds",
        "--by",
        "order_codes.channel",
        "--output",
        str(tmp_path / "output"),
    ]
    main(["query", str(loaded[0]), *query_args])
    assert row_multiset(spark.read.parquet(str(tmp_path / "output"))) == row_multiset(
        [("web", 5)]
    )


def test_visible_fields_have_display_name_and_format(spark, changed):
    measures = SOURCE_MEASURES | WAREHOUSE_MEASURES
    assert all(FIELDS[name].caption and FIELDS[name].format for name in measures)
    entries = {
        row.name: row for row in extensions.document_model(spark, *changed()).collect()
    }
    assert [
        name for name, row in entries.items() if row.lacks_name or row.lacks_format
    ] == []
    assert entries["refunds"][2:6] == (
        "sum(returns.refund_amount)",
        None,
        "Refunds",
        "money",
    )
    assert entries["stock.store_key"].hidden and entries["stock"].source == "fact_stock"


def test_versioned_table_skips_replays_and_recovers_from_interrupted_compaction(
    spark, awkward, tmp_path, monkeypatch
):
    def open_table():
        warehouse = Warehouse.create(FileSource(spark, awkward), str(tmp_path))
        return VersionedTable(warehouse, "things", ["id"], "part", compact_after=2)

    def make_df(*rows):
        return table(spark, "id int, value string, part int", rows)

    versioned_table = open_table()
    versioned_table.upsert(
        make_df((1, "a", 0), (2, "b", 0), (None, "c", 0), (3, "d", 1))
    )
    for _ in range(2):
        versioned_table.upsert(
            make_df((1, "e", 0), (None, "c", 0)), delete=make_df((1, "", 0), (2, "", 0))
        )
    assert versioned_table.warehouse["things"].count() == 6
    fail_on_nth_call(monkeypatch, Warehouse, "_insert_overwrite")
    with pytest.raises(Stop):
        versioned_table.upsert(make_df((None, None, 0)))
    versioned_table = open_table()
    assert row_multiset(versioned_table.read()) == row_multiset(
        [(1, "e", 0), (None, None, 0), (3, "d", 1)]
    )
    assert versioned_table.warehouse["things"].count() == 3

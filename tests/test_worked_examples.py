"""Tests that run jobs on a small source dataset with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.plans.catalog import discover_jobs
from tests.awkward import write_empty_source, write_tables
from tests.support import row_multiset

# Each order is (customer ID, order date, due date, shipped date, product ID, net amount).
ORDERS = [
    (1, date(2023, 2, 28), date(2023, 3, 1), date(2023, 3, 3), 1, 10),
    (1, date(2023, 3, 2), date(2023, 3, 9), date(2023, 3, 2), 1, 20),
    (2, date(2023, 12, 5), None, date(2023, 12, 6), 2, 10),
    (2, date(2024, 1, 5), None, date(2024, 1, 6), 2, 5),
    (1, date(2024, 2, 29), None, None, 1, 50),
    (3, date(2024, 2, 29), None, None, 3, 5),
]
MOVED = datetime(2023, 3, 2)
LEFT = datetime(2023, 6, 1)
BACK = datetime(2024, 2, 29, 0, 0, 1)
UPDATES = [
    ("U", MOVED, "overruled"),
    ("U", MOVED, "QB"),
    ("U", datetime(2023, 4, 1), "QB"),
    ("D", LEFT, None),
    ("I", BACK, "QC"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("worked")
    recorded_at = datetime(2024, 3, 1)
    stock_counts = [
        (1, 1, datetime(2024, 3, 31, 23), 9),
        (2, 1, datetime(2024, 3, 31, 23), 4),
    ]
    stock_counts += [
        (3, 2, datetime(2024, 7, 1), -1),
        (4, 1, datetime(2024, 12, 1), None),
    ]
    tables = {
        "products": [{"product_id": 1, "list_price": Decimal("2.50")}],
        "shop_customers": [{"customer_id": 1, "state_code": "QA"}],
        "customer_updates": [
            (update_id, 1, operation, changed_at, recorded_at, None, None, state)
            for update_id, (operation, changed_at, state) in enumerate(UPDATES)
        ],
        "shop_orders": [
            (order_id, customer_id, 1, None, 4, None, None, *dates, None, recorded_at)
            for order_id, (customer_id, *dates, _, _) in enumerate(ORDERS)
        ],
        "order_items": [
            (order_id, 1, product_id, net, Decimal(2), Decimal("0.5"), None)
            for order_id, (*_, product_id, net) in enumerate(ORDERS)
        ],
        "stock_counts": [
            (count_id, 1, *values) for count_id, *values in stock_counts * 2
        ],
    }
    write_empty_source(source_dir)
    source = write_tables(source_dir, tables)
    return lambda job_name: discover_jobs()[job_name](spark, source)


def test_history_skips_superseded_and_no_op_changes_and_leaves_gap_after_delete(run):
    versions_df = run("build_customer_history").drop(
        "customer_id", "city", "is_current"
    )
    assert row_multiset(versions_df) == row_multiset(
        [(1, "QA", None, MOVED), (2, "QB", MOVED, LEFT), (3, "QC", BACK, None)]
    )


def test_orders_join_to_customer_version_valid_at_start_of_day(run):
    assert row_multiset(run("sales_by_historic_state")) == row_multiset(
        [(2023, "QA", 10, 1), (2023, "QB", 20, 1), (2024, "QB", 50, 1)]
        + [(2023, None, 10, 1), (2024, None, 10, 2)]
    )
    keys_df = run("build_versioned_fact").select("order_id", "customer_version_key")
    assert dict(keys_df.collect()) == {0: 1, 1: 2, 2: -1, 3: -1, 4: -1, 5: -1}


def test_leap_day_compares_to_feb_28_and_same_weekday_of_prior_year(run):
    assert row_multiset(
        run("same_day_last_year").where("product_id = 1").drop("product_id")
    ) == row_multiset(
        [
            (date(2023, 2, 28), 10, None, None),
            (date(2023, 3, 2), 20, None, None),
            (date(2024, 2, 29), 50, 10, 20),
        ]
    )


def test_customer_is_counted_once_until_last_order_leaves_rolling_window(run):
    by_day = {row.calendar_date: row[2:] for row in run("rolling_customers").collect()}
    assert len(by_day) == 367
    end_of_may = [by_day[date(2023, 5, day)] for day in (28, 29, 30, 31)]
    assert end_of_may == [(2, 1), (1, 1), (1, 1), (0, 0)]


def test_order_is_open_until_shipped_and_overdue_after_due_date(run):
    by_day = {row.calendar_date: row[2:] for row in run("open_order_backlog").collect()}
    assert [by_day[date(2023, 3, day)] for day in (1, 2, 3)] == [
        (1, 0, 10),
        (1, 1, 10),
        (0, 0, 0),
    ]
    assert by_day[date(2024, 2, 29)] == (2, 0, 55)


def test_closing_stock_forward_fills_quarters_without_stock_counts(run):
    assert row_multiset(run("closing_stock").drop("store_id")) == row_multiset(
        [
            (date(2024, 3, 31), 1, 0, 4, 10),
            (date(2024, 6, 30), 1, 0, 4, 10),
            (date(2024, 9, 30), 2, 1, 3, 10),
        ]
    )


def test_abc_class_thresholds_are_inclusive(run):
    assert row_multiset(run("report_abc")) == row_multiset(
        [(1, 80, 1, 0.8, "A"), (2, 15, 2, 0.95, "B"), (3, 5, 3, 1.0, "C")]
    )


def test_rfm_assigns_equal_scores_to_tied_customers(run):
    assert row_multiset(run("report_rfm")) == row_multiset(
        [(1, 0, 3, 80, 2, 4, 4), (2, 55, 2, 15, 1, 2, 2), (3, 0, 1, 5, 2, 1, 1)]
    )


def test_cohorts_include_months_without_orders(run):
    cohorts = run("report_cohorts").orderBy("cohort_month", "months_since").collect()
    assert [row.retention for row in cohorts] == [1, 1, *[0] * 10, 1] + [1, 1, 0] + [1]


def test_sales_trend_treats_months_without_sales_as_zero(run):
    trends = {row.product_id: row[1:] for row in run("fit_sales_trend").collect()}
    assert set(trends) == {1, 2}
    assert trends[2] == pytest.approx((3, -5, 10, 1))
    assert trends[1][:2] == pytest.approx((13, (-6 * 10 - 5 * 20 + 6 * 50) / 182))


def test_arrival_delay_percentiles_are_not_interpolated(run):
    delays = {
        row.table_name: row[1:] for row in run("profile_arrival_delays").collect()
    }
    median_delay = 56 * 86_400
    max_delay = 367 * 86_400
    assert delays["shop_orders"] == (
        6,
        0,
        median_delay,
        max_delay,
        max_delay,
        max_delay,
        6,
        6,
        13,
    )
    assert delays["order_feed"] == (0, 0, None, None, None, None, 0, 0, None)

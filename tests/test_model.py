"""Tests for the semantic model, using a small dataset with hand-computed expected results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.errors import ModelError
from starmart.functions.dates import MONTH, YEAR
from starmart.functions.formats import as_money
from starmart.model import reports
from starmart.model.calendars import build_calendar_for_dates
from starmart.model.definition import Field, Import, Model, import_model
from starmart.model.evaluation import evaluate
from starmart.model.joins import join_related_columns
from starmart.model.measures import (
    Ratio,
    average,
    distinct_count,
    equals,
    maximum,
    row_count,
    total,
    value_count,
)
from starmart.model.relationships import Cardinality, Relationship
from starmart.model.time_series import TimeSeries
from starmart.plans.common import open_model
from tests.support import row_multiset, table

LINE_TO_SALE = Relationship("line.sale_id", "sale.sale_id")
LINE_TO_PRODUCT = Relationship("line.product_id", "product.product_id")
SALE_TO_ORDER_DATE = Relationship("sale.ordered", "calendar.calendar_date")
SHIPPED = Relationship("sale.shipped", "calendar.calendar_date", active=False)
NET_TOTAL = total("line.net")


@pytest.fixture(scope="module")
def model(spark):
    sales = [
        (100, 1, date(2023, 2, 28), date(2023, 3, 2), 5),
        (101, 2, date(2023, 12, 31), date(2024, 1, 2), 7),
        (102, 1, date(2024, 2, 29), None, 3),
        (103, 99, date(2024, 12, 30), date(2024, 12, 31), 4),
        (104, 3, date(2024, 6, 15), None, 1),
    ]
    lines = [(100, 10, 2, 20), (100, 11, 1, 20), (101, 10, 1, 10)]
    lines += [(102, 11, 1, 10), (102, 12, 3, 12), (103, 13, 0, 0)]
    products = [(10, "Anvil"), (11, "Kite"), (12, "Gizmo"), (13, "Bolt")]
    sales_df = table(
        spark, "sale_id int, client int, ordered date, shipped date, freight int", sales
    )
    tables = {
        "sale": sales_df,
        "line": table(spark, "sale_id int, product_id int, units int, net int", lines),
        "product": table(spark, "product_id int, name string", products),
        "calendar": build_calendar_for_dates(sales_df, ["ordered", "shipped"]),
    }
    measures = {
        "net": NET_TOTAL,
        "shipped_net": NET_TOTAL.via(SHIPPED),
        "freight": total("sale.freight"),
        "clients": distinct_count("sale.client", fact="line"),
        "unit_price": Ratio(NET_TOTAL, total("line.units")),
    }
    return Model(
        tables, [LINE_TO_SALE, LINE_TO_PRODUCT, SALE_TO_ORDER_DATE, SHIPPED], measures
    )


def test_each_measure_uses_its_own_grain_and_relationship(model):
    measures = ["net", "shipped_net", "freight", "clients"]
    assert row_multiset(
        evaluate(model, measures, ["calendar.calendar_year"])
    ) == row_multiset(
        [(2023, 50, 40, 12, 2), (2024, 22, 10, 8, 2), (None, None, 22, None, 0)]
    )


def test_ratio_divides_sums_and_returns_null_for_zero_denominator(model):
    assert dict(evaluate(model, ["unit_price"], ["product.name"]).collect()) == {
        "Anvil": 10,
        "Kite": 15,
        "Gizmo": 4,
        "Bolt": None,
    }


def test_ratio_applies_filter_and_relationship_to_both_operands(model):
    kite_price = (
        model.measure("unit_price").only(equals("product.name", "Kite")).via(SHIPPED)
    )
    by_year_df = evaluate(model, {"price": kite_price}, ["calendar.calendar_year"])
    assert dict(by_year_df.collect()) == {2023: 20, 2024: None, None: 10}


def test_query_can_activate_inactive_relationship(model):
    years_df = join_related_columns(
        model, "line", ["calendar.calendar_year"], using=[SHIPPED]
    )
    assert row_multiset(years_df) == {(2023,): 2, (2024,): 2, (None,): 2}


def test_empty_input_returns_zero_for_counts_and_null_for_other_measures(model):
    no_match_filters = [equals("product.name", "Sled")]
    assert row_multiset(
        evaluate(model, ["net", "clients", "unit_price"], filters=no_match_filters)
    ) == row_multiset([(None, 0, None)])


def test_to_date_includes_periods_before_calendar_filter(model):
    december_filters = [equals("calendar.month_no", 12)]
    series = TimeSeries(model, "calendar", MONTH, "month", filters=december_filters)
    assert row_multiset(series.to_date("net", {"so_far": YEAR})) == row_multiset(
        [(date(2023, 12, 1), 10, 50), (date(2024, 12, 1), 0, 22)]
    )
    with pytest.raises(ModelError):
        series.to_date("clients", {"so_far": YEAR})


def test_top_n_includes_ties(model):
    top_df = reports.top_n(model, "net", "product.name", 1)
    assert row_multiset(top_df) == row_multiset(
        [(True, name, 30, 1, 30 / 72) for name in ("Anvil", "Kite")]
    )


def test_formatted_report_renames_formats_and_hides_columns(model):
    # Like freight, client is a measure input, but it stays visible because it has a Field entry.
    fields = {"net": Field("sales", "Net sales", as_money), "sale.client": Field()}
    group_by = ["line.sale_id", "sale.freight", "sale.client"]
    report_df = reports.build_formatted_report(
        replace(model, fields=fields).hiding_internals(), ["net"], group_by
    )
    assert report_df.columns == ["client", "sales"]
    assert report_df.schema["sales"].metadata == {"caption": "Net sales"}
    assert row_multiset(report_df) == row_multiset(
        [(1, "40.00"), (1, "22.00"), (2, "10.00"), (99, "0.00")]
    )


def test_rejects_ambiguous_many_to_many_and_missing_relationships(model):
    def join_product_names(*relationships):
        return join_related_columns(
            replace(model, relationships=relationships), "line", ["product.name"]
        )

    with pytest.raises(ModelError, match="2 active relationships"):
        replace(
            model, relationships=[SALE_TO_ORDER_DATE, replace(SHIPPED, active=True)]
        )
    with pytest.raises(ModelError, match="many-to-many"):
        join_product_names(
            replace(LINE_TO_PRODUCT, cardinality=Cardinality.MANY_TO_MANY)
        )
    with pytest.raises(ModelError, match="2 active routes"):
        join_product_names(
            LINE_TO_SALE,
            LINE_TO_PRODUCT,
            Relationship("sale.client", "product.product_id"),
        )
    with pytest.raises(ModelError, match="0 active routes"):
        evaluate(model, ["freight"], ["product.name"])


def test_import_rejects_dimension_with_duplicate_key(model):
    database = {**model.tables, "product": model.tables["product"].replace(11, 10)}
    imports = {"line": Import("line"), "product": Import("product")}
    with pytest.raises(ModelError, match="product.product_id"):
        import_model(database, imports, [LINE_TO_PRODUCT], {})
    deduplicated_import = Import("product", ["product_id"], rows="name <> 'Kite'")
    import_model(
        database, {**imports, "product": deduplicated_import}, [LINE_TO_PRODUCT], {}
    )


@pytest.mark.parametrize(
    "slicers",
    [
        ["orders.channel", "customers.city"],
        ["products.brand_id", "orders.store_id", "sales.line_no"],
    ],
)
@pytest.mark.parametrize("counted", ["sales.order_id", "orders.customer_id"])
def test_cube_matches_direct_aggregation_of_fact_rows(spark, awkward, slicers, counted):
    retail_model = open_model(spark, awkward)
    measures = {
        "keys": distinct_count(counted, fact="sales"),
        "lines": row_count("sales"),
        "staffed": value_count("orders.staff_id", fact="sales"),
        "mean": average("sales.quantity"),
        "most": maximum("sales.quantity").only(
            equals("orders.freight", Decimal("4.99"))
        ),
    }
    input_cols = [counted, "orders.staff_id", "sales.quantity", "orders.freight"]
    joined_df = join_related_columns(retail_model, "sales", [*slicers, *input_cols])
    group_cols = joined_df.columns[: len(slicers)]
    expected_df = joined_df.cube(*group_cols).agg(
        F.grouping_id(),
        F.count_distinct(joined_df.columns[len(slicers)]),
        F.count("*"),
        F.count("staff_id"),
        F.avg("quantity"),
        F.expr("max(quantity) FILTER (WHERE freight = 4.99)"),
    )
    actual_df = reports.cube(retail_model, measures, slicers).select(
        *group_cols, "total_level", *measures
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)

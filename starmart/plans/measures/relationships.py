"""Jobs that query across the model's relationships and calendars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import amount
from starmart.model.calendars import build_calendar_for_dates
from starmart.model.evaluation import evaluate
from starmart.model.joins import join_related_columns
from starmart.model.measures import equals, where
from starmart.model.reports import evaluate_through_bridge
from starmart.operators.history import join_attributes_as_of
from starmart.plans.common import open_model, open_source
from starmart.retail.models import TAG_BRIDGE
from starmart.retail.source import (
    ORDER_DATES,
    customer_changes,
    dated_orders,
    with_line_totals,
)


def join_related(
    spark: SparkSession, source_dir: str, first_model_year: int = 2022
) -> DataFrame:
    """List sales of recent product models by active staff, with descriptive dimension attributes.

    The store is resolved through the order; the staff-to-store relationship is inactive.
    """
    columns = {
        "order_id": "sales.order_id",
        "line_no": "sales.line_no",
        "product_name": "products.product_name",
        "brand_name": "brands.brand_name",
        "store_name": "stores.store_name",
        "customer_city": "customers.city",
        "net": "sales.net",
    }
    filters = [
        where("products.model_year", test=lambda year: year >= first_model_year),
        equals("staff.is_active", True),
    ]
    sales = join_related_columns(
        open_model(spark, source_dir), "sales", columns, filters
    )
    return sales.withColumn("net", amount("net"))


def inactive_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly sales by order, due and shipping date using a single shared calendar."""
    measures = ["ordered_net", "due_net", "shipped_net"]
    group_by = {"calendar_month": "calendar.month_start"}
    return evaluate(open_model(spark, source_dir), measures, group_by).dropna(
        subset="calendar_month"
    )


def many_to_many_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by product tag, with a grand total that counts each line only once."""
    measures = ["line_count", "order_count", "net"]
    return evaluate_through_bridge(
        open_model(spark, source_dir), measures, TAG_BRIDGE, "tags.tag"
    )


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the calendar table over full years so that totals and comparisons have no gaps."""
    orders = open_source(spark, source_dir)["shop_orders"]
    return build_calendar_for_dates(orders, ORDER_DATES).drop("month_start")


def role_calendars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group sales by order, due and shipping date attributes using role-playing calendars."""
    group_by = {
        "order_year": "order_calendar.calendar_year",
        "order_quarter": "order_calendar.quarter_no",
        "required_iso_year": "required_calendar.iso_year",
        "shipped_year": "shipped_calendar.calendar_year",
        "shipped_on_weekend": "shipped_calendar.is_weekend",
    }
    return evaluate(open_model(spark, source_dir), ["line_count", "net"], group_by)


def sales_by_historic_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales by the customer's state of residence as of the order date."""
    source = open_source(spark, source_dir)
    daily_sales = (
        with_line_totals(dated_orders(source), source["order_items"], keep_empty=False)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("net").alias("net"), F.count("*").alias("orders"))
    )
    customers = source["shop_customers"]
    changes = customer_changes(source["customer_updates"])
    return (
        join_attributes_as_of(
            daily_sales, "order_date", customers, changes, ["state_code"]
        )
        .groupBy(F.year("order_date").alias("order_year"), "state_code")
        .agg(amount(F.sum("net")).alias("net"), F.sum("orders").alias("order_count"))
    )

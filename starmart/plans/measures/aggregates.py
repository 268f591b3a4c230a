"""Jobs that evaluate model measures with groupings and filters."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.evaluation import evaluate
from starmart.model.measures import is_not_null
from starmart.model.reports import build_formatted_report, with_shares
from starmart.plans.common import open_model
from starmart.retail.models import IS_SHIPPED


def evaluate_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sum, count, average, min and max measures for shipped sales by year and category."""
    measures = [
        *("net", "line_count", "order_count", "customer_count"),
        *("avg_quantity", "min_price", "max_price"),
    ]
    group_by = ["orders.order_year", "products.category_id"]
    return evaluate(open_model(spark, source_dir), measures, group_by, [IS_SHIPPED])


def ratio_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute average order value, unit price, discount rate and sales share by year and store.

    Each measure is a ratio of sums, so larger sales carry more weight.
    """
    measures = ["avg_order_value", "net_per_unit", "discount_rate", "net"]
    group_by = ["orders.order_year", "orders.store_id"]
    result = evaluate(open_model(spark, source_dir), measures, group_by)
    return with_shares(result, ["order_year"], {"year_share": "net"}).drop("net")


def filtered_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute total, discounted and rejected net sales and the late order count per brand."""
    measures = ["net", "discounted_net", "rejected_net", "late_orders"]
    return evaluate(open_model(spark, source_dir), measures, ["products.brand_id"])


def drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine orders, sales and returns by store and year, aggregating each from its own grain.

    Joining the three facts directly would fan out each order's freight across its lines.
    """
    measures = ["orders_placed", "freight", "line_count", "net", "slip_count"]
    group_by = ["orders.store_id", "orders.order_year"]
    result = evaluate(open_model(spark, source_dir), measures, group_by)
    return result.withColumnRenamed("orders_placed", "order_count")


def present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format daily sales per store as text, using the model's display names and formats.

    Grouping includes the hidden store ID, so stores with the same name stay in separate rows.
    """
    group_by = ["orders.order_date", "orders.store_id", "stores.store_name"]
    has_date = is_not_null("orders.order_date")
    return build_formatted_report(
        open_model(spark, source_dir),
        ["net", "shown_discount_rate"],
        group_by,
        [has_date],
    )

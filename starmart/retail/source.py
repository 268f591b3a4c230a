"""The retail source database and the definitions shared by all jobs that read it."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import amount
from starmart.operators.history import ChangeLog
from starmart.profiling.keys import ForeignKey
from starmart.sources.database import Database

SALES_TABLES = (
    "brands",
    "categories",
    "stores",
    "staff",
    "products",
    "shop_customers",
    "shop_orders",
    "order_items",
)
LOG_TABLES = ("customer_updates", "stock_counts", "order_feed", "return_slips")
ALL_TABLES = (*SALES_TABLES, *LOG_TABLES)

FOREIGN_KEYS = (
    ForeignKey("products", "brand_id", "brands", "brand_id"),
    ForeignKey("products", "category_id", "categories", "category_id"),
    ForeignKey("categories", "parent_id", "categories", "category_id"),
    ForeignKey("staff", "manager_id", "staff", "staff_id"),
    ForeignKey("staff", "store_id", "stores", "store_id"),
    ForeignKey("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ForeignKey("shop_orders", "store_id", "stores", "store_id"),
    ForeignKey("shop_orders", "staff_id", "staff", "staff_id"),
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
)

# A stream may start before its first file arrives, so these tables need explicit schemas.
STREAMED_TABLES = {
    "order_feed": """
        message_id bigint, order_id bigint, store_id bigint, order_status int, amount decimal(12,2),
        event_at timestamp_ntz, received_at timestamp_ntz, payload string
    """,
    "order_items": """
        order_id bigint, line_no int, product_id bigint, quantity int, list_price decimal(10,2),
        discount decimal(4,2), line_note string
    """,
}

ORDER_DATES = ("order_date", "required_date", "shipped_date")

# Order lines have no primary key: a duplicate row is a separate sale. Amounts use the price on the
# line rather than the current product price, and a null factor is treated as 0.
LINE_NET = "coalesce(quantity * (list_price * (1 - coalesce(discount, 0.00))), 0)"
# These are cheaper to compute at query time than to store on every line.
DERIVED_AMOUNTS = (
    "coalesce(quantity * list_price, 0) AS gross",
    "coalesce(quantity * (list_price * discount), 0) AS discount_amount",
)


class Status(IntEnum):
    """Order status codes used by the orders table and the point-of-sale systems."""

    PLACED = 1
    IN_PROGRESS = 2
    REJECTED = 3
    SHIPPED = 4


def has_status(*statuses: Status) -> Column:
    """Return whether `order_status` is one of `statuses`, or null if it is null."""
    return F.col("order_status").isin([status.value for status in statuses])


def line_net() -> Column:
    """Return an order line's net amount after discount."""
    return F.expr(LINE_NET)


def order_month() -> Column:
    """Return `order_date` truncated to the first day of the month."""
    return F.trunc("order_date", "month")


def dated_orders(source: Database) -> DataFrame:
    """Return the orders with a non-null `order_date`."""
    return source["shop_orders"].where(F.col("order_date").isNotNull())


def with_line_totals(
    orders_df: DataFrame, lines_df: DataFrame, *, keep_empty: bool
) -> DataFrame:
    """Add each order's `line_count` and `net`; `keep_empty` keeps orders without lines, at 0.

    Lines are aggregated per order before the join, which then reuses their shuffle partitioning.
    """
    totals_df = lines_df.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_net()).alias("net")
    )
    joined_df = orders_df.join(totals_df, "order_id", "left" if keep_empty else "inner")
    return joined_df.fillna({"line_count": 0}).withColumn("net", amount("net"))


def customer_changes(updates_df: DataFrame) -> ChangeLog:
    """Wrap `customer_updates` rows in a change log."""
    is_delete = F.col("change_kind") == "D"
    return ChangeLog(updates_df, "customer_id", "changed_at", "update_id", is_delete)

"""Jobs that build the warehouse fact tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import MONTH
from starmart.functions.numbers import amount, or_zero
from starmart.operators.allocation import allocate
from starmart.operators.frames import union_all
from starmart.operators.windows import GroupWindows, apply_group_windows
from starmart.plans.common import open_source
from starmart.retail.source import DERIVED_AMOUNTS, line_net, with_line_totals
from starmart.retail.star import CUSTOMER, PLAIN_PRODUCT, STAFF, STORE, build_sales_star
from starmart.retail.stock import SHELF_KEY, closing_levels


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact at order line grain, with surrogate keys and exact amounts.

    All lines are retained. Unresolved references, including a missing order, get the key -1.
    """
    dimensions = (PLAIN_PRODUCT, STORE, STAFF, CUSTOMER)
    product, *others = (replace(dimension, attributes=()) for dimension in dimensions)
    sales = build_sales_star(product, others).build(open_source(spark, source_dir))[
        "fact_sales"
    ]
    return sales.selectExpr("*", *DERIVED_AMOUNTS).select(
        *("order_id", "line_no"),
        *("product_key", "customer_key", "store_key", "staff_key"),
        *("order_date_key", "shipped_date_key"),
        "quantity",
        *(amount(name).alias(name) for name in ("gross", "discount_amount", "net")),
        "days_to_ship",
    )


def build_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact with order totals and a per-customer order sequence number.

    Freight is counted once per order. Orders with a null customer or date are not sequenced.
    """
    source = open_source(spark, source_dir)
    delay = F.datediff("shipped_date", "required_date")
    orders = source["shop_orders"].select(
        *("order_id", "customer_id", "order_date", "freight"),
        F.when(delay < 0, 0).otherwise(delay).alias("days_late"),
    )

    def add_order_sequence(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.running(
            df,
            ["order_date", "order_id"],
            sums={"customer_order_no": F.lit(1)},
            previous={"previous_date": F.col("order_date")},
        )

    can_sequence = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    sequenced = apply_group_windows(
        orders.where(can_sequence), ["customer_id"], add_order_sequence
    )
    all_orders = union_all([sequenced, orders.where(~can_sequence)])
    return with_line_totals(all_orders, source["order_items"], keep_empty=True).select(
        "order_id",
        "line_count",
        "net",
        amount(F.col("net") + or_zero("freight")).alias("order_total"),
        "days_late",
        "customer_order_no",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
    )


def allocate_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's freight to its products by net value, for product-level reporting.

    Allocations sum to the order's freight to the cent. Freight for an order without lines is
    assigned to a null product.
    """
    source = open_source(spark, source_dir)
    lines = source["order_items"]
    weights = lines.groupBy("order_id", "product_id").agg(
        F.sum(line_net()).alias("net")
    )
    orders = source["shop_orders"].select("order_id", "freight")
    # Use two joins because Spark cannot split a skewed key on the nullable side of an outer join.
    empty_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    allocations = allocate(
        union_all([weights.join(orders, "order_id"), empty_orders]),
        ["order_id"],
        total="freight",
        weight="net",
        ties=[F.asc_nulls_last("product_id")],
        share="freight_share",
        sized_by=lines,
    )
    return allocations.select(
        "order_id", "product_id", F.col("freight_share").cast("decimal(12,2)")
    )


def build_stock_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a month-end snapshot from irregular stock counts, with each count's age in days."""
    levels = closing_levels(open_source(spark, source_dir), MONTH, "month_end")
    age = F.datediff("month_end", "count_date").alias("age_days")
    return levels.select(*SHELF_KEY, "month_end", "quantity", age)

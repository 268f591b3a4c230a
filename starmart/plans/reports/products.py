"""Product sales, inventory and returns reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.baskets import frequent_pairs
from starmart.functions.numbers import amount, or_zero, ratio
from starmart.functions.parsing import parse_integer
from starmart.operators.frames import union_all
from starmart.operators.ranking import assign_abc_classes
from starmart.plans.common import open_source
from starmart.retail.source import line_net
from starmart.retail.stock import SHELF_KEY, latest_counts


def report_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products by cumulative net sales: A is the top 80%, B the next 15%, C the rest."""
    product_sales = (
        open_source(spark, source_dir)["order_items"]
        .groupBy("product_id")
        .agg(amount(F.sum(line_net())).alias("net"))
        .where(F.col("product_id").isNotNull() & (F.col("net") > 0))
    )
    return assign_abc_classes(product_sales, "product_id", "net").withColumnRenamed(
        "position", "sales_position"
    )


def report_basket_pairs(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, for bundling and placement.

    Confidence is the share of orders with the first product that also contain the second. Lift is
    the ratio of confidence to the share expected by chance.
    """
    order_items = open_source(spark, source_dir)["order_items"]
    return frequent_pairs(order_items, "order_id", "product_id", min_orders).toDF(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "confidence",
        "lift",
    )


def report_stock_cover(
    spark: SparkSession, source_dir: str, days: int = 90
) -> DataFrame:
    """Estimate days of stock cover per store and product.

    Uses the sales rate over a window of `days` days ending on the latest stock count date.
    """
    source = open_source(spark, source_dir)
    first_count_date = (
        source["stock_counts"].agg(F.to_date(F.min("counted_at"))).scalar()
    )
    orders = source["shop_orders"].where(
        F.col("order_date") > F.date_sub(first_count_date, days)
    )
    # Pre-aggregate to one row per store, product and day so that hot keys do not skew the join.
    daily_sales = (
        source["order_items"]
        .join(orders, "order_id")
        .groupBy(*SHELF_KEY, "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    in_window = F.datediff("count_date", "order_date").between(0, days - 1)
    units_sold = F.col("units_sold")
    on_hand = F.greatest("on_hand", F.lit(0)).cast("bigint")
    return (
        latest_counts(source)
        .join(daily_sales, SHELF_KEY, "left")
        .groupBy(*SHELF_KEY, "count_date", F.col("quantity").alias("on_hand"))
        .agg(or_zero(F.sum(F.when(in_window, F.col("units")))).alias("units_sold"))
        .withColumn(
            "cover_days", F.when(units_sold > 0, ratio(on_hand * days, units_sold))
        )
    )


def report_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's return rate, capping returns at the quantity sold on each order.

    Units above the cap are reported as excess, since they indicate data entry errors or abuse.
    """
    source = open_source(spark, source_dir)
    sale_key = ["order_id", "product_id"]
    claimed_units = parse_integer("quantity", signed=False).alias("claimed")
    returns = (
        source["return_slips"]
        .select("slip_id", *sale_key, claimed_units)
        .dropna(subset="claimed")
    )
    per_sale = (
        union_all(
            [source["order_items"].select(*sale_key, "quantity"), returns.distinct()]
        )
        .dropna(subset="product_id")
        .groupBy(*sale_key)
        .agg(
            F.greatest(F.sum("quantity"), F.lit(0)).alias("sold"),
            or_zero(F.sum("claimed")).alias("claimed"),
        )
    )
    returned_units = F.least("sold", "claimed")
    per_product = per_sale.groupBy("product_id").agg(
        F.sum("sold").alias("sold_units"),
        F.sum(returned_units).alias("returned_units"),
        F.sum(F.col("claimed") - returned_units).alias("excess_units"),
    )
    return per_product.withColumn("return_rate", ratio("returned_units", "sold_units"))

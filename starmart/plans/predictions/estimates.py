"""Sketch-based approximations of metrics that would need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import AMOUNT
from starmart.model.joins import join_related_columns
from starmart.plans.common import open_model, open_source, open_warehouse
from starmart.profiling.sketches import HLL_BITS
from starmart.retail.source import dated_orders, order_month

CUSTOMER_SKETCHES = "customer_sketches"
PERCENTILES = (25, 50, 75, 95)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers by store, year, both and overall without rescanning the orders.

    Distinct counts are not additive, but the HyperLogLog sketches stored per store and month can be
    merged. Each takes 16 KB at most, and estimates are typically within 1%.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    sketches = (
        dated_orders(source)
        .where(F.col("customer_id").isNotNull())
        .groupBy("store_id", order_month().alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        )
    )
    warehouse.overwrite(CUSTOMER_SKETCHES, sketches)
    return (
        warehouse[CUSTOMER_SKETCHES]
        .withColumn("order_year", F.year("order_month"))
        .cube("store_id", "order_year")
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select(
            "total_level", "store_id", "order_year", "order_count", "approx_customers"
        )
    )


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of line value per category, for box plots."""
    model = open_model(spark, source_dir)
    lines = join_related_columns(model, "sales", ["products.category_id", "sales.net"])
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx("net", fractions, QUANTILE_ACCURACY)
    return lines.groupBy("category_id").agg(
        F.count("*").alias("line_count"),
        *(
            quantiles[i].cast(AMOUNT).alias(f"p{percent}")
            for i, percent in enumerate(PERCENTILES)
        ),
    )

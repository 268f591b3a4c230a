"""Customer segmentation, retention and delivery reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.analytics.activity import cohort_retention
from starmart.functions.numbers import ratio
from starmart.operators.ranking import add_quantile_scores
from starmart.plans.common import open_source
from starmart.retail.customers import compute_rfm_metrics
from starmart.retail.source import dated_orders


def report_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value to target campaigns."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("net"),
    }
    return add_quantile_scores(
        compute_rfm_metrics(open_source(spark, source_dir)), metrics, bands=5
    )


def report_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly customer retention for each acquisition-month cohort."""
    orders = open_source(spark, source_dir)["shop_orders"]
    cohorts = cohort_retention(orders, "customer_id", "order_date")
    return cohorts.withColumnRenamed("active", "active_customers")


def report_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report shipping lead time and late shipment rate by store and year.

    Exact percentiles are computed from a histogram of days to ship, which stays small regardless
    of order volume. Orders with a shipping date before the order date are treated as unshipped.
    """
    is_shipped = F.col("shipped_date") >= F.col("order_date")
    days_to_ship = F.when(is_shipped, F.datediff("shipped_date", "order_date")).alias(
        "days"
    )
    histogram = (
        dated_orders(open_source(spark, source_dir))
        .groupBy("store_id", F.year("order_date").alias("order_year"), days_to_ship)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_shipped).alias("shipped"),
            F.count_if(is_shipped & F.col("required_date").isNotNull()).alias(
                "promised"
            ),
            F.count_if(
                is_shipped & (F.col("shipped_date") > F.col("required_date"))
            ).alias("late"),
        )
    )
    store_year_window = Window.partitionBy("store_id", "order_year")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("shipped").over(store_year_window.orderBy("days")),
            "all_shipped": F.sum("shipped").over(store_year_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("up_to") * 100 >= F.col("all_shipped") * percent, F.col("days")
            )
        )

    return cumulative_counts.groupBy("store_id", "order_year").agg(
        F.sum("orders").alias("order_count"),
        F.sum("shipped").alias("shipped_orders"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        ratio(F.sum("late"), F.sum("promised")).alias("late_share"),
    )

"""Customer-level metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import amount
from starmart.retail.source import dated_orders, with_line_totals
from starmart.scratch import materialize
from starmart.sources.database import Database


def compute_rfm_metrics(source: Database) -> DataFrame:
    """Compute `recency_days`, `order_count` and `net` for each customer with a dated order.

    Recency is measured from the latest such order across all customers rather than from today, so
    results are reproducible. The aggregates are materialized, so the result is cheap to reuse.
    """
    orders_df = dated_orders(source).where(F.col("customer_id").isNotNull())
    customers_df = materialize(
        with_line_totals(orders_df, source["order_items"], keep_empty=True)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            amount(F.sum("net")).alias("net"),
        )
    )
    (latest_order_date,) = customers_df.agg(F.max("last_order")).first()
    recency = F.datediff(F.lit(latest_order_date), "last_order").alias("recency_days")
    return customers_df.select("customer_id", recency, "order_count", "net")

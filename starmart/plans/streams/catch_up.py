"""Streaming jobs over the source tables. Reruns on the same warehouse process only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import amount, or_zero
from starmart.loading.layout import KEY_BLOCK
from starmart.operators.frames import union_all
from starmart.plans.common import open_warehouse
from starmart.retail.source import STREAMED_TABLES
from starmart.sources.files import FileSource
from starmart.streaming.ingest import FeedIngest
from starmart.streaming.order_tracking import OrderMilestones, OverdueOrders
from starmart.streaming.sales_fact import LiveSalesFact
from starmart.streaming.store_sales import StoreSales


def stream_ingest_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse incoming point-of-sale messages into staging and quarantine invalid ones.

    Returns one row per message, with its payload fields or rejection reason.
    """
    source = FileSource(spark, source_dir, schemas=STREAMED_TABLES)
    job = FeedIngest(open_warehouse(source, warehouse_dir))
    staged = job.catch_up(source.stream("order_feed"))
    return union_all([staged, job.warehouse[job.quarantine]]).select(
        *("message_id", "order_id", "order_status", "event_at"),
        *("till", "carrier", "parcels", "reject_reason"),
    )


def stream_order_milestones(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each order's milestone timestamps and status, handling out-of-order messages."""
    source = FileSource(spark, source_dir, schemas=STREAMED_TABLES)
    job = OrderMilestones(open_warehouse(source, warehouse_dir))
    return job.catch_up(source.stream("order_feed")).drop(KEY_BLOCK)


def stream_store_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain hourly order counts and revenue per store, including corrections to past hours."""
    source = FileSource(spark, source_dir, schemas=STREAMED_TABLES)
    job = StoreSales(open_warehouse(source, warehouse_dir), source["stores"])
    report = job.catch_up(source.stream("order_feed"))
    return report.select(
        "hour_start", "store_id", "store_name", "order_count", "amount"
    )


def stream_overdue_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    allowed_hours: int = 72,
) -> DataFrame:
    """Emit an alert for each order still open `allowed_hours` after it was placed."""
    source = FileSource(spark, source_dir, schemas=STREAMED_TABLES)
    job = OverdueOrders(open_warehouse(source, warehouse_dir), allowed_hours)
    alerts = job.catch_up(source.stream("order_feed"))
    return alerts.select("order_id", "placed_at", "due_at", "closed_at")


def stream_sales_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream new order line files into the sales fact table without waiting for the nightly batch.

    Returns the stored table's line count, units and net sales by order month and category.
    """
    source = FileSource(spark, source_dir, schemas=STREAMED_TABLES)
    job = LiveSalesFact(open_warehouse(source, warehouse_dir), source)
    sales = job.catch_up(source.stream("order_items"))
    return sales.groupBy("order_month", "category_id").agg(
        F.count("*").alias("line_count"),
        or_zero(F.sum("quantity")).alias("units"),
        amount(F.sum("net")).alias("net"),
    )

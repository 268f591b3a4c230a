"""Order tables that are updated incrementally from the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import amount
from starmart.loading.layout import KEY_BLOCK, with_key_block
from starmart.operators.cleaning import keep_last
from starmart.operators.frames import join_null_safe, filter_to_key_range
from starmart.retail.source import Status, dated_orders, has_status, with_line_totals
from starmart.scratch import materialize
from starmart.sources.database import Database
from starmart.sources.warehouse import Warehouse

ORDER_STATUS = "fact_order_status"
DAILY_SALES = "daily_sales"
DAILY_SALES_KEY = ("order_date", "store_id")


def init_order_status(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Create the order status fact if missing. `outcome` records each order's last merge action."""
    initial_df = with_key_block(
        orders_df.withColumn("outcome", F.lit("kept")), "order_id"
    )
    warehouse.fill_once(ORDER_STATUS, lambda: initial_df, [KEY_BLOCK])


def merge_status_messages(warehouse: Warehouse, messages_df: DataFrame) -> None:
    """Update open orders to their latest reported status, and insert new orders.

    A status only moves forward and a closed order never changes, so the merge is idempotent.
    """
    valid_df = messages_df.where(F.col("order_id").isNotNull() & has_status(*Status))
    events_df = valid_df.select(
        "order_id", "event_at", F.col("order_status").alias("reported")
    )
    latest_df = keep_last(events_df, ["order_id"], ["event_at", "reported"])
    latest_df = materialize(with_key_block(latest_df, "order_id"))
    existing_df = warehouse.matching(ORDER_STATUS, latest_df, ["order_id"])
    status = F.col("order_status")
    new_status = F.col("reported")
    is_new = F.col("outcome").isNull()
    should_update = has_status(Status.PLACED, Status.IN_PROGRESS) & (
        new_status > status
    )
    changes_df = (
        latest_df.join(existing_df, ["order_id", KEY_BLOCK], "left")
        .where(status.isNull() | should_update)
        .withColumns(
            {
                "order_status": new_status,
                "shipped_date": F.when(
                    new_status == Status.SHIPPED.value, F.to_date("event_at")
                ),
                "outcome": F.when(is_new, "inserted").otherwise("updated"),
            }
        )
        .select(*existing_df.columns)
    )
    warehouse.upsert(ORDER_STATUS, changes_df, ["order_id"], KEY_BLOCK)


def build_daily_sales(
    warehouse: Warehouse, source: Database, orders_df: DataFrame
) -> None:
    """Create the sales summary by day and store from the given dated orders, unless it exists."""
    summary_df = _aggregate_daily_sales(
        orders_df, source["order_items"], refreshed=False
    )
    warehouse.fill_once(DAILY_SALES, lambda: summary_df, ["order_year"])


def refresh_daily_sales(
    warehouse: Warehouse, source: Database, new_orders_df: DataFrame
) -> None:
    """Recompute only the (day, store) groups to which the new orders add lines.

    Distinct customer counts are not additive, so each affected group is recomputed from all its
    orders. Order lines are read only within the ID range of those orders.
    """
    lines_df = filter_to_key_range(
        source["order_items"], "order_id", new_orders_df, "order_id"
    )
    affected_df = materialize(
        lines_df.join(new_orders_df, "order_id").select(*DAILY_SALES_KEY).distinct()
    )
    orders_df = dated_orders(source).select("order_id", "customer_id", *DAILY_SALES_KEY)
    orders_df = materialize(
        join_null_safe(orders_df, affected_df, DAILY_SALES_KEY, "left_semi")
    )
    lines_df = filter_to_key_range(
        source["order_items"], "order_id", orders_df, "order_id"
    )
    summary_df = _aggregate_daily_sales(
        orders_df, lines_df.join(orders_df, "order_id", "left_semi"), refreshed=True
    )
    warehouse.upsert(DAILY_SALES, summary_df, DAILY_SALES_KEY, "order_year")


def _aggregate_daily_sales(
    orders_df: DataFrame, lines_df: DataFrame, *, refreshed: bool
) -> DataFrame:
    return (
        with_line_totals(orders_df, lines_df, keep_empty=False)
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            amount(F.sum("net")).alias("net"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumns(
            {"refreshed": F.lit(refreshed), "order_year": F.year("order_date")}
        )
    )

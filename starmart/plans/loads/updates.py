"""Jobs that update warehouse tables incrementally.

If `load_warehouse` has populated the warehouse, incremental loads, period reloads and customer
upserts maintain its star schema. Otherwise each job maintains a standalone table, which is
initialized as of a cutoff on the first run and only updated on later runs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import local_timestamp
from starmart.functions.numbers import amount
from starmart.loading.incremental import LOAD_NO, IncrementalFact
from starmart.loading.star import Star
from starmart.loading.stored_dimension import StoredDimension
from starmart.loading.update import update_dimensions
from starmart.operators.dimensions import UNKNOWN_KEY
from starmart.operators.facts import look_up_surrogate_key
from starmart.operators.frames import union_all, filter_to_key_range
from starmart.plans.common import open_source, open_warehouse
from starmart.retail import orders as order_tables
from starmart.retail.source import customer_changes, dated_orders, line_net, order_month
from starmart.retail.staging import CUSTOMER_ATTRIBUTES
from starmart.retail.star import CUSTOMER, ORDERS, SALES
from starmart.retail.warehouse import (
    load_new_orders,
    prepare_update_source,
    get_loaded_star,
    update_months,
)
from starmart.sources.database import Database, OverlayDatabase
from starmart.sources.warehouse import Warehouse

MONTHLY_SALES = "fact_monthly_lines"
INCREMENTAL_SALES = "fact_loaded_lines"
CUSTOMER_ORDERS = "fact_customer_orders"
CURRENT_CUSTOMERS = "dim_current_customer"


def load_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[str | None] = ("2024-01-01", "2024-07-01", None, None),
) -> DataFrame:
    """Append orders recorded since the last run to the sales fact, each exactly once.

    Runs once per cutoff on the orders recorded before it, or on all orders for None. Returns totals
    per run and order month, showing that late-arriving orders are loaded into the correct month.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    append = (
        _append_to_star if get_loaded_star(warehouse) else _append_to_incremental_fact
    )
    by_run_and_month = append(source, warehouse, cutoffs).groupBy(
        LOAD_NO, "order_month"
    )
    return by_run_and_month.agg(
        F.count_distinct("order_id").alias("order_count"), *_line_aggregates()
    )


def reload_periods(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-10-15",
    reloaded: Sequence[str] = ("2024-10", "2024-11", "2024-12"),
    retired: Sequence[str] = ("2021-01",),
) -> DataFrame:
    """Reload selected monthly partitions of the sales fact without rewriting the others.

    Loads the orders recorded before `cutoff`, then fully overwrites the `reloaded` months and
    clears the `retired` ones. `retired` is ignored for a loaded star schema, since its next update
    would restore those months. Returns the stored line count and net sales per month.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    if get_loaded_star(warehouse):
        update_months(source, warehouse, _month_start_dates(reloaded))
        return warehouse[SALES.name].groupBy("order_month").agg(*_line_aggregates())

    orders = dated_orders(source).select("order_id", "recorded_at", _order_month())
    initial_lines = _select_order_lines(source).join(
        orders.where(_before("recorded_at", cutoff)), "order_id"
    )
    warehouse.fill_once(MONTHLY_SALES, lambda: initial_lines, ["order_month"])

    reload_orders = orders.where(
        F.col("order_month").isin(_month_start_dates(reloaded))
    )
    reload_lines = filter_to_key_range(
        _select_order_lines(source), "order_id", reload_orders, "order_id"
    ).join(reload_orders, "order_id")
    warehouse.replace_partitions(
        MONTHLY_SALES, reload_lines, _month_start_dates([*reloaded, *retired])
    )
    return warehouse[MONTHLY_SALES].groupBy("order_month").agg(*_line_aggregates())


def upsert_customer_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Upsert the latest attributes into the customer dimension, keeping surrogate keys stable.

    Merges the changes received before `cutoff`, then the rest. Customers are soft-deleted because
    facts still reference them. Returns the stored customers.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    if get_loaded_star(warehouse):
        customer_star = Star([ORDERS.dimensions["customer_id"]], facts=[])
        update_dimensions(customer_star, prepare_update_source(source), warehouse)
        stored = warehouse[CUSTOMER.name]
    else:
        customers = _get_current_customer_dimension(source, warehouse)
        before_cutoff = _before("received_at", cutoff)
        for batch_filter in (before_cutoff, ~before_cutoff):
            customers.merge(
                customer_changes(source["customer_updates"].where(batch_filter))
            )
        stored = customers.read()
    members = stored.where(F.col("customer_key") != UNKNOWN_KEY)
    return members.select(
        "customer_id", "customer_key", *CUSTOMER_ATTRIBUTES, "is_deleted"
    )


def resolve_late_members(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load orders with placeholders for late-arriving customers, then backfill the dimension only.

    Returns each placeholder customer with its order count and earliest attributes, if available.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    customers = _get_current_customer_dimension(source, warehouse)
    orders = source["shop_orders"].select(
        "order_id", "customer_id", "order_date", "freight"
    )
    customers.add_placeholders(orders)
    keyed_orders = look_up_surrogate_key(
        orders, "customer_id", customers.read(), "customer_id", "customer_key"
    )
    warehouse.overwrite(CUSTOMER_ORDERS, keyed_orders.drop("customer_id"))
    changes = customer_changes(source["customer_updates"])
    customers.fill_placeholders(changes.first_values(CUSTOMER_ATTRIBUTES))

    order_counts = warehouse[CUSTOMER_ORDERS].groupBy("customer_key").count()
    return order_counts.join(
        customers.read().where("arrived_late"), "customer_key"
    ).select(
        "customer_id",
        "customer_key",
        F.col("count").alias("order_count"),
        (~F.col("is_placeholder")).alias("resolved"),
        "city",
        "state_code",
    )


def merge_order_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge point-of-sale status messages into the stored orders.

    Returns every order's status and shipping date, and whether it was kept, updated or inserted.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    order_tables.init_order_status(warehouse, source["shop_orders"])
    order_tables.merge_status_messages(warehouse, source["order_feed"])
    stored = warehouse[order_tables.ORDER_STATUS]
    return stored.select("order_id", "order_status", "shipped_date", "outcome")


def refresh_sales_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-12-01",
) -> DataFrame:
    """Incrementally refresh the daily sales summary, with the same result as a full rebuild.

    Builds it from the orders recorded before `cutoff` and refreshes it with the rest. Returns the
    stored summary, in which `refreshed` marks the recomputed days and stores.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    orders = dated_orders(source)
    before_cutoff = _before("recorded_at", cutoff)
    order_tables.build_daily_sales(warehouse, source, orders.where(before_cutoff))
    order_tables.refresh_daily_sales(warehouse, source, orders.where(~before_cutoff))
    return warehouse[order_tables.DAILY_SALES].drop("order_year")


def _append_to_star(
    source: Database, warehouse: Warehouse, cutoffs: Sequence[str | None]
) -> DataFrame:
    def load_batch(cutoff: str | None) -> DataFrame:
        orders = source["shop_orders"].where(_before("recorded_at", cutoff))
        return load_new_orders(
            OverlayDatabase(source, {"shop_orders": lambda: orders}), warehouse
        )

    new_orders = union_all(
        load_batch(cutoff).withColumn(LOAD_NO, F.lit(i))
        for i, cutoff in enumerate(cutoffs, 1)
    )
    return warehouse[SALES.name].join(new_orders, "order_id")


def _append_to_incremental_fact(
    source: Database, warehouse: Warehouse, cutoffs: Sequence[str | None]
) -> DataFrame:
    fact = IncrementalFact(
        warehouse, INCREMENTAL_SALES, "order_id", "recorded_at", ["order_month"]
    )
    orders = source["shop_orders"].select("order_id", "recorded_at", _order_month())
    for cutoff in cutoffs:
        fact.load(
            orders.where(_before("recorded_at", cutoff)), _select_order_lines(source)
        )
    return warehouse[INCREMENTAL_SALES]


def _get_current_customer_dimension(
    source: Database, warehouse: Warehouse
) -> StoredDimension:
    customers = StoredDimension(
        warehouse, CURRENT_CUSTOMERS, "customer_id", "customer_key", CUSTOMER_ATTRIBUTES
    )
    customers.initialize(source["shop_customers"])
    return customers


def _before(timestamp_col: str, cutoff: str | None) -> Column:
    return (
        F.lit(True)
        if cutoff is None
        else F.col(timestamp_col) < local_timestamp(cutoff)
    )


def _month_start_dates(months: Sequence[str]) -> list[date]:
    return [date.fromisoformat(f"{month}-01") for month in months]


def _order_month() -> Column:
    return order_month().alias("order_month")


def _select_order_lines(source: Database) -> DataFrame:
    columns = ("order_id", "line_no", "product_id", "quantity")
    return source["order_items"].select(*columns, line_net().alias("net"))


def _line_aggregates() -> list[Column]:
    return [F.count("*").alias("line_count"), amount(F.sum("net")).alias("net")]

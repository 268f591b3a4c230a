"""Full loads, incremental updates and source-compatible views for the retail warehouse."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import local_timestamp
from starmart.loading.full import LoadLog, load_star
from starmart.loading.star import LookupTable, Dimension, Star
from starmart.loading.update import update_star
from starmart.operators.dimensions import IS_DELETED, UNKNOWN_KEY
from starmart.operators.frames import isin_null_safe, union_all, filter_to_key_range
from starmart.retail.source import order_month
from starmart.retail.staging import with_staging_tables, with_current_customers
from starmart.retail.star import EXTENDED_STAR, ORDERS, RETAIL_STAR, RETURNS, SALES
from starmart.scratch import materialize
from starmart.sources.database import Database, OverlayDatabase
from starmart.sources.warehouse import Warehouse

ORDERS_BOOKMARK = "orders.recorded_at"


def get_loaded_star(warehouse: Warehouse) -> Star | None:
    """Return the fully loaded star schema (extended or base), or None if there is none."""
    log = LoadLog(warehouse)
    loaded_tables = set(log.finished) if log.complete else set()
    return next(
        (s for s in (EXTENDED_STAR, RETAIL_STAR) if s.table_names <= loaded_tables),
        None,
    )


def load(
    source: Database, warehouse: Warehouse, min_star: Star, resume: bool = False
) -> None:
    """Run a full load of `min_star`.

    If the warehouse already has a larger star schema, load that instead to keep keys consistent.
    """
    existing_stars = (
        s for s in (EXTENDED_STAR, RETAIL_STAR) if s.table_names <= set(warehouse)
    )
    star = max(
        [next(existing_stars, min_star), min_star], key=lambda s: len(s.table_names)
    )
    load_star(star, with_staging_tables(source), warehouse, resume=resume)


def ensure_star_loaded(source: Database, warehouse: Warehouse) -> Star:
    """Return the warehouse's star schema, running a full load first if none has completed."""
    if get_loaded_star(warehouse) is None:
        load(source, warehouse, RETAIL_STAR, resume=True)
    return get_loaded_star(warehouse)


def prepare_update_source(source: Database) -> Database:
    """Overlay the source with staging tables and current customer records.

    All updates read this view so that none reverts another's customer changes.
    """
    return with_current_customers(with_staging_tables(source))


def update_months(
    source: Database, warehouse: Warehouse, months: Iterable[date | None]
) -> None:
    """Refresh the given month partitions.

    Also refresh any month that their orders moved to or from, to avoid lost or duplicate orders.
    """
    fact_dfs = (
        warehouse[fact.name].select("order_id", "order_month")
        for fact in (ORDERS, SALES)
    )
    source_df = source["shop_orders"].select(
        "order_id", order_month().alias("order_month")
    )
    order_months_df = union_all([source_df, *fact_dfs])
    affected_months = set()
    pending_months = set(months)
    while pending_months:
        affected_months |= pending_months
        ids_df = materialize(
            order_months_df.where(isin_null_safe("order_month", pending_months))
            .select("order_id")
            .distinct()
        )
        in_range_df = filter_to_key_range(
            order_months_df, "order_id", ids_df, "order_id"
        )
        pending_months = (
            warehouse.partitions_of(ORDERS.name, in_range_df.join(ids_df, "order_id"))
            - affected_months
        )
    update_star(
        get_loaded_star(warehouse),
        prepare_update_source(source),
        warehouse,
        affected_months,
    )


def load_new_orders(source: Database, warehouse: Warehouse) -> DataFrame:
    """Refresh months with orders recorded since the last run and return the new order IDs.

    The bookmark is advanced last, so the next run completes an interrupted one.
    """
    max_recorded_at = F.max("recorded_at").cast("string")
    existing_df = warehouse[ORDERS.name]
    bookmark = (
        warehouse.read_state(ORDERS_BOOKMARK)
        or existing_df.agg(max_recorded_at).first()[0]
        or "0001-01-01"
    )
    warehouse.write_state(ORDERS_BOOKMARK, bookmark)
    recent_df = materialize(
        source["shop_orders"].where(F.col("recorded_at") >= local_timestamp(bookmark))
    )
    new_ids_df = materialize(
        recent_df.select("order_id").join(existing_df, "order_id", "left_anti")
    )
    months = {
        month for (month,) in recent_df.select(order_month()).distinct().collect()
    }
    orphan_lines_df = warehouse[SALES.name].where("order_month IS NULL")
    if not orphan_lines_df.join(recent_df, "order_id", "left_semi").isEmpty():
        months.add(None)
    if months:
        update_months(source, warehouse, months)
        warehouse.write_state(
            ORDERS_BOOKMARK, recent_df.agg(max_recorded_at).first()[0]
        )
    return new_ids_df


def as_source(warehouse: Warehouse) -> Database:
    """Expose a loaded warehouse under the source table names so any report can run on it.

    Dimension members deleted from the source are included because sales still reference them.
    """

    def read_dimension(dimension: Dimension) -> DataFrame:
        lookup_columns = (
            name for lookup in dimension.lookups for name in lookup.columns
        )
        df = warehouse[dimension.name].where(F.col(dimension.key) != UNKNOWN_KEY)
        return df.drop(dimension.key, IS_DELETED, *lookup_columns)

    def read_return_slips() -> DataFrame:
        return warehouse[RETURNS.name].selectExpr(
            *(
                "slip_id",
                "order_id",
                "product_id",
                "string(return_date) AS returned_on",
            ),
            *("string(units) AS quantity", "string(refund_amount) AS refund"),
            "return_reason AS reason",
        )

    builders = {
        "shop_orders": lambda: warehouse[ORDERS.name].select(*ORDERS.columns),
        "order_items": lambda: warehouse[SALES.name].select(*SALES.columns),
    }
    if RETURNS.name in warehouse:
        builders["return_slips"] = read_return_slips
    for table in RETAIL_STAR.dimensions:
        if isinstance(table, Dimension):
            builders[table.source] = partial(read_dimension, table)
        elif isinstance(table, LookupTable):
            builders[table.source] = partial(warehouse.get, table.name)
    return OverlayDatabase(warehouse, builders)

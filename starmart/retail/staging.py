"""Staging layer for warehouse loads: later extracts, normalized codes and derived tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import MONTH
from starmart.functions.parsing import parse_date, parse_integer, parse_money
from starmart.functions.text import tidy_code
from starmart.operators.cleaning import conform
from starmart.operators.history import build_history
from starmart.operators.key_filter import KeyBloomFilter
from starmart.operators.sizing import TableSize
from starmart.retail.source import Status, customer_changes, has_status
from starmart.retail.stock import closing_levels
from starmart.scratch import materialize
from starmart.sources.database import Database, OverlayDatabase

CUSTOMER_ATTRIBUTES = ("email", "city", "state_code")
# Primary keys of the tables that may have a full snapshot (`<table>_later`) in a later extract.
SNAPSHOT_KEYS = {"products": "product_id", "shop_orders": "order_id"}
REVISED_LINES = "order_items_revised"


def apply_later_extract(source: Database) -> Database:
    """Overlay the source with its later extract, if there is one.

    A snapshot replaces its table. Revised lines replace all the lines of their order.
    """

    def merge_revised_lines() -> DataFrame:
        revised_df = source[REVISED_LINES]
        revised_ids_df = materialize(revised_df.select("order_id").distinct())
        return (
            source["order_items"]
            .join(revised_ids_df, "order_id", "left_anti")
            .unionByName(revised_df)
        )

    def make_snapshot_reader(table: str):
        return lambda: source[f"{table}_later"]

    builders = {
        table: make_snapshot_reader(table)
        for table in SNAPSHOT_KEYS
        if f"{table}_later" in source
    }
    return OverlayDatabase(
        source,
        builders
        | ({"order_items": merge_revised_lines} if REVISED_LINES in source else {}),
    )


def with_current_customers(source: Database) -> Database:
    """Return the source with its customer change log, if any, applied to `shop_customers`."""

    def apply_changes() -> DataFrame:
        changes = customer_changes(source["customer_updates"])
        return changes.applied_to(source["shop_customers"], CUSTOMER_ATTRIBUTES)

    return OverlayDatabase(
        source,
        {"shop_customers": apply_changes} if "customer_updates" in source else {},
    )


def with_staging_tables(source: Database) -> Database:
    """Overlay the source with the staging tables needed to build the extended star schema."""

    def build_order_codes() -> DataFrame:
        return (
            source["shop_orders"]
            .select(order_codes())
            .distinct()
            .select("codes", "codes.*")
        )

    def build_customer_versions() -> DataFrame:
        return customer_history(source).withColumn(
            "version", F.struct("customer_id", "valid_from")
        )

    builders = {
        "shop_orders": lambda: source["shop_orders"].select("*", order_codes()),
        "order_codes": build_order_codes,
        "customer_versions": build_customer_versions,
        "returns": lambda: _slips_with_was_sold(source),
        "month_end_stock": lambda: closing_levels(source, MONTH, "month_end"),
    }
    return OverlayDatabase(source, builders)


def order_codes() -> Column:
    """Return an order's normalized status, channel and payment method as the struct `codes`."""
    status_names = (
        F.when(has_status(status), status.name.replace("_", " ")) for status in Status
    )
    return F.struct(
        tidy_code(F.coalesce(*status_names)).alias("status_name"),
        tidy_code("channel").alias("channel"),
        tidy_code("payment_method").alias("payment_method"),
    ).alias("codes")


def customer_history(source: Database) -> DataFrame:
    """Build the SCD Type 2 history of each customer's city and state."""
    changes = customer_changes(source["customer_updates"])
    return build_history(source["shop_customers"], changes, ["city", "state_code"])


def parse_return_slips(source: Database) -> DataFrame:
    """Parse and deduplicate return slips. Invalid dates, quantities and amounts become null."""
    mapping = {
        "slip_id": "slip_id",
        "order_id": "order_id",
        "product_id": "product_id",
        "return_date": parse_date("returned_on"),
        "units": parse_integer("quantity"),
        "refund_amount": parse_money("refund"),
        "return_reason": tidy_code("reason"),
    }
    return conform(source["return_slips"], mapping).distinct()


def _slips_with_was_sold(source: Database) -> DataFrame:
    slips_df = parse_return_slips(source)
    lines_df = source["order_items"]
    join_keys = ["order_id", "product_id"]
    size = TableSize(lines_df)
    if size.is_large:
        # Few sales are returned, so a Bloom filter avoids shuffling, grouping or sorting the rest.
        lines_df = KeyBloomFilter(source["return_slips"].select(*join_keys)).passed(
            lines_df, *join_keys
        )
    if size.splits_by("order_id"):
        # The remaining rows compress so well that Spark would otherwise group millions in one task.
        lines_df = lines_df.repartition(size.tasks, *join_keys)
    sold_df = lines_df.select(*join_keys).distinct().withColumn("was_sold", F.lit(True))
    return slips_df.join(sold_df, join_keys, "left").fillna({"was_sold": False})

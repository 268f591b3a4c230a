"""Jobs that extend the warehouse with returns, stock, order codes and customer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import amount, or_zero
from starmart.model.dictionary import data_dictionary
from starmart.model.evaluation import evaluate
from starmart.operators.dimensions import UNKNOWN_KEY
from starmart.operators.facts import attach_header
from starmart.operators.history import look_up_version
from starmart.plans.common import open_source, open_warehouse
from starmart.retail.models import build_warehouse_model
from starmart.retail.source import line_net, order_month
from starmart.retail.staging import with_staging_tables
from starmart.retail.star import CUSTOMER_HISTORY, EXTENDED_STAR, build_returns_star
from starmart.retail.warehouse import load, get_loaded_star

VERSIONED_SALES = "fact_versioned_sales"


def extend_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, including returns, month-end stock, order codes and customer history.

    Subsequent loads and updates also maintain these tables. Returns sales, returns and stock by
    month, store and category, each aggregated from its own grain using only warehouse tables.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    load(source, warehouse, EXTENDED_STAR)
    group_by = {
        "calendar_month": "calendar.month_start",
        "store_id": "stores.store_id",
        "category_id": "products.category_id",
    }
    measures = ["units", "net", "returned_units", "closing_units"]
    return evaluate(build_warehouse_model(warehouse), measures, group_by).select(
        *group_by,
        or_zero("units").alias("sold_units"),
        amount("net").alias("net"),
        *(or_zero(name).alias(name) for name in ("returned_units", "closing_units")),
    )


def document_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse model's data dictionary, flagging entries missing a name or format.

    Loads the extended star schema first if the warehouse does not already contain it.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    if get_loaded_star(warehouse) is not EXTENDED_STAR:
        load(source, warehouse, EXTENDED_STAR)
    warehouse.overwrite(
        "data_dictionary", data_dictionary(spark, build_warehouse_model(warehouse))
    )
    return warehouse["data_dictionary"]


def build_returns_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match manually entered return slips to sales, using the sales fact's dimension keys."""
    returns = build_returns_star().build(
        with_staging_tables(open_source(spark, source_dir))
    )["fact_returns"]
    return returns.select(
        *(
            "slip_id",
            "order_id",
            "product_key",
            "customer_key",
            "store_key",
            "return_date_key",
        ),
        *("days_to_return", "units", "refund_amount", "was_sold"),
    )


def build_versioned_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a sales fact keyed to the customer version valid at the start of each order date.

    Point-in-time reporting by customer state then needs only an equi-join. Returns the stored
    order lines with their customer version and state code.
    """
    source = with_staging_tables(open_source(spark, source_dir))
    warehouse = open_warehouse(source, warehouse_dir)
    key = CUSTOMER_HISTORY.key
    warehouse.overwrite(CUSTOMER_HISTORY.name, CUSTOMER_HISTORY.build(source))
    history = warehouse[CUSTOMER_HISTORY.name]
    orders = look_up_version(
        source["shop_orders"], "customer_id", "order_date", history, key
    )
    headers = orders.select(
        "order_id", "customer_id", key, order_month().alias("order_month")
    )
    lines = source["order_items"].select(
        "order_id", "line_no", amount(line_net()).alias("net")
    )
    sales = attach_header(lines, "order_id", headers, "order_id", [key])
    warehouse.overwrite(VERSIONED_SALES, sales, ["order_month"])

    versions = history.where(F.col(key) != UNKNOWN_KEY).select(
        key, "version_no", "state_code"
    )
    joined_df = warehouse[VERSIONED_SALES].join(versions, key, "left")
    return joined_df.select(
        "order_id", "line_no", "customer_id", *versions.columns, "net"
    )

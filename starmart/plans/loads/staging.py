"""Staging jobs that clean source rows before the warehouse load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_in_parallel
from starmart.operators.audit import Usage, coverage
from starmart.operators.cleaning import (
    BROKEN_RULES,
    check_rules,
    flag_foreign_key_match,
    keep_last,
    split_valid_and_rejected,
)
from starmart.operators.frames import union_all
from starmart.plans.common import open_source, open_warehouse
from starmart.retail.source import Status, has_status
from starmart.retail.staging import parse_return_slips
from starmart.scratch import materialize


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform manually entered return slips to warehouse types and column names, one row per slip.

    Invalid dates, counts and amounts become null so that malformed values do not fail the load.
    """
    return parse_return_slips(open_source(spark, source_dir))


def split_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage valid order lines and quarantine invalid ones with all their rule violations.

    A valid line has a known order and product, a positive quantity and price, and a discount that
    is null or between 0 and 1. Returns the union of both tables with an `accepted` flag.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    lines = source["order_items"]
    flagged = flag_foreign_key_match(
        lines, "order_id", source["shop_orders"], "order_id", "has_order"
    )
    flagged = flag_foreign_key_match(
        flagged, "product_id", source["products"], "product_id", "has_product"
    )
    rules = {
        "order": F.col("has_order"),
        "product": F.col("has_product"),
        "quantity": F.col("quantity") > 0,
        "price": F.col("list_price") > 0,
        "discount": F.col("discount").isNull() | F.col("discount").between(0, 1),
    }
    checked = materialize(
        check_rules(flagged, rules).select(*lines.columns, BROKEN_RULES)
    )
    outputs = dict(
        zip(
            ("staged_order_items", "rejected_order_items"),
            split_valid_and_rejected(checked),
        )
    )
    run_in_parallel(
        spark, lambda table: warehouse.overwrite(table, outputs[table]), outputs
    )
    return union_all(warehouse[table] for table in outputs).select(
        *lines.drop("line_note").columns,
        F.col(BROKEN_RULES).isNull().alias("accepted"),
        BROKEN_RULES,
    )


def deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the latest stock count per store, product and day, with the number of rows dropped."""
    counts = open_source(spark, source_dir)["stock_counts"].select(
        "store_id",
        "product_id",
        F.to_date("counted_at").alias("count_date"),
        "count_id",
        "counted_at",
        "quantity",
    )
    dedup_keys = ["store_id", "product_id", "count_date"]
    return keep_last(
        counts, dedup_keys, ["counted_at", "count_id"], dropped_rows=F.count("*") - 1
    )


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the column and row coverage of each source table for a shipped sales data mart.

    The mart uses shipped order lines with a known product, plus the rows those lines reference.
    """
    table_names = (
        "brands",
        "products",
        "shop_customers",
        "shop_orders",
        "order_items",
        "stock_counts",
    )
    tables = open_source(spark, source_dir).tables(*table_names)

    def get_referenced_rows(
        table: str, referencing_df: DataFrame, join_key: str
    ) -> DataFrame:
        return tables[table].join(
            referencing_df.select(join_key).distinct(), join_key, "left_semi"
        )

    lines = materialize(
        tables["order_items"]
        .select("order_id", "product_id")
        .join(tables["products"], "product_id", "left_semi")
        .join(
            tables["shop_orders"].where(has_status(Status.SHIPPED)),
            "order_id",
            "left_semi",
        )
    )
    orders = get_referenced_rows("shop_orders", lines, "order_id")
    products = get_referenced_rows("products", lines, "product_id")
    customers = get_referenced_rows("shop_customers", orders, "customer_id")
    line_columns = ["order_id", "product_id", "quantity", "list_price", "discount"]
    usage_by_table = {
        "order_items": Usage(line_columns, lines),
        "shop_orders": Usage(["order_id", "customer_id", "order_date"], orders),
        "products": Usage(["product_id", "product_name", "brand_id"], products),
        "shop_customers": Usage(["customer_id", "city"], customers),
        "brands": Usage(
            tables["brands"].columns,
            get_referenced_rows("brands", products, "brand_id"),
        ),
    }
    return coverage(tables, usage_by_table)

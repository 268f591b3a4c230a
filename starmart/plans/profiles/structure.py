"""Profile the source's schema, keys and relationships."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.common import open_source, open_warehouse
from starmart.profiling import discovery, keys
from starmart.profiling.keys import ForeignKey
from starmart.retail.source import ALL_TABLES, FOREIGN_KEYS, SALES_TABLES

CANDIDATE_KEYS = (
    ("shop_orders", ["order_id"]),
    ("order_items", ["order_id", "line_no"]),
    ("order_items", ["order_id", "product_id"]),
    ("shop_customers", ["customer_id"]),
    ("shop_customers", ["email"]),
    ("stock_counts", ["count_id"]),
    ("stock_counts", ["store_id", "product_id", "counted_at"]),
    ("order_feed", ["message_id"]),
)
PROPOSED_RELATIONSHIPS = (
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "product_id", "stock_counts", "product_id"),
    ForeignKey("stores", "store_id", "staff", "store_id"),
    ForeignKey("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ForeignKey("shop_orders", "customer_id", "customer_updates", "customer_id"),
)
HIERARCHY_CANDIDATES = {
    "shop_customers": ["zip_code", "city", "state_code"],
    "products": ["brand_id", "category_id", "model_year"],
    "shop_orders": ["staff_id", "store_id", "channel"],
}


def profile_structure(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """List every source column with its data type and the key metadata for an ER diagram.

    Writes the report to the `source_structure` table and returns that table.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, report_dir)
    warehouse.overwrite(
        "source_structure", keys.describe_structure(source.tables(*ALL_TABLES))
    )
    return warehouse["source_structure"]


def profile_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate candidate primary keys before a load relies on them.

    Includes each candidate's null and duplicate counts to explain any failure.
    """
    return keys.check_primary_keys(open_source(spark, source_dir), CANDIDATE_KEYS)


def discover_composite_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all minimal unique column combinations in tables with no declared key.

    Exact duplicate rows count once. A combination flagged `has_nulls` cannot be a primary key.
    """
    table_names = ("staff", "order_items", "customer_updates", "stock_counts")
    return discovery.find_minimal_keys(
        open_source(spark, source_dir).tables(*table_names)
    )


def profile_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphan rows per foreign key. Loads map these rows to Unknown members."""
    tables = open_source(spark, source_dir).tables(*SALES_TABLES)
    return keys.check_foreign_keys(tables, FOREIGN_KEYS)


def list_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List foreign key values missing from their parent table, so the source can be fixed."""
    return keys.find_orphan_values(
        open_source(spark, source_dir).tables(*SALES_TABLES), FOREIGN_KEYS
    )


def discover_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest foreign keys based on value overlap rather than column names."""
    parents = [name for name in SALES_TABLES if name != "order_items"]
    tables = open_source(spark, source_dir).tables(*SALES_TABLES)
    return discovery.suggest_foreign_keys(tables, parents)


def relationship_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each proposed relationship's cardinality to show which joins would fan out."""
    return keys.measure_cardinality(
        open_source(spark, source_dir), PROPOSED_RELATIONSHIPS
    )


def discover_hierarchies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hierarchies from approximate functional dependencies, such as zip code to city."""
    return discovery.suggest_hierarchies(
        open_source(spark, source_dir), HIERARCHY_CANDIDATES
    )

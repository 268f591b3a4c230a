"""Jobs that profile source column values."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.common import open_source, open_warehouse
from starmart.profiling import dictionaries, sketches, values
from starmart.profiling.dictionaries import Dictionary
from starmart.profiling.delays import arrival_delays, with_inferred_arrival
from starmart.retail.source import ALL_TABLES

LARGE_TABLES = ("products", "shop_customers", "shop_orders", "order_items")
MANUAL_ENTRY_COLUMNS = {
    "shop_customers": ["phone", "zip_code"],
    "return_slips": ["returned_on", "quantity", "refund"],
}
JOIN_COLUMNS = {
    "order_items": ["order_id", "product_id"],
    "shop_orders": ["customer_id", "store_id", "staff_id"],
    "stock_counts": ["product_id"],
}
STORE_REFERENCING_TABLES = ("staff", "shop_orders", "stock_counts", "order_feed")
DICTIONARIES = (
    Dictionary("brands", "brand_id", "brand_name", users=["products"]),
    Dictionary("categories", "category_id", "category_name", users=["products"]),
    Dictionary("stores", "store_id", "store_name", users=STORE_REFERENCING_TABLES),
)


def profile_missing(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Count nulls, blank strings and NaNs in every column to identify where a load needs defaults.

    Writes the report to `missing_values` and returns the stored table.
    """
    source = open_source(spark, source_dir)
    reports = open_warehouse(source, report_dir)
    reports.overwrite(
        "missing_values", values.missing_values(source.tables(*ALL_TABLES))
    )
    return reports["missing_values"]


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact distinct count, range and mean of each column in the large tables."""
    return values.column_statistics(
        open_source(spark, source_dir).tables(*LARGE_TABLES)
    )


def profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the ten most frequent values per string and integer column to help spot placeholders."""
    return values.top_values(open_source(spark, source_dir).tables(*LARGE_TABLES))


def profile_value_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the formats of manually entered values, such as 99.99.9999, that parsing must handle."""
    return values.value_patterns(
        open_source(spark, source_dir).tables(*MANUAL_ENTRY_COLUMNS),
        MANUAL_ENTRY_COLUMNS,
    )


def find_dictionaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find lookup tables, and code columns that need their own dimension."""
    return dictionaries.list_dictionaries(
        open_source(spark, source_dir).tables(*ALL_TABLES)
    )


def dictionary_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count references to each brand, category and store per table to find unused entries."""
    return dictionaries.count_entry_references(
        open_source(spark, source_dir), DICTIONARIES
    )


def suggest_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify columns as keys, dates, measures or attributes, as a starting point for a model."""
    return dictionaries.column_roles(open_source(spark, source_dir).tables(*ALL_TABLES))


def approx_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate every column's distinct count in a single pass, without shuffling the values."""
    return sketches.approximate_distinct(
        open_source(spark, source_dir).tables(*ALL_TABLES)
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find join key values that appear in about 1% or more of rows, since they cause join skew."""
    return sketches.find_hot_keys(
        open_source(spark, source_dir).tables(*JOIN_COLUMNS), JOIN_COLUMNS
    )


def profile_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure arrival delays in each log table, to size reload windows and incremental loads."""
    source = open_source(spark, source_dir)

    def select_timestamps(
        table: str, key: str, event_col: str, arrival_col: str = "NULL"
    ) -> DataFrame:
        return source[table].selectExpr(
            key, f"{event_col} AS event", f"{arrival_col} AS arrival"
        )

    updates = select_timestamps(
        "customer_updates", "update_id", "changed_at", "received_at"
    ).distinct()
    counts = (
        select_timestamps("stock_counts", "count_id", "counted_at")
        .drop("arrival")
        .distinct()
    )
    logs = {
        "customer_updates": updates,
        "shop_orders": select_timestamps(
            "shop_orders", "order_id", "order_date", "recorded_at"
        ),
        "stock_counts": with_inferred_arrival(counts, "count_id"),
        "order_feed": select_timestamps(
            "order_feed", "message_id", "event_at", "received_at"
        ).distinct(),
    }
    return arrival_delays(logs)

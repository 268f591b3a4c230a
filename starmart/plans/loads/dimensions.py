"""Jobs that build the warehouse's dimension tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import tidy_label, normalize_email, normalize_phone
from starmart.operators.dimensions import build_junk_dimension, to_dimension
from starmart.operators.hierarchy import flatten_hierarchy
from starmart.operators.matching import match_records
from starmart.plans.common import open_source
from starmart.retail.staging import customer_history, order_codes
from starmart.retail.star import CUSTOMER, PRODUCT

PRODUCT_LABELS = ("product_name", "brand_name", "category_name", "parent_category_name")


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys 1 to n by customer ID and add the Unknown member."""
    dimension = replace(
        CUSTOMER, attributes=("first_name", "last_name", "city", "state_code")
    )
    return dimension.build(open_source(spark, source_dir))


def build_code_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a junk dimension of status, channel and payment method, so facts need only one key.

    Codes are normalized first, so values differing in case or surrounding spaces map to one member.
    """
    codes = (
        open_source(spark, source_dir)["shop_orders"]
        .select(order_codes())
        .select("codes.*")
    )
    return build_junk_dimension(codes, "code_key", "order_count")


def build_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize brand, category and parent category into one row per product for report slicers.

    Labels that are blank or have an unmatched foreign key default to 'Unknown'.
    """
    products = PRODUCT.members(open_source(spark, source_dir)).select(
        PRODUCT.natural_key,
        *(tidy_label(label).alias(label) for label in PRODUCT_LABELS),
        "model_year",
        "list_price",
    )
    return to_dimension(products, [PRODUCT.natural_key], PRODUCT.key)


def build_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of customer locations from the change log."""
    return customer_history(open_source(spark, source_dir))


def flatten_staff_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each employee's path from the root for drill-down, and flag broken reporting chains."""
    staff = open_source(spark, source_dir)["staff"]
    flattened_df = flatten_hierarchy(staff, "staff_id", "manager_id")
    return flattened_df.withColumnsRenamed(
        {"path": "staff_path", "children": "direct_reports"}
    )


def match_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign one master ID to duplicate customer records, so each customer is counted once.

    Records match on a shared email or phone number, either directly or transitively.
    """
    customers = open_source(spark, source_dir)["shop_customers"]
    return match_records(
        customers, "customer_id", [normalize_email("email"), normalize_phone("phone")]
    )

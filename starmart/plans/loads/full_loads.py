"""Jobs for warehouse creation, full loads and end-to-end reporting pipelines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.functions.quoting import string_literal
from starmart.model.evaluation import evaluate
from starmart.model.reports import relationship_coverage
from starmart.operators.frames import union_all
from starmart.plans.common import open_source, open_warehouse, summarize_star
from starmart.profiling.columns import ColumnSet
from starmart.retail.models import MODEL_DIMENSIONS, build_warehouse_model
from starmart.retail.source import Status
from starmart.retail.star import (
    CATEGORY,
    CUSTOMER,
    PLAIN_PRODUCT,
    RETAIL_STAR,
    STORE,
    build_sales_star,
)
from starmart.retail.warehouse import load

DATE_COLUMNS = "date_key int, calendar_date date"
SALES_COLUMNS = """
    order_id bigint, product_key bigint, store_key bigint, staff_key bigint, customer_key bigint,
    order_date_key int, shipped_date_key int, quantity int, net decimal(38,4)
"""
DIMENSION_CAPTIONS = {"products": "Product", "stores": "Store", "customers": "Customer"}
SALES_REPORT = "sales_by_year_state_category"


def create_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create an empty, typed sales star schema separate from the read-only source.

    Dimension schemas are derived from the source. Creation runs twice to demonstrate that it is
    idempotent. Returns every column as reported by the catalog.
    """
    source = open_source(spark, source_dir)
    schemas = {
        table.name: StructType(
            [StructField(table.key, LongType()), *source[table.source].schema]
        )
        for table in MODEL_DIMENSIONS.values()
    }
    schemas["dim_date"] = StructType.fromDDL(DATE_COLUMNS)
    schemas["fact_sales"] = StructType.fromDDL(SALES_COLUMNS)
    for _ in range(2):
        warehouse = open_warehouse(source, warehouse_dir)
        warehouse_dir = warehouse.location
        for table, schema in schemas.items():
            warehouse.create_table(table, schema)
    return ColumnSet.of(warehouse.tables()).summarize(
        lambda column: {
            "data_type": string_literal(column.data_type.simpleString()),
            "row_count": "count(*)",
        }
    )


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run a full load of the warehouse: four dimensions, the calendar, orders and sales.

    Each fact is reconciled against the source row count and totals. `resume` continues an
    interrupted load. Returns the row count, Unknown row count and main total per dimension and fact.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    load(source, warehouse, RETAIL_STAR, resume)
    return summarize_star(RETAIL_STAR, warehouse)


def load_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a semantic model of shipped sales from the warehouse and report relationship coverage.

    Returns total and referenced members, and matched and unmatched sales rows, per dimension.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    load(source, warehouse, build_sales_star(PLAIN_PRODUCT, [STORE, CUSTOMER]))
    model = build_warehouse_model(
        warehouse, sales_rows=f"order_status = {Status.SHIPPED.value}"
    )
    return union_all(
        relationship_coverage(model, relationship, "net").select(
            F.lit(DIMENSION_CAPTIONS[relationship.target_table]).alias(
                "dimension_name"
            ),
            "*",
        )
        for relationship in model.relationships
        if relationship.source_table == "sales"
        and relationship.target_table in DIMENSION_CAPTIONS
    )


def source_to_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline that publishes sales by year, store state and category.

    Validates the source, loads the warehouse, builds the model, then overwrites and returns the
    stored report. Sales with an unknown order, store or product are grouped under null.
    """
    source = open_source(spark, source_dir)
    warehouse = open_warehouse(source, warehouse_dir)
    reports = open_warehouse(source, report_dir)
    product = replace(
        PLAIN_PRODUCT, attributes=("product_name", "category_id"), lookups=[CATEGORY]
    )
    store = replace(STORE, attributes=("store_name", "state_code"))
    load(source, warehouse, build_sales_star(product, [store], calendar=True))
    group_by = {
        "order_year": "order_calendar.calendar_year",
        "state_code": "stores.state_code",
        "category_name": "products.category_name",
    }
    report = evaluate(
        build_warehouse_model(warehouse),
        ["net", "order_count", "customer_count"],
        group_by,
    )
    reports.overwrite(SALES_REPORT, report)
    return reports[SALES_REPORT]

"""Shared helpers for opening a job's source and warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import AMOUNT, amount
from starmart.loading.star import Dimension, Star
from starmart.model.definition import Model
from starmart.operators.dimensions import UNKNOWN_KEY
from starmart.operators.frames import union_all
from starmart.retail.models import build_source_model
from starmart.retail.warehouse import as_source, get_loaded_star
from starmart.scratch import new_scratch_dir
from starmart.sources.database import Database
from starmart.sources.files import FileSource
from starmart.sources.storage import Storage
from starmart.sources.warehouse import DEFINITIONS_DIR, Warehouse


def open_database(spark: SparkSession, location: str) -> Database:
    """Open a loaded, extracted or restored database, or a directory of plain Parquet tables."""
    if Storage(spark).exists(f"{location}/{DEFINITIONS_DIR}"):
        return Warehouse(spark, location)
    return FileSource(spark, location)


def open_source(spark: SparkSession, location: str) -> Database:
    """Open the source tables. A loaded warehouse can be used in place of its original source."""
    database = open_database(spark, location)
    is_star = isinstance(database, Warehouse) and get_loaded_star(database)
    return as_source(database) if is_star else database


def open_warehouse(source: Database, location: str | None) -> Warehouse:
    """Open the warehouse at `location`, or create one in the cluster's scratch space."""
    return Warehouse.create(
        source, location or new_scratch_dir(source.spark, "warehouse")
    )


def open_model(spark: SparkSession, source_dir: str) -> Model:
    """Build the retail model over the source or loaded warehouse in `source_dir`."""
    return build_source_model(open_source(spark, source_dir))


def summarize_star(star: Star, database: Database) -> DataFrame:
    """Return the row count, Unknown-key row count and main control total per dimension and fact."""
    dimensions = [table for table in star.dimensions if isinstance(table, Dimension)]
    totals = {fact.name: amount(F.sum(fact.control_totals[0])) for fact in star.facts}

    def summarize_table(name: str) -> DataFrame:
        df = database[name]
        keys = F.array(*(table.key for table in dimensions if table.key in df.columns))
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.array_contains(keys, UNKNOWN_KEY)).alias("unknown_rows"),
            totals.get(name, F.lit(None).cast(AMOUNT)).alias("amount"),
        )

    return union_all(
        summarize_table(table.name) for table in (*dimensions, *star.facts)
    )

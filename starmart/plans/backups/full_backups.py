"""Full backups of the source and of the analytical database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.loading.full import load_star
from starmart.plans.common import open_source, open_warehouse, summarize_star
from starmart.retail.source import ALL_TABLES
from starmart.retail.star import PLAIN_PRODUCT, STORE, build_sales_star
from starmart.scratch import new_scratch_dir
from starmart.sources.backup import BackupTarget

SOURCE_BACKUP = "Full Backup of Retail"
WAREHOUSE_BACKUP = "Full Backup of Retail_Analytics"


def backup_database(
    spark: SparkSession, source_dir: str, backup_dir: str | None = None
) -> DataFrame:
    """Copy every source table to a named backup from which the source can be fully restored.

    Returns the stored manifest: each table's column count, row count and checksum.
    """
    source = open_source(spark, source_dir)
    return (
        _get_backup_target(spark, backup_dir)
        .write(source, SOURCE_BACKUP, ALL_TABLES)
        .manifest()
    )


def backup_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Load the product and store sales star schema and back it up, overwriting the last backup.

    The table list comes from the warehouse catalog, so source tables cannot be backed up by
    mistake. Returns each table's row count and the fact table's net sales, read from the backup.
    """
    source = open_source(spark, source_dir)
    star = build_sales_star(PLAIN_PRODUCT, [STORE])
    warehouse = open_warehouse(source, warehouse_dir)
    target = _get_backup_target(spark, backup_dir)
    source.protect_from(target.location)
    load_star(star, source, warehouse)
    backup = target.write(warehouse, WAREHOUSE_BACKUP, overwrite=True)
    return summarize_star(star, backup).select(
        F.lit(backup.name).alias("backup_name"),
        "table_name",
        "row_count",
        F.col("amount").alias("net"),
    )


def restore_backup(
    spark: SparkSession,
    source_dir: str,
    backup_dir: str | None = None,
    restored_dir: str | None = None,
) -> DataFrame:
    """Back up the sales tables and verify the backup by restoring a database from it.

    Returns the restored order lines.
    """
    source = open_source(spark, source_dir)
    restored_dir = restored_dir or new_scratch_dir(spark, "restored")
    source.protect_from(restored_dir)
    tables = ("products", "shop_orders", "order_items")
    backup = _get_backup_target(spark, backup_dir).write(source, SOURCE_BACKUP, tables)
    return backup.restore(restored_dir)["order_items"]


def _get_backup_target(spark: SparkSession, location: str | None) -> BackupTarget:
    return BackupTarget(spark, location or new_scratch_dir(spark, "backup"))

"""Spark configuration that the library's query plans depend on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.starmart.hotGroupRows"
TASK_ROWS = "spark.starmart.taskRows"

SQL_DEFAULTS = {
    # A best-selling product or a walk-in customer can heavily skew a fact table. Split skewed
    # join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Groups above this row count are always split across multiple tasks.
    HOT_GROUP_ROWS: "100000",
    # Target row count per task when sorting or grouping a large table.
    TASK_ROWS: "250000",
}
# These take effect only when a session starts.
STARTUP_DEFAULTS = {
    # Let Spark clean up unreferenced checkpoints; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding user-set values."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults applied."""
    startup_conf = {**STARTUP_DEFAULTS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=startup_conf)
    return configure(builder.getOrCreate())


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, SQL_DEFAULTS[HOT_GROUP_ROWS]))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task for large tables."""
    return int(spark.conf.get(TASK_ROWS, SQL_DEFAULTS[TASK_ROWS]))

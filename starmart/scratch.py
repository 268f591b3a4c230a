"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import LocationError

CHECKPOINT_DIR = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_local_dir(spark))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory.

    Unlike `materialize`, this provides compression, column pruning and accurate size statistics,
    which let Spark choose a broadcast join before shuffling the other side.
    """
    path = new_scratch_dir(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_local_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise LocationError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="starmart-")

"""Create, verify and restore full, named database backups.

    <target>/manifest.json            the backup's name and each table's schema and fingerprint
    <target>/tables-<id>/<table>/     table data as Parquet, with the original partitioning

The manifest is written last and atomically, which commits the backup. Until then, the previous
backup stays readable. Tables are copied independently, so the source must not change meanwhile.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.concurrency import run_in_parallel
from starmart.errors import BackupError
from starmart.functions.checksums import HASH_SHIFTS, hash_sums, row_hash
from starmart.operators.frames import literal_dataframe
from starmart.sources.database import Database
from starmart.sources.storage import Storage
from starmart.sources.warehouse import COMPRESSION, Warehouse

MANIFEST = "manifest.json"
FOLDER_LABEL = "tables"

_HASH = "_row_hash"


@dataclass(frozen=True)
class Fingerprint:
    """A table's row count and checksum, independent of row order and file layout."""

    row_count: int
    checksum: str


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a fingerprint from the row count and the sum of row hashes."""
    hashes_df = df.select(row_hash(df.schema).alias(_HASH))
    return _as_fingerprint(hashes_df.agg(*_fingerprint_aggregates()).first().asDict())


class Backup(Database):
    """A completed backup, read using only the metadata in its manifest."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._storage = Storage(spark)
        manifest = self._storage.read_json(f"{location}/{MANIFEST}")
        if manifest is None:
            raise BackupError(f"{location} holds no complete backup")
        self.name: str = manifest["name"]
        self.folder = f"{location}/{manifest['folder']}"
        self._entries: dict[str, dict] = manifest["tables"]
        self._states: dict[str, Any] = manifest["states"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(
            f"{self.folder}/{name}"
        )

    def partition_columns(self, name: str) -> tuple[str, ...]:
        return tuple(self._entries[name]["partition_by"])

    def states(self) -> dict[str, Any]:
        return self._states

    def manifest(self) -> DataFrame:
        """Return the manifest as a DataFrame with one row per table."""
        return literal_dataframe(
            self.spark,
            [
                (
                    self.name,
                    name,
                    len(self._schema(name)),
                    entry["row_count"],
                    entry["checksum"],
                )
                for name, entry in self._entries.items()
            ],
            backup_name="string",
            table_name="string",
            column_count="int",
            row_count="bigint",
            checksum="string",
        )

    def verify(self) -> DataFrame:
        """Reread every table and compare it with the manifest.

        The `verdict` column is 'missing', 'unreadable', 'row_count', 'content' or 'ok'.
        """
        return literal_dataframe(
            self.spark,
            run_in_parallel(self.spark, self._inspect, self),
            table_name="string",
            expected_rows="bigint",
            found_rows="bigint",
            verdict="string",
        )

    def restore(self, location: str, name: str | None = None) -> Warehouse:
        """Restore to a new location. Nothing is written unless all tables pass verification.

        An interrupted restore can be retried; any other existing database raises `BackupError`.
        """
        results = run_in_parallel(self.spark, self._inspect, self)
        if failures := {
            table: verdict for table, _, _, verdict in results if verdict != "ok"
        }:
            raise BackupError(f"backup '{self.name}' is damaged: {failures}")
        restored = Warehouse.create(self, location, name)
        if len(restored) and restored.read_state("restoring") != self.folder:
            raise BackupError(f"{location} already holds a database")
        restored.write_state("restoring", self.folder)

        def restore_table(table: str) -> None:
            restored.overwrite(
                table, self[table], self.partition_columns(table), clustered=True
            )

        run_in_parallel(self.spark, restore_table, self)
        for key, value in self._states.items():
            if value is not None:
                restored.write_state(key, value)
        restored.write_state("restoring", None)
        return restored

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entries[name]["schema"])

    def _inspect(self, name: str) -> tuple[str, int, int | None, str]:
        expected = Fingerprint(
            self._entries[name]["row_count"], self._entries[name]["checksum"]
        )
        if not self._storage.exists(f"{self.folder}/{name}"):
            return name, expected.row_count, None, "missing"
        try:
            actual = fingerprint(self[name])
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            return name, expected.row_count, None, "unreadable"
        if actual.row_count != expected.row_count:
            return name, expected.row_count, actual.row_count, "row_count"
        return (
            name,
            expected.row_count,
            actual.row_count,
            "ok" if actual == expected else "content",
        )


class BackupTarget:
    """A directory that stores one backup at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._storage = Storage(spark)
        self._written: list[str] = []

    def write(
        self,
        database: Database,
        name: str,
        tables: Sequence[str] = (),
        *,
        overwrite: bool = False,
    ) -> Backup:
        """Back up the given tables, or all tables by default.

        Raises `BackupError` if a backup already exists, unless `overwrite` is set. Files of a
        replaced backup are deleted only if this instance wrote them; see `superseded_folders`.
        """
        database.protect_from(self.location)
        if not overwrite and self._storage.exists(f"{self.location}/{MANIFEST}"):
            raise BackupError(f"{self.location} already holds a backup")

        data_dir = self._storage.new_folder(self.location, FOLDER_LABEL)
        self._written.append(data_dir)
        table_names = list(tables or database)
        entries = run_in_parallel(
            self.spark, lambda table: self._copy(database, table, data_dir), table_names
        )
        manifest = {
            "name": name,
            "taken_at": datetime.now(timezone.utc).isoformat(),
            "folder": data_dir.rpartition("/")[2],
            "tables": dict(zip(table_names, entries)),
            "states": database.states(),
        }
        self._storage.write_json(f"{self.location}/{MANIFEST}", manifest)

        while len(self._written) > 1:
            self._storage.discard(self._written.pop(0))
        return Backup(self.spark, self.location)

    def superseded_folders(self) -> list[str]:
        """List replaced or incomplete backup directories, which a retention policy may delete."""
        data_dirs = [
            f"{self.location}/{name}"
            for name in self._storage.list_names(self.location)
            if name.startswith(f"{FOLDER_LABEL}-")
        ]
        with suppress(BackupError, ValueError):
            data_dirs.remove(Backup(self.spark, self.location).folder)
        return data_dirs

    def _copy(self, database: Database, table: str, data_dir: str) -> dict:
        df = database[table]
        partition_columns = database.partition_columns(table)
        # Fingerprint the source during the write to get an independent check on the copy.
        observation = Observation()
        hashed_df = df.withColumn(_HASH, row_hash(df.schema)).observe(
            observation, *_fingerprint_aggregates()
        )
        writer = hashed_df.drop(_HASH).write.partitionBy(*partition_columns)
        writer.parquet(f"{data_dir}/{table}", compression=COMPRESSION)
        copy_fingerprint = fingerprint(
            self.spark.read.schema(df.schema).parquet(f"{data_dir}/{table}")
        )
        # Task retries can double-count observed metrics, so reread the source to confirm a mismatch.
        if copy_fingerprint != _as_fingerprint(
            observation.get
        ) and copy_fingerprint != fingerprint(df):
            raise BackupError(f"the copy of {table} differs from its source")
        return {
            **asdict(copy_fingerprint),
            "partition_by": partition_columns,
            "schema": df.schema.jsonValue(),
        }


def _fingerprint_aggregates() -> list[Column]:
    sums = (
        total.alias(f"sum_{shift}")
        for total, shift in zip(hash_sums(_HASH), HASH_SHIFTS)
    )
    return [F.count("*").alias("row_count"), *sums]


def _as_fingerprint(totals: Mapping[str, int]) -> Fingerprint:
    checksum = sum(totals[f"sum_{shift}"] << shift for shift in HASH_SHIFTS)
    return Fingerprint(totals["row_count"], f"{checksum:x}")

"""The analytical database: a Spark catalog database of Parquet tables in a dedicated directory.

    <location>/<table>/            table data
    <location>/_tables/<table>     table definition, so that any session can register the table
    <location>/_state/<name>       bookmarks for batch and streaming loads
    <location>/_staging/           rewritten partitions staged before being applied to a table
    <location>/_pending/<table>    manifest of a fully staged rewrite that has yet to be applied

Data is modified only through Spark INSERT statements. Each table supports one writer at a time.
"""

import hashlib
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.errors import LoadError, LocationError, SchemaError
from starmart.functions.quoting import identifier, string_literal
from starmart.operators.frames import (
    join_null_safe,
    empty_dataframe,
    isin_null_safe,
    union_all,
)
from starmart.scratch import materialize
from starmart.sources.database import Database
from starmart.sources.storage import Storage

COMPRESSION = "zstd"
DEFINITIONS_DIR = "_tables"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse(Database):
    """Opens the warehouse at `location` for reading. Use `Warehouse.create` for writing.

    `name` is the catalog database in which the tables are registered for SQL access. By default it
    is derived from the location.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self._storage = Storage(spark)
        super().__init__(spark, self._storage.resolve(location))
        self.name = (
            name
            or f"starmart_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._definitions = {
            table: self._storage.read_json(f"{self.location}/{DEFINITIONS_DIR}/{table}")
            for table in self._storage.list_names(f"{self.location}/{DEFINITIONS_DIR}")
        }
        if self._definitions:
            self._register_database()
        for table in self._definitions:
            self._register_table(table)
            if self.partition_columns(table):
                spark.catalog.recoverPartitions(self.qualified(table))

    @classmethod
    def create(
        cls, source: Database, location: str, name: str | None = None
    ) -> "Warehouse":
        """Create a warehouse in a location separate from its source, or reopen an existing one.

        Any partition rewrite that a previous run staged but did not finish is applied first.
        """
        source.protect_from(location)
        warehouse = cls(source.spark, location, name)
        warehouse._register_database()
        for table in warehouse:
            warehouse._apply_staged(table)
        return warehouse

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._definitions))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._definitions:
            raise KeyError(table)
        # Streaming queries write from a separate session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{identifier(self.name)}.{identifier(table)}"

    def partition_columns(self, name: str) -> tuple[str, ...]:
        return tuple(self._definitions[name]["partition_by"])

    def create_table(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table. No-op if it already exists with the same definition."""
        definition = _build_table_definition(schema, partition_by)
        if self._definitions.get(table, definition) != definition:
            raise SchemaError(
                f"{table} exists with another definition than {definition}"
            )
        self._define(table, definition)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite a table's data and schema with those of `df`.

        Set `clustered` to skip the shuffle when `df` is already clustered by partition.
        """
        definition = _build_table_definition(df.schema, partition_by)
        if self._definitions.get(table, definition) != definition:
            # The old files must be deleted before the definition changes, but `df` may read them.
            df = materialize(df)
            self._insert_overwrite(
                table, empty_dataframe(self.spark, self._schema(table)), "STATIC"
            )
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._define(table, definition)
        self._insert_overwrite(table, self._arranged(table, df, clustered), "STATIC")

    def fill_once(
        self,
        table: str,
        build_df: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Run a table's initial load, unless a previous run completed it."""
        if not self.read_state(f"{table}.filled"):
            self.overwrite(table, build_df(), partition_by)
            self.write_state(f"{table}.filled", True)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.create_table(table, df.schema, partition_by)
        # By default appends share a temp directory and would commit files left by a killed job.
        attempt_id_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        self._insert("INTO", table, self._arranged(table, df), attempt_id_option)

    def overwrite_partitions(
        self, table: str, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._insert_overwrite(table, self._arranged(table, df, clustered), "DYNAMIC")

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_values: Collection[Any],
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows."""
        df = materialize(df)
        incoming_partitions = self.partitions_of(table, df)
        if unexpected_partitions := incoming_partitions.difference(partition_values):
            raise LoadError(
                f"rows for {table} fall outside the named partitions: {unexpected_partitions}"
            )
        self.overwrite_partitions(table, df, clustered)
        self._empty_partitions(
            table, _partition_names(set(partition_values) - incoming_partitions)
        )

    def insert_missing(
        self, table: str, df: DataFrame, key_columns: Sequence[str], partition_by: str
    ) -> None:
        """Insert rows whose key is not in the table. A key must always map to one partition."""
        if table in self:
            df = materialize(df)
            df = join_null_safe(
                df,
                self.matching(table, df, key_columns).select(*key_columns),
                key_columns,
                "anti",
            )
        self.append(table, df, [partition_by])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_by: str,
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `delete`, then upsert `df` by key.

        Only affected partitions are rewritten, so a key must always map to the same partition and
        `delete` must include the partition column.
        """
        if table not in self:
            self.append(table, df, [partition_by])
            return
        self.create_table(table, df.schema, [partition_by])
        changes_df = df.withColumn("_keep", F.lit(True))
        if delete is not None:
            changes_df = union_all(
                [
                    changes_df,
                    delete.select(*dict.fromkeys([*key_columns, partition_by])),
                ]
            )
        changes_df = materialize(changes_df)
        affected_partitions = self.partitions_of(table, changes_df)
        if not affected_partitions:
            return

        existing_df = self._read_partitions(table, affected_partitions)
        unchanged_df = join_null_safe(
            existing_df, changes_df.select(*key_columns), key_columns, "anti"
        )
        merged_df = unchanged_df.unionByName(changes_df.where("_keep").drop("_keep"))
        self.rewrite(table, merged_df, () if delete is None else affected_partitions)

    def rewrite(
        self, table: str, df: DataFrame, affected_partitions: Collection[Any] = ()
    ) -> None:
        """Overwrite a table, or the partitions present in `df`, with data derived from that table.

        The data is staged before the table is modified, since it holds the only copy of the
        retained rows. Any `affected_partitions` that receive no rows are truncated.
        """
        staging_dir = self._storage.new_folder(f"{self.location}/_staging", table)
        self._arranged(table, df).write.parquet(staging_dir, compression=COMPRESSION)
        staged_df = self._staged(table, staging_dir)
        to_truncate = (
            set(affected_partitions) - self.partitions_of(table, staged_df)
            if affected_partitions
            else ()
        )
        manifest = {"folder": staging_dir, "emptied": _partition_names(to_truncate)}
        self._storage.write_json(f"{self.location}/_pending/{table}", manifest)
        self._apply_staged(table)
        self._storage.discard(staging_dir)

    def matching(
        self, table: str, keys_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows matching the keys in `keys_df`, scanning only their partitions.

        A range filter on the first key column is also pushed down for integers and dates.
        `keys_df` has one row per key and is read twice, so it should be materialized.
        """
        leading_key = F.col(key_columns[0])
        partition = F.struct(self._partition_column(table))
        bounds_df = keys_df.agg(
            F.collect_set(partition), F.min(leading_key), F.max(leading_key)
        )
        partitions, min_key, max_key = bounds_df.first()
        existing_df = self._read_partitions(table, [value for (value,) in partitions])
        if isinstance(min_key, (int, date)) and not isinstance(min_key, datetime):
            existing_df = existing_df.where(
                leading_key.between(min_key, max_key) | leading_key.isNull()
            )
        return join_null_safe(
            existing_df, keys_df.select(*key_columns), key_columns, "semi"
        )

    def partitions_of(self, table: str, df: DataFrame) -> set[Any]:
        """Return the distinct partition values in `df`, collecting only one row per partition."""
        partitions_df = df.select(self._partition_column(table)).distinct()
        return {value for (value,) in partitions_df.collect()}

    def states(self) -> dict[str, Any]:
        names = self._storage.list_names(f"{self.location}/_state")
        return {name: self.read_state(name) for name in names}

    def read_state(self, name: str) -> Any:
        """Return a stored bookmark, or None if it does not exist."""
        return self._storage.read_json(f"{self.location}/_state/{name}")

    def write_state(self, name: str, state: Any) -> None:
        """Write a small JSON bookmark atomically."""
        self._storage.write_json(f"{self.location}/_state/{name}", state)

    def _register_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} "
            f"LOCATION {string_literal(self.location)}"
        )
        metadata = dict(
            self.spark.sql(f"DESCRIBE DATABASE {identifier(self.name)}").collect()
        )
        if self._storage.resolve(unquote(metadata["Location"])) != self.location:
            raise LocationError(
                f"database {self.name} already lives at {metadata['Location']}"
            )

    def _define(self, table: str, definition: dict) -> None:
        if self._definitions.get(table) == definition:
            return
        if table not in self and self._storage.exists(f"{self.location}/{table}"):
            raise LocationError(
                f"{self.location}/{table} exists and is not a warehouse table"
            )
        self._storage.write_json(
            f"{self.location}/{DEFINITIONS_DIR}/{table}", definition
        )
        self._definitions[table] = definition
        self._register_table(table)

    def _register_table(self, table: str) -> None:
        column_types = self._definitions[table]["columns"]
        columns_ddl = ", ".join(
            f"{identifier(name)} {data_type}"
            for name, data_type in column_types.items()
        )
        partition_ddl = ", ".join(map(identifier, self.partition_columns(table)))
        self._storage.make_folder(f"{self.location}/{table}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns_ddl}) USING parquet "
            + (f"PARTITIONED BY ({partition_ddl}) " if partition_ddl else "")
            + f"LOCATION {string_literal(f'{self.location}/{table}')}"
        )

    def _partition_column(self, table: str) -> str:
        columns = self.partition_columns(table)
        if len(columns) != 1:
            raise SchemaError(f"{table} must be partitioned by exactly one column")
        return columns[0]

    def _read_partitions(
        self, table: str, partition_values: Collection[Any]
    ) -> DataFrame:
        return self[table].where(
            isin_null_safe(self._partition_column(table), partition_values)
        )

    def _schema(self, table: str) -> StructType:
        return self.spark.table(self.qualified(table)).schema

    def _arranged(
        self, table: str, df: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Select columns in table order and rebalance by partition to produce well-sized files.

        Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        """
        aligned_df = df.select(*map(identifier, self._schema(table).names))
        partition_by = self.partition_columns(table)
        return (
            aligned_df.hint("rebalance", *partition_by)
            if partition_by and not clustered
            else aligned_df
        )

    def _insert_overwrite(self, table: str, df: DataFrame, mode: str) -> None:
        self._insert("OVERWRITE", table, df, f"'partitionOverwriteMode' = '{mode}'")

    def _insert(
        self, insert_mode: str, table: str, df: DataFrame, options: str
    ) -> None:
        options += f", 'compression' = '{COMPRESSION}'"
        statement = f"INSERT {insert_mode} {self.qualified(table)} WITH ({options}) SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df)

    def _empty_partitions(self, table: str, partition_names: Collection[str]) -> None:
        for name in partition_names:
            column = self._partition_column(table)
            partition_spec = f"{identifier(column)} = {string_literal(name)}"
            target = f"{self.qualified(table)} PARTITION ({partition_spec})"
            if name == NULL_PARTITION:
                # Spark can only address the null partition of a numeric column by its directory.
                partition_dir = f"{self.location}/{table}/{column}={NULL_PARTITION}"
                target = f"DIRECTORY {string_literal(partition_dir)} USING parquet"
            empty_df = empty_dataframe(self.spark, self._schema(table)).drop(column)
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=empty_df
            )

    def _staged(self, table: str, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(staging_dir)

    def _apply_staged(self, table: str) -> None:
        manifest = self._storage.read_json(f"{self.location}/_pending/{table}")
        if manifest:
            self._insert_overwrite(
                table, self._staged(table, manifest["folder"]), "DYNAMIC"
            )
            self._empty_partitions(table, manifest["emptied"])
            self._storage.write_json(f"{self.location}/_pending/{table}", None)


def _build_table_definition(schema: StructType, partition_by: Sequence[str]) -> dict:
    columns = {field.name: field.dataType.simpleString() for field in schema}
    return {"columns": columns, "partition_by": list(partition_by)}


def _partition_names(partition_values: Collection[Any]) -> list[str]:
    return [
        NULL_PARTITION if value is None else str(value) for value in partition_values
    ]

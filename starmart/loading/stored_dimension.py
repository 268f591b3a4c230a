"""Incremental updates to a stored dimension, preserving the surrogate keys that facts reference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.loading.layout import KEY_BLOCK, with_key_block
from starmart.operators.dimensions import (
    assign_surrogate_keys,
    next_surrogate_key,
    to_dimension,
)
from starmart.operators.history import ChangeLog
from starmart.scratch import materialize
from starmart.sources.warehouse import Warehouse

VERSION_TYPE = "struct<time: timestamp_ntz, sequence: bigint>"


@dataclass(frozen=True)
class StoredDimension:
    """A dimension whose attributes are overwritten in place (SCD Type 1).

    Each member stores the version of the change that set its attributes and of its latest change,
    so an out-of-order change cannot overwrite a newer one from an earlier batch. `arrived_late`
    flags members first referenced by a fact; `is_placeholder` is set until their attributes arrive.
    """

    warehouse: Warehouse
    table: str
    natural_key: str
    key: str
    attributes: Sequence[str]

    def read(self) -> DataFrame:
        return self.warehouse[self.table]

    def initialize(self, members_df: DataFrame) -> None:
        """Write the initial members and the Unknown member, unless the dimension already exists."""
        members_df = members_df.select(self.natural_key, *self.attributes)
        self.warehouse.fill_once(
            self.table,
            lambda: self._unversioned(
                to_dimension(members_df, [self.natural_key], self.key)
            ),
            [KEY_BLOCK],
        )

    def merge(self, log: ChangeLog) -> None:
        """Apply a batch of changes idempotently. New members get the next surrogate keys."""
        version = F.struct(log.time, log.sequence).cast(VERSION_TYPE).alias("version")
        batch_df = log.rows.groupBy(F.col(log.member).alias(self.natural_key)).agg(
            F.max(F.when(~log.is_delete, F.struct(version, *self.attributes))).alias(
                "_values"
            ),
            F.max(F.struct(version, log.is_delete.alias("is_deleted"))).alias("_last"),
        )
        batch_df = materialize(with_key_block(batch_df, self.natural_key))
        existing_df = self.warehouse.matching(
            self.table, batch_df, [self.natural_key]
        ).drop(KEY_BLOCK)
        existing_values = F.struct(
            F.col("values_version").alias("version"), *self.attributes
        )
        existing_change = F.struct(F.col("last_version").alias("version"), "is_deleted")
        latest_values = F.greatest("_values", existing_values)
        latest_change = F.greatest("_last", existing_change)
        merged_df = materialize(
            batch_df.join(existing_df, self.natural_key, "left").select(
                self.key,
                self.natural_key,
                *(latest_values[name].alias(name) for name in self.attributes),
                latest_change["is_deleted"].alias("is_deleted"),
                F.expr("arrived_late <=> true AS arrived_late"),
                F.expr("is_placeholder <=> true AND _values IS NULL AS is_placeholder"),
                latest_values["version"].alias("values_version"),
                latest_change["version"].alias("last_version"),
            )
        )
        has_key = F.col(self.key).isNotNull()
        new_members_df = self._with_next_keys(merged_df.where(~has_key).drop(self.key))
        self._store(
            with_key_block(
                merged_df.where(has_key).unionByName(new_members_df), self.natural_key
            )
        )

    def add_placeholders(self, fact_df: DataFrame) -> None:
        """Insert placeholders for late-arriving members so the facts referencing them can load."""
        fact_keys_df = fact_df.select(self.natural_key).dropna().distinct()
        existing_df = self.read()
        missing_df = fact_keys_df.join(
            existing_df, self.natural_key, "left_anti"
        ).withColumns(
            {
                name: F.lit(None).cast(existing_df.schema[name].dataType)
                for name in self.attributes
            }
        )
        placeholders_df = self._unversioned(
            self._with_next_keys(missing_df), late=True, waiting=True
        )
        self.warehouse.append(self.table, placeholders_df, [KEY_BLOCK])

    def fill_placeholders(self, members_df: DataFrame) -> None:
        """Backfill placeholder attributes from `members_df`, preserving surrogate keys."""
        placeholders_df = (
            self.read().where("is_placeholder").select(self.key, self.natural_key)
        )
        attributes_df = members_df.select(self.natural_key, *self.attributes)
        self._store(
            self._unversioned(
                placeholders_df.join(attributes_df, self.natural_key), late=True
            )
        )

    def _with_next_keys(self, members_df: DataFrame) -> DataFrame:
        return assign_surrogate_keys(
            members_df,
            [self.natural_key],
            self.key,
            next_surrogate_key(self.read(), self.key),
        )

    def _unversioned(
        self, members_df: DataFrame, *, late: bool = False, waiting: bool = False
    ) -> DataFrame:
        null_version = F.lit(None).cast(VERSION_TYPE)
        return with_key_block(members_df, self.natural_key).withColumns(
            {
                "is_deleted": F.lit(False),
                "arrived_late": F.lit(late),
                "is_placeholder": F.lit(waiting),
                "values_version": null_version,
                "last_version": null_version,
            }
        )

    def _store(self, members_df: DataFrame) -> None:
        self.warehouse.upsert(self.table, members_df, [self.natural_key], KEY_BLOCK)

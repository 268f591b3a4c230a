"""Merge-on-read tables for frequent small upserts, each of which writes only the changed rows."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import keep_last
from starmart.operators.frames import join_null_safe, isin_null_safe, union_all
from starmart.scratch import materialize
from starmart.sources.warehouse import Warehouse

VERSION, IS_LIVE = "row_version", "is_live"


@dataclass(frozen=True)
class VersionedTable:
    """A table that appends changes as new rows. The latest `row_version` of each key is current.

    A key must always map to the same partition. After `compact_after` appends, a partition is
    compacted to remove obsolete rows and limit its file count.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    partition_by: str
    compact_after: int = 64

    def exists(self) -> bool:
        return self.name in self.warehouse

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.warehouse[self.name])

    def matching(
        self, keys_df: DataFrame, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Return current rows matching a materialized `keys_df` on the full or a partial `key`."""
        return self._current(
            self.warehouse.matching(self.name, keys_df, key or self.key)
        )

    def upsert(self, df: DataFrame, delete: DataFrame | None = None) -> None:
        """Delete the keys in `delete`, then upsert `df`. Unchanged rows are not rewritten."""
        incoming_df = df.withColumn(IS_LIVE, F.lit(True))
        if not self.exists():
            self._append(incoming_df, partitions=())
            return
        if delete is not None:
            tombstones_df = delete.select(*self._identity).withColumn(
                IS_LIVE, F.lit(False)
            )
            incoming_df = keep_last(
                union_all([incoming_df, tombstones_df]), self._identity, [IS_LIVE]
            )
        staged_df = materialize(incoming_df)
        new_values = F.when(F.col(IS_LIVE), F.struct(*df.columns))
        existing_df = self.matching(staged_df).select(
            *self.key, F.struct(*df.columns).alias("_held")
        )
        joined_df = join_null_safe(staged_df, existing_df, self.key, "left")
        changes_df = materialize(
            joined_df.where(~new_values.eqNullSafe(F.col("_held"))).drop("_held")
        )
        if partitions := self.warehouse.partitions_of(self.name, changes_df):
            self._append(changes_df, partitions)

    @property
    def _identity(self) -> list[str]:
        return [*self.key, self.partition_by]

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return keep_last(versions_df, self._identity, [VERSION]).where(IS_LIVE)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return self._latest(versions_df).drop(VERSION, IS_LIVE)

    def _append(self, changes_df: DataFrame, partitions: Collection[Any]) -> None:
        """Append changes, reserving the version first so a write after a crash gets a later one."""
        state = self.warehouse.read_state(f"{self.name}.versions") or {
            "last": 0,
            "appends": {},
        }
        version = state["last"] + 1
        append_counts = Counter(state["appends"])
        append_counts.update(map(str, partitions))
        partitions_to_compact = [
            value
            for value in partitions
            if append_counts[str(value)] >= self.compact_after
        ]
        remaining_counts = {
            name: count
            for name, count in append_counts.items()
            if count < self.compact_after
        }
        self.warehouse.write_state(
            f"{self.name}.versions", {"last": version, "appends": remaining_counts}
        )
        versioned_df = changes_df.withColumn(VERSION, F.lit(version).cast("bigint"))
        self.warehouse.append(self.name, versioned_df, [self.partition_by])
        if partitions_to_compact:
            existing_df = self.warehouse[self.name].where(
                isin_null_safe(self.partition_by, partitions_to_compact)
            )
            self.warehouse.rewrite(
                self.name, self._latest(existing_df), partitions_to_compact
            )

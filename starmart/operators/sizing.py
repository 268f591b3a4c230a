"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. A narrow fact table uses a few bytes per row on disk but a
hundred or more in a sort or hash table, so a default-sized task can need gigabytes of memory.
"""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.quoting import identifier
from starmart.session import get_rows_per_task

# Tables that fit in this many tasks are not worth repartitioning.
SMALL_TABLE_MAX_TASKS = 4
# Above this many partitions, a shuffle buffers rows in memory instead of writing them directly.
SHUFFLE_BYPASS_THRESHOLD = 200
SAMPLES_PER_TASK = 500


class TableSize:
    """Lazily computed statistics on a table's size, key skew and cardinality.

    Used only to choose between equivalent query plans. `rows` should be cheap to scan.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._task_rows = get_rows_per_task(rows.sparkSession)
        self._partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._even: dict[str, bool] = {}
        self._many: dict[str, bool] = {}

    @property
    def tasks(self) -> int:
        """Number of tasks needed, capped at the greater of 200 and the shuffle partition count."""
        return min(self._loads, max(self._partitions, SHUFFLE_BYPASS_THRESHOLD))

    @property
    def is_large(self) -> bool:
        return not self._rows.isStreaming and self.tasks > SMALL_TABLE_MAX_TASKS

    def splits_by(self, column: str) -> bool:
        """Return whether the table is large and a sample shows no hot key exceeding one task."""
        if self.is_large and column not in self._even:
            rate = min(1.0, SAMPLES_PER_TASK / self._task_rows)
            sample = self._rows.select(F.col(identifier(column)).alias("key")).sample(
                rate, seed=0
            )
            hot_keys = (
                sample.groupBy("key")
                .count()
                .where(F.col("count") > rate * self._task_rows)
            )
            self._even[column] = hot_keys.isEmpty()
        return self._even.get(column, False)

    def has_many(self, column: str) -> bool:
        """Return whether the table is large and `column` has high cardinality.

        Cardinality is high when the approximate distinct count exceeds the rows per task.
        """
        if self.is_large and column not in self._many:
            (cardinality,) = self._rows.agg(
                F.approx_count_distinct(identifier(column))
            ).first()
            self._many[column] = cardinality > self._task_rows
        return self._many.get(column, False)

    def as_lookup(self, rows: DataFrame) -> DataFrame:
        """Hint this table's `rows` as the build side of a shuffle hash join, if its size allows.

        Without a broadcast, Spark sorts both sides however large the probe side is, so the hint is
        applied once the table exceeds one task. A hash table cannot spill, so a table too large
        for the shuffle partitions still uses a sort-merge join.
        """
        use_hash = (
            not self._rows.isStreaming
            and 1 < self._loads <= SMALL_TABLE_MAX_TASKS * self._partitions
        )
        return rows.hint("shuffle_hash") if use_hash else rows

    @cached_property
    def _loads(self) -> int:
        return ceil(self._rows.count() / self._task_rows)

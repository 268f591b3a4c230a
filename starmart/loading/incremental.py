"""Incremental loading of source rows recorded since the last run."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.key_filter import KeyBloomFilter
from starmart.operators.sizing import TableSize
from starmart.sources.warehouse import Warehouse

LOAD_NO = "load_no"


@dataclass(frozen=True)
class Watermark:
    """Load progress: the latest recording timestamp seen and the run that first saw it."""

    runs: int = 0
    recorded_at: str | None = None
    reached_in: int = 0


@dataclass(frozen=True)
class IncrementalFact:
    """A line-level fact loaded incrementally by header, in the order the source recorded them.

    The watermark tracks recording time rather than business date, so late-arriving headers are
    still picked up. Each run writes only its own `load_no` partitions and advances the watermark
    last, so retrying an interrupted run overwrites its rows instead of duplicating them.
    """

    warehouse: Warehouse
    table: str
    key: str
    recorded_at: str
    partition_by: Sequence[str] = ()

    def load(self, headers: DataFrame, lines: DataFrame) -> int:
        """Append the lines of all headers not yet loaded and return the run number."""
        watermark = Watermark(**self.warehouse.read_state(self._state) or {})
        run_number = watermark.runs + 1
        recorded_at_col = F.col(self.recorded_at)
        key_col = F.col(self.key)
        lines = lines.withColumn(LOAD_NO, F.lit(run_number))
        partition_cols = [*self.partition_by, LOAD_NO]
        self.warehouse.create_table(
            self.table, lines.join(headers, self.key).schema, partition_cols
        )

        new_headers = self._not_loaded(headers, watermark)
        bounds_df = new_headers.agg(
            F.max(recorded_at_col).cast("string"), F.min(key_col), F.max(key_col)
        )
        max_recorded_at, min_key, max_key = bounds_df.first()
        if max_recorded_at is not None:
            # Lines have no recording timestamp, but a key range filter lets the scan skip most.
            candidate_lines = lines.where(key_col.between(min_key, max_key))
            if watermark.recorded_at is not None and TableSize(lines).is_large:
                # A single late-arriving header can widen the range to cover lines already loaded.
                candidate_lines = KeyBloomFilter(new_headers.select(key_col)).passed(
                    candidate_lines, self.key
                )
            batch_df = candidate_lines.join(
                new_headers.where(recorded_at_col <= max_recorded_at), self.key
            )
            self.warehouse.overwrite_partitions(self.table, batch_df)
        if max_recorded_at not in (None, watermark.recorded_at):
            watermark = Watermark(recorded_at=max_recorded_at, reached_in=run_number)
        self.warehouse.write_state(
            self._state, asdict(replace(watermark, runs=run_number))
        )
        return run_number

    @property
    def _state(self) -> str:
        return f"{self.table}.bookmark"

    def _not_loaded(self, headers: DataFrame, watermark: Watermark) -> DataFrame:
        """Return headers recorded after the watermark, plus any unloaded ones exactly at it."""
        if watermark.recorded_at is None:
            return headers
        recorded_at_col = F.col(self.recorded_at)
        loaded_at_watermark = self.warehouse[self.table].where(
            F.col(LOAD_NO).between(watermark.reached_in, watermark.runs)
            & (recorded_at_col == watermark.recorded_at)
        )
        return headers.where(recorded_at_col >= watermark.recorded_at).join(
            loaded_at_watermark.select(self.key).distinct(), self.key, "left_anti"
        )

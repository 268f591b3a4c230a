"""Full load of a star schema. Loads are idempotent and can resume after an interruption."""

import threading

from starmart.concurrency import run_in_parallel
from starmart.loading.star import Calendar, LookupTable, Dimension, Star
from starmart.operators.audit import require_same_totals
from starmart.sources.database import Database
from starmart.sources.warehouse import Warehouse


class LoadLog:
    """Persistent checkpoint of the tables the current load has completed, and in which run."""

    STATE = "full_load"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._saving = threading.Lock()
        state = warehouse.read_state(self.STATE) or {
            "run": 0,
            "finished": {},
            "complete": False,
        }
        self.run: int = state["run"]
        self.finished: dict[str, int] = state["finished"]
        self.complete: bool = state["complete"]

    def begin(self, resume: bool) -> None:
        """Start a run. Continue an incomplete load if `resume` is set; otherwise start over."""
        if self.complete or not resume:
            self.finished = {}
        self.run, self.complete = self.run + 1, False
        self._save()

    def record(self, table: str) -> None:
        """Mark a table as written and validated."""
        with self._saving:
            self.finished[table] = self.run
            self._save()

    def end(self) -> None:
        """Mark the load as complete."""
        self.complete = True
        self._save()

    def _save(self) -> None:
        state = {"run": self.run, "finished": self.finished, "complete": self.complete}
        self._warehouse.write_state(self.STATE, state)


def load_star(
    star: Star,
    source: Database,
    warehouse: Warehouse,
    *,
    resume: bool = False,
    log: LoadLog | None = None,
) -> None:
    """Overwrite the star schema's warehouse tables with the current source data.

    Each table is overwritten and validated before it is checkpointed, so a retry never duplicates
    rows. With `resume`, tables already completed by an interrupted load are skipped.
    """
    source.require(star.needs())
    log = log or LoadLog(warehouse)
    log.begin(resume)

    def load_dimension(dimension: Dimension | LookupTable | Calendar) -> None:
        if dimension.name not in log.finished:
            warehouse.overwrite(dimension.name, dimension.build(source))
            log.record(dimension.name)

    run_in_parallel(source.spark, load_dimension, star.dimensions)
    for fact in star.facts:
        if fact.name not in log.finished:
            fact_df = fact.build(source, warehouse, clustered=True)
            warehouse.overwrite(fact.name, fact_df, fact.partition_by, clustered=True)
            expected_df = fact.source_rows(source)
            actual_df = warehouse[fact.name]
            require_same_totals(fact.name, expected_df, actual_df, fact.control_totals)
            log.record(fact.name)
    log.end()

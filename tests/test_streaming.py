"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.errors import LoadError
from starmart.loading.layout import KEY_BLOCK
from starmart.plans.catalog import get_reference_sql
from starmart.plans.streams import catch_up
from starmart.retail.source import STREAMED_TABLES
from starmart.sources.files import FileSource
from starmart.sources.warehouse import Warehouse
from starmart.streaming.order_tracking import OrderMilestones, OverdueOrders
from starmart.streaming.sales_fact import LiveSalesFact
from starmart.streaming.store_sales import StoreSales
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    explain_plan,
    fail_on_nth_call,
    table,
)


class IncrementalFileSource:
    """Test source that delivers one table incrementally, with a third of its rows per file."""

    def __init__(self, whole: str, folder: Path, name: str, order=None):
        self.location = str(folder)
        self._table = folder / f"{name}.parquet"
        self._table.mkdir(parents=True)
        for path in Path(whole).glob("*.parquet"):
            if path.stem != name:
                (folder / path.name).symlink_to(path)
        arrow_table = pq.read_table(f"{whole}/{name}.parquet")
        self._rows = arrow_table.sort_by(order) if order else arrow_table

    def deliver(self, part: int) -> None:
        chunk_size = len(self._rows) // 3 + 1
        pq.write_table(
            self._rows.slice(part * chunk_size, chunk_size), self._table / ".arriving"
        )
        (self._table / ".arriving").rename(self._table / f"{part}.parquet")


LATEST_FIRST = [("event_at", "descending")]
EARLIEST_FIRST = [("event_at", "ascending")]
# Each case is (job, arrival order, Warehouse method to fail, call number to fail on).
FAILURE_POINTS = {
    "ingest between its tables": (
        catch_up.stream_ingest_feed,
        None,
        "insert_missing",
        2,
    ),
    "milestones after the journal": (
        catch_up.stream_order_milestones,
        None,
        "append",
        2,
    ),
    "sales before the report": (catch_up.stream_store_sales, LATEST_FIRST, "append", 2),
    "sales after the report": (catch_up.stream_store_sales, None, "append", 3),
    "alerts after the deadlines": (catch_up.stream_overdue_orders, None, "append", 2),
    "alerts after the schedule": (
        catch_up.stream_overdue_orders,
        EARLIEST_FIRST,
        "append",
        3,
    ),
}
REPLAY_TABLE_BY_JOB = {
    "stream_sales_fact": "order_items",
    "stream_ingest_feed": "order_feed",
    "stream_order_milestones": "order_feed",
    "stream_store_sales": "order_feed",
    "stream_overdue_orders": "order_feed",
}


def stop_within_a_batch(spark, whole, folder, arm, job, order, method, call_no):
    incremental_source = IncrementalFileSource(
        whole, folder / "source", "order_feed", order
    )
    warehouse_dir = folder / "stored"
    run_job = partial(job, spark, incremental_source.location, str(warehouse_dir))
    incremental_source.deliver(0)
    assert_matches_sql(run_job(), get_reference_sql(job), incremental_source.location)
    incremental_source.deliver(1)
    arm(
        method,
        call_no,
        lambda warehouse: warehouse.location.endswith(str(warehouse_dir)),
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_job()
    incremental_source.deliver(2)
    assert_matches_sql(run_job(), get_reference_sql(job), whole)


def deliver_a_batch_again(spark, whole, folder, job, name):
    incremental_source = IncrementalFileSource(whole, folder / "source", name)
    warehouse_dir = folder / "stored"
    run_job = partial(job, spark, incremental_source.location, str(warehouse_dir))
    assert run_job().isEmpty()
    incremental_source.deliver(0)
    run_job()
    # Simulate a crash after a batch is written but before it is committed to the checkpoint.
    for commit_file in warehouse_dir.glob("_streams/*/commits/*"):
        commit_file.unlink()
    incremental_source.deliver(1)
    incremental_source.deliver(2)
    assert_matches_sql(run_job(), get_reference_sql(job), whole)


@pytest.fixture(scope="module")
def outcomes(spark, awkward, tmp_path_factory):
    """Return a future per case. Cases run concurrently because each spends most of its time waiting."""
    futures, patch_lock = {}, threading.Lock()
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:

        def inject_failure(*args):
            with patch_lock:
                fail_on_nth_call(monkeypatch, Warehouse, *args)

        for case, case_args in FAILURE_POINTS.items():
            base_args = spark, awkward, tmp_path_factory.mktemp("stop")
            futures[case] = pool.submit(
                stop_within_a_batch, *base_args, inject_failure, *case_args
            )
        for case, table_name in REPLAY_TABLE_BY_JOB.items():
            base_args = (
                spark,
                awkward,
                tmp_path_factory.mktemp("replay"),
                getattr(catch_up, case),
            )
            futures[case] = pool.submit(deliver_a_batch_again, *base_args, table_name)
    return futures


@pytest.mark.parametrize("case", FAILURE_POINTS)
def test_feed_consumer_recovers_from_mid_batch_failure(outcomes, case):
    outcomes[case].result()


@pytest.mark.parametrize("case", REPLAY_TABLE_BY_JOB)
def test_batch_replay_is_idempotent(outcomes, case):
    outcomes[case].result()


def test_sales_stream_fails_after_checkpoint_loss(spark, awkward, tmp_path):
    source = FileSource(spark, awkward)
    fact = LiveSalesFact(Warehouse.create(source, str(tmp_path)), source)
    fact.absorb(source["order_items"], batch_no=5)
    with pytest.raises(LoadError):
        fact.absorb(source["order_items"], batch_no=0)


def test_running_consumer_processes_new_files(spark, awkward, tmp_path):
    incremental_source = IncrementalFileSource(
        awkward, tmp_path / "source", "order_feed"
    )
    incremental_source.deliver(0)
    source = FileSource(spark, incremental_source.location)
    consumer = OrderMilestones(Warehouse.create(source, str(tmp_path / "warehouse")))
    query = consumer.start(
        source.stream("order_feed", files_per_batch=1), every="1 second"
    )
    try:
        for part in (1, 2):
            incremental_source.deliver(part)
            query.processAllAvailable()
    finally:
        query.stop()
    actual_df = consumer.read().drop(KEY_BLOCK)
    assert_matches_sql(
        actual_df, get_reference_sql(catch_up.stream_order_milestones), awkward
    )


def test_single_event_writes_few_rows_and_date_lookups_prune_partitions(
    spark, awkward, tmp_path
):
    source = FileSource(spark, awkward)
    warehouse = Warehouse.create(source, str(tmp_path))
    sales = StoreSales(warehouse, source["stores"])
    alerts = OverdueOrders(warehouse)

    def ingest_events(event_ids):
        event_times = (
            (event_id, datetime(2024, 1, 1) + timedelta(hours=8 * event_id))
            for event_id in event_ids
        )
        placed_events = [
            (event_id, event_id << 14, 1, 1, None, ts, ts, None)
            for event_id, ts in event_times
        ]
        for consumer in (sales, alerts, OrderMilestones(warehouse)):
            consumer.absorb(
                table(spark, STREAMED_TABLES["order_feed"], placed_events), 0
            )
        return {path for path in get_file_mtimes(tmp_path) if path.endswith(".parquet")}

    files_before = ingest_events(range(300))
    files_after = ingest_events([300])
    assert len(list(tmp_path.glob("order_placements/key_block=*"))) == 5
    assert files_before < files_after
    # Expect one row per table: seven for the new order, plus an alert for the newly overdue order.
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before) == 8
    )

    lookup_row = date(2024, 2, 1), datetime(2024, 2, 1), 1, date(2024, 2, 1)
    schema = (
        "event_date date, hour_start timestamp_ntz, store_id bigint, event_month date"
    )
    lookups = {
        "event_month": sales.placed_in(table(spark, schema, [lookup_row])),
        "due_month": alerts.due_between("2024-04-10", "2024-04-11"),
    }
    for partition_col, df in lookups.items():
        assert (
            re.search(rf"PartitionFilters: \[.*{partition_col}", explain_plan(df))
            and not df.isEmpty()
        )

"""Helpers for building small tables and for comparing results."""

import itertools
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.plans.catalog import Job, get_reference_sql
from starmart.session import HOT_GROUP_ROWS, configure, create_session

# Makes small tables take the paths of large ones: shuffled joins, many slices and hot groups.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_GROUP_ROWS: "3",
}
# Most tests run tiny jobs, for which generating and optimizing code costs more than it saves.
NO_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def local_session() -> SparkSession:
    """A session for tests, in a time zone with daylight saving so that zone slips would show."""
    spark = create_session(
        "starmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_folder(scale: str) -> str:
    """The folder of the sample tables at a scale such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """A sibling session with other settings."""
    sibling = spark.newSession()
    for key, value in settings.items():
        sibling.conf.set(key, value)
    return configure(sibling)


def table(spark: SparkSession, columns: str, rows) -> DataFrame:
    """A DataFrame of some tuples."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_multiset(rows) -> Counter:
    """A DataFrame's or a list's rows, ignoring their order but not their repeats."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Require the same column names, types and rows; floats may differ in their last digits."""
    found = result.toArrow()
    expected = run_sql(sql, folder)
    assert [(it.name, it.type) for it in found.schema] == [
        (it.name, it.type) for it in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    for ours, theirs in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert ours == theirs or all(
            map(_same, ours, theirs)
        ), f"{ours} is not {theirs}"


def explain_plan(rows: DataFrame) -> str:
    """The text that `explain("formatted")` prints."""
    utilities = rows.sparkSession._jvm.PythonSQLUtils
    return utilities.explainString(rows._jdf.queryExecution(), "formatted")


def check_jobs_concurrently(
    spark: SparkSession, jobs: Iterable[Job], folder: str
) -> dict[str, Future]:
    """Run jobs concurrently, which is much quicker, and hold each against its SQL if it has any."""

    def check(job: Job) -> None:
        result = job(spark, folder)
        sql = get_reference_sql(job)
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(result)
        )
        if sql is None:
            result.collect()
        else:
            assert_matches_sql(result, sql, folder)

    with ThreadPoolExecutor(5) as pool:
        return {job.__name__: pool.submit(check, job) for job in jobs}


def get_file_mtimes(folder) -> dict[str, int]:
    """Every file under a folder with its time of change, to see whether anything was rewritten."""
    files = Path(str(folder).removeprefix("file:")).rglob("*")
    return {str(path): path.stat().st_mtime_ns for path in files if path.is_file()}


class Stop(Exception):
    """Stands in for a crash."""


def fail_on_nth_call(
    monkeypatch, owner, method: str, call_no: int = 1, only=lambda _: True
) -> None:
    """Make one call of a method raise `Stop`, counting from 1 on the objects `only` picks."""
    original = getattr(owner, method)
    calls = itertools.count(1)

    def stopping(called, *args, **kwargs):
        if only(called) and next(calls) == call_no:
            raise Stop
        return original(called, *args, **kwargs)

    monkeypatch.setattr(owner, method, stopping)


def _sorted_rows(rows: pa.Table) -> Iterator[tuple]:
    exact_first = sorted(
        rows.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = rows.sort_by([(field.name, "ascending") for field in exact_first])
    return zip(*(column.to_pylist() for column in ordered.columns))


def _same(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs

"""Tests for reading file and database sources. All edge-case and malformed values are synthetic."""

import random
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.errors import LocationError, SchemaError
from starmart.sources.files import FileSource, export_table
from starmart.sources.storage import Storage
from tests.support import row_multiset, table

SPECIAL_STRING_FRAGMENTS = [*' ,"\\\n\r\t\0#é🚲', "", '""', "\r\n", "null", "\\N"]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    rng = random.Random(1)
    texts = [
        None,
        *SPECIAL_STRING_FRAGMENTS,
        "x" * 50_000,
        *("".join(rng.choices(SPECIAL_STRING_FRAGMENTS, k=3)) for _ in range(900)),
    ]
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 123456)
    rows = [
        (text, Decimal("-0.10"), date(1582, 10, 3), timestamp, rng.choice(texts))
        for text in texts
    ]
    rows.append((None,) * 5)
    df = table(
        spark, "a string, b decimal(10,2), c date, d timestamp_ntz, e string", rows
    )
    export_table(df, str(tmp_path), "things", file_format)
    source = FileSource(spark, str(tmp_path), file_format, {"things": df.schema})
    assert list(source) == ["things"]
    assert row_multiset(source["things"]) == row_multiset(rows)


@pytest.mark.parametrize(
    "file_format, content, error",
    [
        ("csv", "id,name\nseven,x\n", "FAILED_READ_FILE"),
        ("csv", "id,name\n1,x,surplus\n", "FAILED_READ_FILE"),
        ("csv", "name,id\n1,2\n", "FAILED_READ_FILE"),
        ("json", '{"id": "seven"}\n', "MALFORMED_RECORD"),
        ("json", '{"id": 1, "na\n', "MALFORMED_RECORD"),
        (
            "json",
            '{"id": 1}\n{"ident": 2, "label": "b"}\n',
            "undeclared fields: ident, label",
        ),
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, file_format, content, error):
    (tmp_path / f"things.{file_format}").write_text(content)
    schemas = {"things": StructType.fromDDL("id int, name string")}
    with pytest.raises(Exception, match=error):
        FileSource(spark, str(tmp_path), file_format, schemas)["things"].collect()


def test_rejects_missing_or_mismatched_schema(spark, awkward, tmp_path):
    with pytest.raises(SchemaError, match="declared schema"):
        FileSource(spark, str(tmp_path), "csv")["things"]
    with pytest.raises(SchemaError, match="founded"):
        FileSource(
            spark, awkward, schemas={"brands": StructType.fromDDL("founded int")}
        )["brands"]
    with pytest.raises(SchemaError, match="makers, brands.founded"):
        FileSource(spark, awkward).require(
            {"makers": [], "brands": ["brand_id", "founded"]}
        )


def test_storage_does_not_delete_unmanaged_directories(spark, tmp_path):
    with pytest.raises(LocationError):
        Storage(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def get_max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

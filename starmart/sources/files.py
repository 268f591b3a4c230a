"""A file-based source database with one `<table>.<format>` file or directory per table."""

import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.errors import SchemaError
from starmart.sources.database import Database
from starmart.sources.storage import Storage

# Spark's default timestamp formats only have millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Escape quotes by doubling them; write null as an empty field and an empty string as "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIME_FORMATS,
}

WRITE_OPTIONS = {"parquet": {}, "orc": {}, "json": _TIME_FORMATS, "csv": _CSV_DIALECT}
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", **_TIME_FORMATS},
    "csv": {
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # This defaults to the NUL character, which would then be dropped next to a quote.
        "charToEscapeQuoteEscaping": '"',
        # Empty fields are always read as null; the default value would turn "" into null too.
        "nullValue": uuid.uuid4().hex,
        **_CSV_DIALECT,
    },
}
SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class FileSource(Database):
    """Read-only access to a directory of Parquet, ORC, CSV or JSON Lines tables.

    Types are never inferred: CSV and JSON tables need an entry in `schemas`, and a record that does
    not match fails the job. `options` overrides the reader defaults, e.g. for another CSV dialect.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        schemas: Mapping[str, StructType | str] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, location)
        self._format = file_format
        self._schemas = {
            name: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for name, schema in (schemas or {}).items()
        }
        self._options = {**READ_OPTIONS[file_format], **(options or {})}
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        suffix = f".{self._format}"
        names = Storage(self.spark).list_names(self.location)
        return (name.removesuffix(suffix) for name in names if name.endswith(suffix))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly arriving files.

        A backlog is split into micro-batches, so an interruption loses at most one batch of work.
        """
        schema = self._schemas.get(name) or self[name].schema
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can match either a single file or a directory.
        return self._load(reader, f"{self.location}/{{{name}.{self._format}}}", schema)

    def _open(self, name: str) -> DataFrame:
        path = f"{self.location}/{name}.{self._format}"
        declared_schema = self._schemas.get(name)
        if self._format in SELF_DESCRIBING_FORMATS:
            df = self.spark.read.load(path, self._format, **self._options)
            if declared_schema is None:
                return df
            _validate_schema(name, df.schema, declared_schema)
        elif declared_schema is None:
            raise SchemaError(
                f"{name} is stored as {self._format} and needs a declared schema"
            )
        return self._load(self.spark.read, path, declared_schema)

    def _load(self, reader, path: str, schema: StructType) -> DataFrame:
        if self._format == "json":
            return _parse_json_strict(reader.text(path), schema, self._options)
        return reader.load(path, self._format, schema, **self._options)


def export_table(df: DataFrame, location: str, name: str, file_format: str) -> None:
    """Write a new table that `FileSource` can read back losslessly."""
    if file_format == "csv" and len(df.columns) == 1:
        raise SchemaError(
            "in a CSV file of one column, a null is a blank line and would be lost"
        )
    writer = df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    writer.save(f"{location}/{name}.{file_format}")


def _parse_json_strict(
    lines_df: DataFrame, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse JSON lines, failing on top-level fields that are not in the schema.

    Spark's JSON reader ignores undeclared fields, so a renamed column would be read as nulls.
    """
    extra_fields = F.array_except(F.json_object_keys("value"), F.lit(schema.names))
    error_message = F.concat(
        F.lit("a record has undeclared fields: "), F.array_join(extra_fields, ", ")
    )
    validated_json = F.when(
        F.array_size(extra_fields) > 0, F.raise_error(error_message)
    ).otherwise(F.col("value"))
    record = F.from_json(validated_json, schema, dict(options))
    return lines_df.where(F.col("value").rlike(r"\S")).select(F.inline(F.array(record)))


def _validate_schema(
    name: str, actual_schema: StructType, declared_schema: StructType
) -> None:
    """Raise `SchemaError` if a declared column is missing or has a different type.

    Spark would read a missing column as nulls, hiding schema drift in the source.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatched_columns = [
        field.name
        for field in declared_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatched_columns:
        raise SchemaError(
            f"{name} does not hold {', '.join(mismatched_columns)} as declared"
        )

"""Helpers for profiling columns across tables without a separate scan and shuffle per column."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from starmart.functions.quoting import identifier, string_literal
from starmart.operators.frames import literal_dataframe, union_all

Tables = Mapping[str, DataFrame]

FLOAT_TYPES = (FloatType, DoubleType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
COLUMN_KEY = ["table_name", "column_name"]


def get_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    return next(iter(tables.values())).sparkSession


@dataclass(frozen=True)
class SourceColumn:
    """A source table column. Shuffles use `number` as an ID instead of table and column names."""

    number: int
    table: str
    name: str
    position: int
    data_type: DataType

    def is_a(self, *types: type) -> bool:
        return isinstance(self.data_type, types)

    @property
    def sql(self) -> str:
        """The column's SQL expression, serializing nested types to JSON for grouping and hashing."""
        return (
            f"to_json({identifier(self.name)})"
            if self.is_a(*NESTED_TYPES)
            else identifier(self.name)
        )


ColumnMetrics = Callable[[SourceColumn], Mapping[str, str]]


@dataclass(frozen=True)
class ColumnSet:
    """A selection of columns from one or more tables."""

    tables: Tables
    columns: Sequence[SourceColumn]

    @classmethod
    def of(cls, tables: Tables) -> "ColumnSet":
        """Create a ColumnSet containing every column of the given tables."""
        column_ids = count()
        columns = [
            SourceColumn(
                next(column_ids), table_name, field.name, position, field.dataType
            )
            for table_name, df in tables.items()
            for position, field in enumerate(df.schema, start=1)
        ]
        return cls(tables, columns)

    def __iter__(self) -> Iterator[SourceColumn]:
        return iter(self.columns)

    def where(self, predicate: Callable[[SourceColumn], bool]) -> "ColumnSet":
        """Return the columns that satisfy `predicate`."""
        return ColumnSet(self.tables, [column for column in self if predicate(column)])

    def listed_in(self, columns_by_table: Mapping[str, Sequence[str]]) -> "ColumnSet":
        """Return the columns listed for their table in `columns_by_table`."""
        return self.where(
            lambda column: column.name in columns_by_table.get(column.table, ())
        )

    def by_type(self) -> dict[DataType, "ColumnSet"]:
        """Split the columns by data type, since native values group much faster than strings."""
        return self._split(lambda column: column.data_type) or {StringType(): self}

    def summarize(self, metrics: ColumnMetrics) -> DataFrame:
        """Return one row per column with the named SQL aggregates defined by `metrics`."""
        return self._aggregate(metrics)

    def summarize_parts(self, metrics: ColumnMetrics, num_buckets: int) -> DataFrame:
        """Like `summarize`, but with a row for each of up to `num_buckets` groups of partitions."""
        return self._aggregate(
            metrics, F.pmod(F.spark_partition_id(), F.lit(num_buckets))
        )

    def values(self) -> DataFrame:
        """Unpivot non-null values to (`column_no`, `value`) rows. The columns must share a type."""
        if not self.columns:
            return literal_dataframe(
                get_session(self.tables), [], column_no="int", value="string"
            )

        def unpivot(table_name: str, column_set: ColumnSet) -> DataFrame:
            stack_args = ", ".join(
                f"{column.number}, {column.sql}" for column in column_set
            )
            stack_expr = (
                f"stack({len(column_set.columns)}, {stack_args}) AS (column_no, value)"
            )
            return self.tables[table_name].selectExpr(stack_expr)

        by_table = self._split(lambda column: column.table)
        unpivoted = union_all(
            unpivot(name, column_set) for name, column_set in by_table.items()
        )
        return unpivoted.where(F.col("value").isNotNull())

    def value_counts(self, num_partitions: int | None = None) -> DataFrame:
        """Return the `row_count` per column and value, using `num_partitions` partitions if set."""
        unpivoted = (
            self.values().repartition(num_partitions, "column_no", "value")
            if num_partitions
            else self.values()
        )
        return unpivoted.groupBy("column_no", "value").agg(
            F.count("*").alias("row_count")
        )

    def names(self) -> DataFrame:
        """Return a lookup from `column_no` to `table_name` and `column_name`."""
        return literal_dataframe(
            get_session(self.tables),
            [(column.number, column.table, column.name) for column in self],
            column_no="int",
            table_name="string",
            column_name="string",
        )

    def sizes(self, *, filled_only: bool) -> DataFrame:
        """Return `names` with each column's row count as `size`, excluding nulls if `filled_only`."""
        return self.summarize(
            lambda column: {
                "column_no": str(column.number),
                "size": f"count({column.sql if filled_only else '*'})",
            }
        )

    def _aggregate(self, metrics: ColumnMetrics, *group_cols: Column) -> DataFrame:
        def build_struct_sql(column: SourceColumn) -> str:
            fields = {
                "table_name": string_literal(column.table),
                "column_name": string_literal(column.name),
                **metrics(column),
            }
            return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"

        def aggregate_table(table_name: str, column_set: ColumnSet) -> DataFrame:
            records = F.expr(
                f"array({', '.join(map(build_struct_sql, column_set))}) AS records"
            )
            return (
                self.tables[table_name]
                .groupBy(*group_cols)
                .agg(records)
                .select("records")
            )

        by_table = self._split(lambda column: column.table)
        summaries = union_all(
            aggregate_table(name, column_set) for name, column_set in by_table.items()
        )
        return summaries.select(F.inline("records"))

    def _split(self, key: Callable[[SourceColumn], Hashable]) -> dict:
        groups = defaultdict(list)
        for column in self:
            groups[key(column)].append(column)
        return {
            value: ColumnSet(self.tables, columns) for value, columns in groups.items()
        }

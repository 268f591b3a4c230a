"""Common interface for tables backed by files, a database server or a warehouse."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_in_parallel
from starmart.errors import SchemaError
from starmart.session import configure
from starmart.sources.storage import Storage


class Database(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame. `location` is its root directory, if any."""

    def __init__(self, spark: SparkSession, location: str | None):
        self.spark = configure(spark)
        self.location = location

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return any(name == table for table in self)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Open the given tables in parallel, or all tables by default."""
        table_names = names or tuple(iter(self))
        return dict(
            zip(table_names, run_in_parallel(self.spark, self.__getitem__, table_names))
        )

    def partition_columns(self, name: str) -> tuple[str, ...]:
        """Return the table's partition columns."""
        return ()

    def states(self) -> dict[str, Any]:
        """Return the bookmarks that track load progress for these tables."""
        return {}

    def protect_from(self, target: str) -> None:
        """Raise `LocationError` if the write target overlaps this database's location."""
        if self.location is not None:
            Storage(self.spark).require_apart(target, self.location)

    def require(self, required_columns: Mapping[str, Iterable[str]]) -> None:
        """Raise `SchemaError` listing any required tables and columns that are missing."""
        existing_tables = set(iter(self))
        missing = [table for table in required_columns if table not in existing_tables]
        for table in sorted(existing_tables.intersection(required_columns)):
            columns = self[table].columns
            missing += [
                f"{table}.{name}"
                for name in sorted(required_columns[table])
                if name not in columns
            ]
        if missing:
            raise SchemaError(f"the database lacks {', '.join(missing)}")


class OverlayDatabase(Database):
    """A database with added or replaced tables, each built lazily on first access."""

    def __init__(self, base: Database, builders: Mapping[str, Callable[[], DataFrame]]):
        super().__init__(base.spark, base.location)
        self._base = base
        self._builders = {name: cache(builder) for name, builder in builders.items()}

    def __iter__(self) -> Iterator[str]:
        return iter(sorted({*self._base, *self._builders}))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._builders:
            return self._builders[name]()
        try:
            return self._base[name]
        except KeyError:
            raise SchemaError(f"the database lacks {name}") from None

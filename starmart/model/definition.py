"""Semantic model definition and import from a database."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import ModelError
from starmart.model.measures import Aggregate, Measure
from starmart.model.relationships import (
    Relationship,
    unqualified_name,
    require_one_active_per_pair,
    table_of,
)
from starmart.operators.sizing import TableSize
from starmart.profiling.keys import check_primary_keys


@dataclass(frozen=True)
class Field:
    """Display settings for a column or measure: output name, caption, format and visibility."""

    name: str | None = None
    caption: str | None = None
    format: Callable[[Column], Column] | None = None
    hidden: bool = False


@dataclass(frozen=True)
class Model:
    """Tables with their relationships and measures.

    `fields` is keyed by table, column or measure. `origins` records where tables were loaded from.
    `sized_by` can estimate the size of an expensive table from a cheaper one of similar size.
    """

    tables: Mapping[str, DataFrame]
    relationships: Sequence[Relationship] = ()
    measures: Mapping[str, Measure] = field(default_factory=dict)
    fields: Mapping[str, Field] = field(default_factory=dict)
    origins: Mapping[str, "Import"] = field(default_factory=dict)
    sized_by: Mapping[str, TableSize] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_one_active_per_pair(self.relationships)
        referenced_tables = {
            *map(table_of, self._keys),
            *(agg.fact for agg in self._aggregates),
        }
        if missing_tables := referenced_tables.difference(self.tables):
            raise ModelError(
                f"the model has no table {', '.join(sorted(missing_tables))}"
            )

    def measure(self, name: str) -> Measure:
        """Look up a measure by name."""
        if name not in self.measures:
            raise ModelError(
                f"no measure '{name}'; the model has {', '.join(self.measures)}"
            )
        return self.measures[name]

    def size(self, table: str) -> TableSize:
        """Return a table's size, computed once and cached across queries."""
        if table not in self._sizes:
            self._sizes[table] = TableSize(self.tables[table])
        return self._sizes[table]

    def hiding_internals(self) -> "Model":
        """Return a copy of the model with its join keys and measure input columns hidden."""
        measure_cols = [agg.column for agg in self._aggregates if agg.column]
        hidden_fields = dict.fromkeys([*self._keys, *measure_cols], Field(hidden=True))
        return replace(self, fields={**hidden_fields, **self.fields})

    def require_unique_keys(self) -> None:
        """Raise on duplicate keys on a relationship's "one" side, which would fan out fact rows."""
        unique_keys = {
            column for rel in self.relationships for column in rel.unique_ends
        }
        if not unique_keys:
            return
        # Tables that share a DataFrame, such as role-playing calendars, need only one check.
        tables_by_key = {
            (id(self.tables[table_of(col)]), unqualified_name(col)): table_of(col)
            for col in sorted(unique_keys)
        }
        candidates = [(table, [key]) for (_, key), table in tables_by_key.items()]
        duplicates_df = check_primary_keys(self.tables, candidates).where(
            F.col("duplicated_keys") > 0
        )
        if violations := [
            f"{row.table_name}.{row.key_columns}" for row in duplicates_df.collect()
        ]:
            raise ModelError(f"keys repeat in {', '.join(violations)}")

    @cached_property
    def _sizes(self) -> dict[str, TableSize]:
        return dict(self.sized_by)

    @property
    def _keys(self) -> list[str]:
        return [key for rel in self.relationships for key in (rel.source, rel.target)]

    @property
    def _aggregates(self) -> list[Aggregate]:
        return [agg for measure in self.measures.values() for agg in measure.parts]


class LazyTables(Mapping[str, DataFrame]):
    """Tables built on first access, so a query opens only those it needs."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = {name: cache(build) for name, build in builders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


@dataclass(frozen=True)
class Import:
    """A source table to import, with SQL select expressions (`columns`) and a filter (`rows`)."""

    table: str
    columns: Sequence[str] = ("*",)
    rows: str = "true"


def import_model(
    database: Mapping[str, DataFrame],
    imports: Mapping[str, Import],
    relationships: Sequence[Relationship],
    measures: Mapping[str, Measure],
    fields: Mapping[str, Field] | None = None,
) -> Model:
    """Load a model from a database and validate its declared cardinalities against the data."""

    @cache
    def read_table(table: str, predicate: str, *columns: str) -> DataFrame:
        return database[table].where(predicate).selectExpr(*columns)

    tables = {
        name: read_table(spec.table, spec.rows, *spec.columns)
        for name, spec in imports.items()
    }
    model = Model(
        tables, relationships, measures, fields or {}, imports
    ).hiding_internals()
    model.require_unique_keys()
    return model

"""Declarative star schema definitions that can be built in memory or loaded into a warehouse."""

from collections import ChainMap, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_in_parallel
from starmart.model.calendars import build_calendar_for_years, years_spanned
from starmart.operators.dimensions import (
    IS_DELETED,
    Lookup,
    add_unknown_member,
    assign_surrogate_keys,
    join_lookups,
    merge_members,
)
from starmart.operators.facts import add_date_keys, attach_header, look_up_surrogate_key
from starmart.operators.frames import isin_null_safe, union_all, filter_to_key_range
from starmart.operators.key_filter import KeyBloomFilter
from starmart.operators.sizing import TableSize
from starmart.sources.database import Database

Tables = Mapping[str, DataFrame]
# (source table, column) pairs.
RequiredColumns = Iterator[tuple[str, str]]


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per source row, keeping `attributes` (all columns if None).

    With `flags_deleted`, updates soft-delete members missing from the source via `is_deleted`.
    """

    name: str
    source: str
    natural_key: str
    key: str
    attributes: Sequence[str] | None = None
    lookups: Sequence[Lookup] = ()
    flags_deleted: bool = False

    def members(self, source: Tables) -> DataFrame:
        """Return the source rows joined to their lookup tables, without surrogate keys."""
        return join_lookups(self._own_columns(source), self.lookups, source)

    def build(self, source: Tables) -> DataFrame:
        keyed_df = assign_surrogate_keys(
            self._own_columns(source), [self.natural_key], self.key
        )
        return add_unknown_member(
            join_lookups(keyed_df, self.lookups, source), self.key
        )

    def updated(self, source: Tables, existing_df: DataFrame) -> DataFrame | None:
        """Return the existing table merged with the source, keys preserved; None if unchanged."""
        return merge_members(
            existing_df, self.members(source), self.natural_key, self.key
        )

    def needs(self) -> RequiredColumns:
        lookup_cols = {name for lookup in self.lookups for name in lookup.columns}
        join_keys = [
            lookup.on for lookup in self.lookups if lookup.on not in lookup_cols
        ]
        for column in (self.natural_key, *(self.attributes or ()), *join_keys):
            yield self.source, column
        for lookup in self.lookups:
            for column in (lookup.key, *lookup.columns.values()):
                yield lookup.table, column

    def _own_columns(self, source: Tables) -> DataFrame:
        df = source[self.source]
        if self.attributes is not None:
            df = df.select(self.natural_key, *self.attributes)
        if self.flags_deleted and IS_DELETED not in df.columns:
            df = df.withColumn(IS_DELETED, F.lit(False))
        return df


@dataclass(frozen=True)
class LookupTable:
    """A lookup table copied unchanged, so reports can also include unreferenced entries."""

    name: str
    source: str

    def build(self, source: Tables) -> DataFrame:
        return source[self.source]

    def updated(self, source: Tables, existing_df: DataFrame) -> DataFrame | None:
        df = self.build(source)
        return (
            None
            if df.exceptAll(existing_df).union(existing_df.exceptAll(df)).isEmpty()
            else df
        )

    def needs(self) -> RequiredColumns:
        return iter(())


@dataclass(frozen=True)
class Calendar:
    """A date dimension covering all years spanned by the source's `dates`, plus the Unknown member.

    `other_dates` maps additional tables to a date column. These add only the years they contain
    rather than a range, so a single mistyped year does not add thousands of years.
    """

    name: str
    source: str
    dates: Sequence[str]
    other_dates: Mapping[str, str] = field(default_factory=dict)

    def build(self, source: Tables) -> DataFrame:
        other_year_dfs = (
            source[table].select(F.year(date_col).alias("year"))
            for table, date_col in self.other_dates.items()
        )
        years_df = union_all(
            [years_spanned(source[self.source], self.dates), *other_year_dfs]
        ).distinct()
        return add_unknown_member(build_calendar_for_years(years_df), "date_key")

    def updated(self, source: Tables, existing_df: DataFrame) -> DataFrame | None:
        new_dates_df = self.build(source).join(existing_df, "date_key", "left_anti")
        return None if new_dates_df.isEmpty() else existing_df.unionByName(new_dates_df)

    def needs(self) -> RequiredColumns:
        yield from ((self.source, column) for column in self.dates)
        yield from self.other_dates.items()


@dataclass(frozen=True)
class HeaderLink:
    """A foreign key from the `on` column of a line-level fact to the `key` of its header fact.

    Lines inherit all of the header's dimension and date keys, plus its `carried` columns. Set
    `sparse` if few headers have lines, to filter out most unmatched headers before the shuffle.
    This requires `key` to also exist in the header fact's source table.
    """

    fact: "Fact"
    on: str
    key: str
    carried: Sequence[str] = ()
    sparse: bool = False


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per source row.

    Passes `columns` through unchanged, replaces each column in `dimensions` with a surrogate key,
    and adds a date key for each of `dates`. `formulas` are SQL expressions over those source
    columns and any inherited from the header. After a load, the row count and the sums of
    `control_totals` must match the source.
    """

    name: str
    source: str
    columns: Sequence[str]
    dimensions: Mapping[str, Dimension] = field(default_factory=dict)
    dates: Mapping[str, str] = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)
    header: HeaderLink | None = None
    partition_by: Sequence[str] = ()
    control_totals: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        """Names of all dimension and date keys, including those inherited from the header."""
        inherited = self.header.fact.keys if self.header else []
        return [
            *(dimension.key for dimension in self.dimensions.values()),
            *self.dates,
            *inherited,
        ]

    def source_rows(self, source: Tables) -> DataFrame:
        """Compute the control total columns from the source, without joins, to reconcile a load."""
        total_exprs = (
            f"{self.formulas.get(name, name)} AS {name}" for name in self.control_totals
        )
        return source[self.source].selectExpr(*total_exprs)

    def build(
        self, source: Tables, built_tables: Tables, clustered: bool = False
    ) -> DataFrame:
        """Build the fact using the dimensions and, if present, the header fact in `built_tables`.

        With `clustered`, rows are clustered by partition so writing them needs no extra shuffle.
        """
        df = source[self.source].select(*self._inputs)
        inherited_cols = ()
        for column, dimension in self.dimensions.items():
            dim_df = built_tables[dimension.name]
            df = look_up_surrogate_key(
                df, column, dim_df, dimension.natural_key, dimension.key
            )
        if header := self.header:
            header_fact = header.fact
            inherited_cols = header.carried
            headers = self._headers(source, built_tables).select(
                header.key, *header_fact.keys, *inherited_cols
            )
            df = attach_header(df, header.on, headers, header.key, header_fact.keys)
        formulas = {name: F.expr(sql) for name, sql in self.formulas.items()}
        if clustered and self.partition_by:
            partition_exprs = {
                f"_{name}": formulas.get(name, F.col(name))
                for name in self.partition_by
            }
            df = (
                add_date_keys(df, self.dates)
                .withColumns(partition_exprs)
                .hint("rebalance", *partition_exprs)
            )
        # Add date keys and formulas last to avoid shuffling them and their wide decimals.
        df = add_date_keys(df, self.dates).withColumns(formulas)
        return df.select(*self.keys, *self.columns, *self.formulas, *inherited_cols)

    def build_periods(
        self, source: Tables, built_tables: Tables, periods: Collection[Any]
    ) -> DataFrame:
        """Build the given partitions, clustered, reading only lines in their headers' key range."""
        (period_col,), header = self.partition_by, self.header
        # Lines without a header belong to the null period and can have any key.
        if header and period_col in header.carried and None not in periods:
            headers = self._headers(source, built_tables).where(
                isin_null_safe(period_col, periods)
            )
            lines = filter_to_key_range(
                source[self.source], header.on, headers, header.key
            )
            source = ChainMap({self.source: lines}, source)
        return self.build(source, built_tables, clustered=True).where(
            isin_null_safe(period_col, periods)
        )

    def needs(self) -> RequiredColumns:
        yield from ((self.source, column) for column in self._inputs)
        if self.header:
            yield from self.header.fact.needs()

    def _headers(self, source: Tables, built_tables: Tables) -> DataFrame:
        header_fact = self.header.fact
        if header_fact.name in built_tables:
            return self._linked(built_tables[header_fact.name], source)
        filtered_source = {
            header_fact.source: self._linked(source[header_fact.source], source)
        }
        return header_fact.build(ChainMap(filtered_source, source), built_tables)

    def _linked(self, headers: DataFrame, source: Tables) -> DataFrame:
        """Bloom-filter a large, sparsely linked header table to drop most headers without lines."""
        if not (self.header.sparse and TableSize(headers).is_large):
            return headers
        bloom_filter = KeyBloomFilter(source[self.source].select(self.header.on))
        return bloom_filter.passed(headers, self.header.key)

    @property
    def _inputs(self) -> list[str]:
        return list(
            dict.fromkeys([*self.columns, *self.dimensions, *self.dates.values()])
        )


@dataclass(frozen=True)
class Star:
    """A star schema. Dimensions are independent; header facts must precede their line facts."""

    dimensions: Sequence[Dimension | LookupTable | Calendar]
    facts: Sequence[Fact]

    @property
    def table_names(self) -> set[str]:
        return {table.name for table in (*self.dimensions, *self.facts)}

    def needs(self) -> dict[str, set[str]]:
        """Return the columns required to build the star schema, keyed by source table."""
        required_cols = defaultdict(set)
        for target in (*self.dimensions, *self.facts):
            for table, column in target.needs():
                required_cols[table].add(column)
        return dict(required_cols)

    def build(self, source: Database) -> dict[str, DataFrame]:
        """Build all tables as DataFrames, for use without a warehouse."""
        dim_dfs = run_in_parallel(
            source.spark, lambda table: table.build(source), self.dimensions
        )
        built_tables = {
            dimension.name: df for dimension, df in zip(self.dimensions, dim_dfs)
        }
        for fact in self.facts:
            built_tables[fact.name] = fact.build(source, built_tables)
        return built_tables

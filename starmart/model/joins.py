"""Join related tables to a fact table and apply filters across relationships."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import ModelError
from starmart.functions.quoting import identifier
from starmart.model.definition import Model
from starmart.model.measures import Condition
from starmart.model.relationships import (
    Relationship,
    Route,
    find_route,
    unqualified_name,
    table_of,
)
from starmart.operators.frames import all_of, isin_null_safe

Columns = Sequence[str] | Mapping[str, str]


def output_names(columns: Columns) -> dict[str, str]:
    """Map output names to qualified column names; a sequence uses the unqualified names."""
    if isinstance(columns, Mapping):
        return dict(columns)
    names = {unqualified_name(column): column for column in columns}
    if len(names) < len(columns):
        raise ModelError(f"{columns} repeat a name; pass a mapping to rename them")
    return names


def alias_of(column: str) -> str:
    """Return the table-prefixed alias used for a model column in joins."""
    return f"{table_of(column)}__{unqualified_name(column)}"


def joined_column(column: str) -> Column:
    """Return a reference to a model column in the output of `FactView.join`."""
    return F.col(identifier(alias_of(column)))


def referenced_columns(conditions: Iterable[Condition]) -> list[str]:
    """Return the model columns referenced by the conditions."""
    return [column for condition in conditions for column in condition.columns]


def combine_conditions(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with AND into one predicate over the joined columns."""
    return all_of(cond.test(*map(joined_column, cond.columns)) for cond in conditions)


@dataclass(frozen=True)
class FactView:
    """A view of a model rooted at one fact table, with the relationships in `using` activated."""

    model: Model
    fact: str
    using: Sequence[Relationship] = ()

    def route(self, column: str) -> Route:
        return find_route(
            self.model.relationships, self.fact, table_of(column), self.using
        )

    def origin(self, column: str) -> str:
        """Return the fact's foreign key leading to `column`, or `column` if it is on the fact."""
        route = self.route(column)
        return route[0].source if route else column

    def determines(self, key: str, column: str) -> bool:
        """Return whether `key` functionally determines `column` across fact rows."""
        return column == key or any(rel.source == key for rel in self.route(column))

    def read(
        self, table: str, columns: Iterable[str], filters: Sequence[Condition] = ()
    ) -> DataFrame:
        """Read a table's `columns` under their aliases, pruning partitions with `filters`."""
        df = self.model.tables[table]
        for rel in self.model.relationships:
            if rel.partitions and rel.source_table == table:
                df = df.where(self._allowed_partitions(rel, filters))
        return df.selectExpr(
            *(
                f"{identifier(unqualified_name(column))} AS {identifier(alias_of(column))}"
                for column in sorted(set(columns))
            )
        )

    def split_key(self, columns: Iterable[str], keys: Iterable[str] = ()) -> str | None:
        """Choose a column that repartitions a large fact table evenly, if there is one.

        Prefers a join key to a large table on the route to `columns`, then one of `keys`, so that
        the repartition replaces a shuffle the query needs anyway.
        """
        size = self.model.size(self.fact)
        if not size.is_large:
            return None
        first_hops = (route[0] for route in map(self.route, columns) if route)
        join_keys = [
            rel.source
            for rel in first_hops
            if self.model.size(rel.target_table).is_large
        ]
        candidates = (key for key in [*join_keys, *keys] if table_of(key) == self.fact)
        return next(
            (key for key in candidates if size.splits_by(unqualified_name(key))), None
        )

    def split(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition fact rows by `key`, with a partition count based on the fact's size."""
        return df.repartition(self.model.size(self.fact).tasks, joined_column(key))

    def join(
        self,
        df: DataFrame,
        columns: Iterable[str],
        filters: Sequence[Condition],
        partition_key: str | None = None,
    ) -> DataFrame:
        """Join related `columns` to fact rows that have the needed join keys, and apply `filters`.

        Only tables on the route to a referenced column are joined. Each chain of tables is
        denormalized before it is joined to the larger table, and chains used by filters come first.
        The join on `partition_key` comes last, so that the output stays partitioned by it.
        """
        joins: dict[str, dict[Relationship, None]] = defaultdict(dict)
        required_columns: dict[str, set[str]] = defaultdict(set)
        for column in [*referenced_columns(filters), *columns]:
            required_columns[table_of(column)].add(column)
            for rel in self.route(column):
                joins[rel.source_table][rel] = None
                required_columns[rel.source_table].add(rel.source)
                required_columns[rel.target_table].add(rel.target)

        def denormalize(
            source_df: DataFrame, relationships: Iterable[Relationship]
        ) -> DataFrame:
            for rel in relationships:
                target = rel.target_table
                target_df = denormalize(
                    self.read(target, required_columns[target]), joins[target]
                )
                if self.model.size(self.fact).is_large:
                    target_df = self.model.size(target).as_lookup(target_df)
                join_condition = joined_column(rel.source) == joined_column(rel.target)
                source_df = source_df.join(target_df, join_condition, "left")
            return source_df

        df = denormalize(
            df, (rel for rel in joins[self.fact] if rel.source != partition_key)
        )
        if partition_key:
            deferred_joins = (
                rel for rel in joins[self.fact] if rel.source == partition_key
            )
            df = denormalize(self.split(df, partition_key), deferred_joins)
        return df.where(combine_conditions(filters))

    def _allowed_partitions(
        self, rel: Relationship, filters: Sequence[Condition]
    ) -> Column:
        target_filters = [
            f for f in filters if {self.route(col) for col in f.columns} == {(rel,)}
        ]
        if not target_filters:
            return F.lit(True)
        partition_col, target_col = rel.partitions
        target_df = self.read(
            rel.target_table, [target_col, *referenced_columns(target_filters)]
        )
        # One value per partition. Keep the null partition: its unmatched rows may pass a filter.
        values = (
            target_df.where(combine_conditions(target_filters))
            .select(joined_column(target_col))
            .distinct()
            .collect()
        )
        return isin_null_safe(
            unqualified_name(partition_col), [None, *(value for (value,) in values)]
        )


def join_related_columns(
    model: Model,
    fact: str,
    columns: Columns,
    filters: Sequence[Condition] = (),
    using: Sequence[Relationship] = (),
) -> DataFrame:
    """Return one row per fact row that passes the filters, with columns from any related table.

    Rows with a null or unmatched foreign key are kept, with nulls in the related columns.
    """
    view = FactView(model, fact, using)
    names = output_names(columns)
    fact_columns = map(view.origin, [*names.values(), *referenced_columns(filters)])
    joined_df = view.join(
        view.read(fact, fact_columns, filters), names.values(), filters
    )
    return joined_df.select(
        *(joined_column(column).alias(name) for name, column in names.items())
    )

"""Relationships between a model's tables, and the routes (join paths) from a fact table."""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum

from starmart.errors import ModelError


def table_of(column: str) -> str:
    """Return the table part of a qualified "table.column" name."""
    return column.partition(".")[0]


def unqualified_name(column: str) -> str:
    """Return the column part of a qualified "table.column" name."""
    return column.partition(".")[2]


class Cardinality(Enum):
    ONE_TO_ONE = "1:1"
    MANY_TO_ONE = "N:1"
    MANY_TO_MANY = "N:M"


@dataclass(frozen=True)
class Relationship:
    """An equi-join between a `source` column, on the fact side, and a `target` column.

    An inactive relationship is used only when a measure or query explicitly activates it.
    `partitions` pairs the source's partition column with the equivalent target column,
    which lets a filter on the target prune source partitions.
    """

    source: str
    target: str
    cardinality: Cardinality = Cardinality.MANY_TO_ONE
    active: bool = True
    partitions: tuple[str, str] | None = None

    @property
    def source_table(self) -> str:
        return table_of(self.source)

    @property
    def target_table(self) -> str:
        return table_of(self.target)

    @property
    def unique_ends(self) -> tuple[str, ...]:
        """The join columns that must be unique under the declared cardinality."""
        if self.cardinality is Cardinality.ONE_TO_ONE:
            return self.source, self.target
        return (self.target,) if self.cardinality is Cardinality.MANY_TO_ONE else ()


Route = tuple[Relationship, ...]


def require_one_active_per_pair(relationships: Collection[Relationship]) -> None:
    """Refuse two active relationships between the same tables, as filters could take either."""
    pair_counts = Counter(
        tuple(sorted((rel.source_table, rel.target_table)))
        for rel in relationships
        if rel.active
    )
    for (first, second), count in pair_counts.items():
        if count > 1:
            raise ModelError(f"{count} active relationships link {first} and {second}")


def find_route(
    relationships: Collection[Relationship],
    fact: str,
    table: str,
    using: Sequence[Relationship] = (),
) -> Route:
    """Return the unique join path from `fact` to `table`; empty for the fact table itself.

    Each relationship in `using` overrides the active relationships into its target table.
    """
    if undeclared := set(using).difference(relationships):
        raise ModelError(f"the model does not declare {undeclared}")
    overridden = {rel.target_table for rel in using}
    active = (
        rel
        for rel in relationships
        if rel.active and rel.target_table not in overridden
    )
    candidates = [*using, *active]

    def extend_route(route: Route, visited: tuple[str, ...]) -> Iterator[Route]:
        if visited[-1] == table:
            yield route
        for rel in candidates:
            if rel.source_table == visited[-1] and rel.target_table not in visited:
                yield from extend_route((*route, rel), (*visited, rel.target_table))

    routes = list(extend_route((), (fact,)))
    if len(routes) != 1:
        raise ModelError(
            f"{len(routes)} active routes lead from {fact} to {table}; one must"
        )
    for rel in routes[0]:
        if rel.cardinality is Cardinality.MANY_TO_MANY:
            raise ModelError(
                f"{rel.source} to {rel.target} is many-to-many and multiplies rows"
            )
    return routes[0]

"""Measures: named calculations that can be evaluated at any grouping."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from starmart.model.relationships import Relationship, table_of


@dataclass(frozen=True)
class Condition:
    """A predicate on model columns. A null result is treated as false."""

    columns: tuple[str, ...]
    test: Callable[..., Column]


def where(*columns: str, test: Callable[..., Column]) -> Condition:
    """Build a condition whose `test` is called with one Spark column for each of `columns`."""
    return Condition(columns, test)


def equals(column: str, value: object) -> Condition:
    """Build a condition that `column` equals `value`."""
    return where(column, test=lambda col: col == value)


def is_not_null(column: str) -> Condition:
    """Build a condition that `column` is not null, so every join on its route must match."""
    return where(column, test=lambda col: col.isNotNull())


@dataclass(frozen=True)
class Aggregate:
    """A sum, count, distinct count, minimum or maximum over the rows of one fact table.

    `conditions` filter this measure only. `using` activates inactive relationships for it.
    `data_type`, if given, is the type of the result.
    """

    function: str
    fact: str
    column: str | None = None
    data_type: str | None = None
    conditions: tuple[Condition, ...] = ()
    using: tuple[Relationship, ...] = ()

    @property
    def is_additive(self) -> bool:
        """Whether the measure's subtotals can be summed to get its total."""
        return self.function in ("sum", "count")

    @property
    def is_count(self) -> bool:
        return self.function in ("count", "distinct")

    @property
    def parts(self) -> tuple["Aggregate", ...]:
        return (self,)

    def only(self, condition: Condition) -> "Aggregate":
        """Return a copy of this measure filtered to the rows that satisfy `condition`."""
        return replace(self, conditions=(*self.conditions, condition))

    def via(self, relationship: Relationship) -> "Aggregate":
        """Return a copy that uses an inactive relationship instead of the active one."""
        return replace(self, using=(*self.using, relationship))


@dataclass(frozen=True)
class Ratio:
    """A ratio of two aggregates, computed after aggregation; null if the denominator is 0 or null.

    The result is a double, or an exact decimal with a scale of `decimals` if that is set.
    """

    numerator: Aggregate
    denominator: Aggregate
    decimals: int | None = None

    is_additive = False
    is_count = False

    @property
    def parts(self) -> tuple[Aggregate, ...]:
        return (self.numerator, self.denominator)

    def only(self, condition: Condition) -> "Ratio":
        """Return a copy of this ratio filtered to the rows that satisfy `condition`."""
        return Ratio(*(part.only(condition) for part in self.parts), self.decimals)

    def via(self, relationship: Relationship) -> "Ratio":
        """Return a copy that uses an inactive relationship instead of the active one."""
        return Ratio(*(part.via(relationship) for part in self.parts), self.decimals)


Measure = Aggregate | Ratio


def total(column: str, data_type: str | None = None) -> Aggregate:
    """Define the sum of a fact column, which is null if there are no non-null values."""
    return Aggregate("sum", table_of(column), column, data_type)


def row_count(fact: str) -> Aggregate:
    """Define the row count of a fact table."""
    return Aggregate("count", fact)


def value_count(column: str, fact: str | None = None) -> Aggregate:
    """Define the count of fact rows where a fact or related column is not null."""
    return Aggregate("count", fact or table_of(column), column)


def distinct_count(column: str, fact: str | None = None) -> Aggregate:
    """Define the distinct count of a fact or related column over the fact rows."""
    return Aggregate("distinct", fact or table_of(column), column)


def minimum(column: str) -> Aggregate:
    """Define the minimum of a fact column."""
    return Aggregate("min", table_of(column), column)


def maximum(column: str) -> Aggregate:
    """Define the maximum of a fact column."""
    return Aggregate("max", table_of(column), column)


def average(column: str) -> Ratio:
    """Define the mean of a fact column, ignoring nulls."""
    return Ratio(total(column), value_count(column))

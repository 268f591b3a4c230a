"""Data dictionary for a semantic model."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from starmart.model.definition import Field, Import, Model
from starmart.model.measures import Measure, Ratio
from starmart.operators.frames import literal_dataframe


def data_dictionary(spark: SparkSession, model: Model) -> DataFrame:
    """List each table, column, relationship and measure with its source and display settings.

    `lacks_name` and `lacks_format` flag visible entries that have no display name or format.
    """

    def build_row(kind: str, name: str, source: str, detail: str | None) -> tuple:
        field = (
            Field(hidden=True)
            if kind == "relationship"
            else model.fields.get(name, Field())
        )
        format_name = field.format and field.format.__name__.removeprefix("as_")
        lacks_name = not (field.hidden or field.caption)
        lacks_format = not (field.hidden or field.format or kind == "table")
        display_values = (
            field.caption,
            format_name,
            field.hidden,
            lacks_name,
            lacks_format,
        )
        return kind, name, source, detail, *display_values

    return literal_dataframe(
        spark,
        [build_row(*entry) for entry in _entries(model)],
        **dict.fromkeys(
            ["kind", "name", "source", "detail", "display_name", "format"], "string"
        ),
        **dict.fromkeys(["hidden", "lacks_name", "lacks_format"], "boolean"),
    )


def _entries(model: Model) -> Iterator[tuple[str, str, str, str | None]]:
    for name, measure in model.measures.items():
        yield "measure", name, _formula(measure), None
    for rel in model.relationships:
        detail = f"{rel.cardinality.value}, {'active' if rel.active else 'inactive'}"
        yield "relationship", f"{rel.source} = {rel.target}", rel.source_table, detail
    for table, df in model.tables.items():
        origin = model.origins.get(table, Import(table))
        yield "table", table, origin.table, (
            None if origin.rows == "true" else origin.rows
        )
        formulas = {
            name: sql
            for sql, _, name in (expr.rpartition(" AS ") for expr in origin.columns)
        }
        for column, data_type in df.dtypes:
            source = formulas.get(column) or f"{origin.table}.{column}"
            yield "column", f"{table}.{column}", source, data_type


def _formula(measure: Measure) -> str:
    if isinstance(measure, Ratio):
        return " / ".join(map(_formula, measure.parts))
    filter_cols = [
        column for condition in measure.conditions for column in condition.columns
    ]
    return (
        f"{measure.function}({measure.column or measure.fact})"
        + "".join(f" filtered on {column}" for column in filter_cols)
        + "".join(f" via {rel.source}" for rel in measure.using)
    )

"""Shared helpers for corpus operators: read tables, process text and preserve input columns."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import join_null_safe, alias_columns
from starmart.session import configure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return configure(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with working columns."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(working_cols))


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns`, adding or replacing result columns by name."""
    names: Sequence[str] = rows.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in result_cols else name: F.col("row")[name]
        for name in names
    }
    return rows.select(*alias_columns(input_cols | result_cols))


def join_annotations(
    texts: DataFrame, annotations: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join texts to small annotation rows using null-safe key equality.

    Annotations grow with the corpus, so they are not broadcast. A shuffle hash join avoids
    sorting the texts, which a sort-merge join would require.
    """
    return join_null_safe(texts, annotations.hint("shuffle_hash"), keys, how)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines by zero-based index. Return the text unchanged if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def let(value: Column, func) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]

"""Small test corpora. All texts defined here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import WORD_PATTERN
from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
# Column names that the operators use internally, plus some that require escaping.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "node",
        "id",
        "kept",
        "hash",
        "text_hash",
        "numbers",
        "host",
        "place",
    ),
    *(
        "copies",
        "epoch",
        "score",
        "n_tokens",
        "ids",
        "Start",
        "vector",
        "label",
        "a.b",
        "c`d",
    ),
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioutnsrl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\n\nblank\n\n\nlines\n",
    "  ÄÖ İi\u212a no\u00a0break\u00a0  wide\u3000  \u2028 e\u0301 🚲🚲 日本語\x00nul "
    + "\u2581 mark\u2581  \ufffd",
    "it's we'll  <|endoftext|> <s> </s> <unk> <0x0A> #1 *$%&|<> 12345\r\n  indented;\r\n",
    "a" * 3001 + " " * 70 + "ab" * 500,
    "again and " * 400,
    random_text(0, 30_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").encode().lower().decode() if lower else text or ""
    )


def documents(spark: SparkSession, texts, source: str | None = "web") -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, source, text) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, texts) -> str:
    """Write a documents table, cycling through three sources and null, and return its directory."""
    sources = [("b", "a", None, "B")[i % 4] for i in range(len(texts))]
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    return str(output_dir)


def read_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

"""Quality filtering: per-host boilerplate removal and within-document repetition metrics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    join_annotations,
    pack_columns,
    unpack_columns,
    remove_lines,
)
from starmart.llm.words import HashedTexts, hash_windows, hash_words, is_space, mix64
from starmart.llm.workers import concat_ranges, text_bytes, make_text_udf
from starmart.scratch import materialize, stored

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_SPACE = string.whitespace.encode()
_SPACE_AND_PUNCTUATION = _SPACE + string.punctuation.encode()
_LINES_TYPE = pa.list_(
    pa.struct(
        {"line": pa.int64(), "numbers": pa.list_(pa.int32()), "words": pa.int64()}
    )
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `max_host_share` of its host's documents. That
    document limit is raised to at least `always_allowed`, then capped at `never_allowed`.
    A document is `depleted` if less than `min_share_left` of its words remain. It fails the base
    checks with fewer than `min_words` words, or over `max_repeat_percent` in repeated n-grams.
    """

    max_host_share: float = 0.01
    always_allowed: int = 4
    never_allowed: int = 10_000
    min_share_left: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from `text` and flag the documents that pass as `kept`.

    Line matching ignores case, whitespace, ASCII punctuation and digit values. A line is counted
    once per distinct document of a host. Exact duplicates count as one document, so a good text is
    not emptied just because it was copied; duplicates are left to deduplication.

    All rows are returned, with the `TEXT_METRICS` of the original text plus `base_failed`,
    `n_lines_removed`, `n_words_removed`, `depleted` and `kept`, which overwrite columns of the same
    name. Null hosts are grouped as one host. Null and empty texts are unchanged and fail the
    minimum word count. Blank lines are never removed. `doc_id` is only used for partitioning, so it
    may be null or non-unique.
    """
    spark = documents.sparkSession
    keyed_df = pack_columns(
        documents,
        doc_id=F.col("doc_id"),
        host=F.xxhash64(host_col),
        content=F.xxhash64(host_col, F.isnull(host_col), "text"),
    )
    boilerplate_df = _find_boilerplate_lines(keyed_df, rules)
    annotated_df = (
        join_annotations(
            keyed_df.drop("host"), boilerplate_df, ["doc_id", "content"], "left"
        )
        .fillna({"n_words_removed": 0})
        .withColumn("measures", compute_text_metrics(spark, F.col("row.text")))
    )
    metrics = {name: F.col("measures")[name] for name in TEXT_METRICS}
    n_words = metrics["n_words"]
    n_words_removed = F.col("n_words_removed")
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_depleted = n_words - n_words_removed < rules.min_share_left * n_words
    return unpack_columns(
        annotated_df,
        text=remove_lines(F.col("row.text"), F.col("numbers")),
        **metrics,
        base_failed=base_failed,
        n_lines_removed=F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
        n_words_removed=n_words_removed,
        depleted=is_depleted,
        kept=~base_failed & ~is_depleted,
    )


def compute_text_metrics(spark: SparkSession, text: Column) -> Column:
    """Return a struct of the `TEXT_METRICS`, all of which are 0 for null text.

    In order, they count words, code points in words, `SYMBOLS` characters, non-blank lines that
    duplicate an earlier line, and words covered by a trigram that occurs more than once in the text.
    """
    return make_text_udf(
        spark,
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in TEXT_METRICS),
    )(text)


def _find_boilerplate_lines(keyed_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line `numbers` and word count for each document with boilerplate."""
    hash_lines_udf = make_text_udf(
        keyed_df.sparkSession,
        _hash_lines,
        "array<struct<line long, numbers array<int>, words long>>",
    )
    hashed_df = stored(
        keyed_df.withColumn("lines", hash_lines_udf("row.text")).drop("row")
    )
    lines_df = hashed_df.select("doc_id", "content", "host", F.inline("lines"))

    proportional_limit = F.count_distinct("content") * rules.max_host_share
    limit = F.least(
        F.greatest(proportional_limit, F.lit(rules.always_allowed)),
        F.lit(rules.never_allowed),
    )
    host_limits_df = materialize(hashed_df.groupBy("host").agg(limit.alias("limit")))
    frequent_lines_df = stored(
        lines_df.groupBy("host", "line")
        .agg(F.count_distinct("content").alias("holders"))
        .where(F.col("holders") > min(rules.always_allowed, rules.never_allowed))
        .join(host_limits_df, "host")
        .where(F.col("holders") > F.col("limit"))
        .select("host", "line")
    )
    return materialize(
        lines_df.join(frequent_lines_df, ["host", "line"], "left_semi")
        .distinct()
        .groupBy("doc_id", "content")
        .agg(
            F.flatten(F.collect_list("numbers")).alias("numbers"),
            F.sum("words").alias("n_words_removed"),
        )
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    return pa.array([_distinct_lines(text) for text in _as_bytes(texts)], _LINES_TYPE)


def _distinct_lines(text: bytes) -> list[dict]:
    """Return the hash, line numbers and total word count of each distinct normalised line."""
    lines_by_hash = {}
    for line_number, line in enumerate(
        text.decode(errors="replace").lower().encode().split(b"\n")
    ):
        # Punctuation-only lines, such as horizontal rules, are matched on their punctuation.
        normalized = line.translate(
            _DIGITS_TO_ZERO, _SPACE_AND_PUNCTUATION
        ) or line.strip(_SPACE)
        if normalized:
            line_hash = xxhash.xxh3_64_intdigest(normalized) - 2**63
            entry = lines_by_hash.setdefault(
                line_hash, {"line": line_hash, "numbers": [], "words": 0}
            )
            entry["numbers"].append(line_number)
            entry["words"] += len(line.split())
    return list(lines_by_hash.values())


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    words = hash_words(texts)
    raw_texts = _as_bytes(texts)
    skipped_positions = np.flatnonzero(is_space(data) | (data & 0xC0 == 0x80))
    columns = (
        words.counts,
        np.diff(offsets - np.searchsorted(skipped_positions, offsets)),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        _count_words_in_repeated_windows(words),
    )
    return pa.StructArray.from_arrays(
        [pa.array(col, pa.int64()) for col in columns], TEXT_METRICS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_windows(words: HashedTexts) -> np.ndarray:
    windows = hash_windows(words, REPEAT_WINDOW)
    keys = windows.hashes ^ mix64(windows.owners.astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    window_starts = concat_ranges(words.bounds[:-1], windows.counts)[
        order[np.append(duplicates, duplicates + 1)]
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[window_starts + shift] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.bounds))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()

"""Compare chunk deduplication with a single-pass, in-memory reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, line_dedup
from starmart.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, table


def lines(seed, count):
    return [random_text(1000 * seed + i, 6) for i in range(count)]


def reference_line_dedup(corpus):
    first_occurrence_ends, expected = {}, []
    for doc_id, text in corpus.select("doc_id", "text").orderBy("doc_id").collect():
        doc_lines, removed_indices = (text or "").split("\n"), set()
        content_indices = [i for i, line in enumerate(doc_lines) if split_words(line)]
        for start, last, stop in zip(
            content_indices, content_indices[1:], [*content_indices[2:], len(doc_lines)]
        ):
            chunk = tuple(doc_lines[start : last + 1])
            if first_occurrence_ends.setdefault(chunk, (doc_id, last)) < (
                doc_id,
                start,
            ):
                removed_indices.update(range(start, stop))
        retained_lines = [
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        ]
        expected.append((doc_id, text and "\n".join(retained_lines)))
    return row_multiset(expected)


def run_line_dedup(spark, texts):
    result = remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id")
    return [
        (row.text, row.n_chunks_removed, row.n_lines_removed)
        for row in result.collect()
    ]


def test_job_keeps_first_occurrences(spark, corpus, texts):
    result = jobs.deduplicated_lines(spark, corpus)
    assert row_multiset(result.select("doc_id", "text")) == reference_line_dedup(
        documents(spark, texts)
    )
    assert not result.where("n_chunks_removed > 0").isEmpty()


@pytest.mark.parametrize("colliding", [False, True])
def test_only_byte_identical_chunks_are_duplicates(large, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(line_dedup, "_chunk_hash", lambda _: F.lit(0))
    rng = random.Random(1)
    texts = ["\n".join(rng.choices(["a", "A", "a ", ""], k=30)) for _ in range(30)]
    corpus = documents(large, texts)
    assert row_multiset(
        remove_repeated_chunks(corpus).select("doc_id", "text")
    ) == reference_line_dedup(corpus)


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = lines(0, 60)
    texts = [lines(i, i) + passage + lines(i + 10, 3) for i in range(1, 8)]
    result = remove_repeated_chunks(documents(spark, map("\n".join, texts))).orderBy(
        "doc_id"
    )
    first, *rest = (row.text.split("\n") for row in result.collect())
    assert first == texts[0]
    for before, after in zip(texts[1:], rest):
        assert set(before) - set(after) <= set(passage)
        assert not set(after) & set(passage)


def test_removes_short_duplicate_passages_and_preserves_surrounding_lines(spark):
    texts, expected = [], []
    for seed in range(0, 250, 5):
        passage = lines(seed, 2 + seed // 5 % 5)
        first = "\n".join(lines(seed + 1, 3) + passage + lines(seed + 2, 2))
        prefix = lines(seed + 3, seed % 4)
        suffix = lines(seed + 4, seed % 3)
        texts += [first, "\n".join(prefix + passage + suffix)]
        expected += [(first, 0, 0), ("\n".join(prefix + suffix), 1, len(passage))]
    assert run_line_dedup(spark, texts) == expected


def test_overlapping_duplicates_keep_first_occurrence(spark):
    texts = ["a\na\na\na\na", "a\na\na", "b\nc\nb\nc\nb\nc", "b\nc\nd\na\na"]
    assert run_line_dedup(spark, texts) == [
        ("a\na", 1, 3),
        ("", 1, 3),
        ("b\nc", 1, 4),
        ("d", 2, 4),
    ]


@pytest.mark.parametrize("gap", ["\n\n", "\r\n \t\r\n\r\n"])
def test_removes_duplicate_paragraphs_with_trailing_blank_lines(spark, gap):
    passage = lines(0, 40)
    prefix = lines(1, 3)
    suffix = lines(2, 3)
    full_text = gap.join(passage) + gap
    single_line_overlap = gap.join([*lines(3, 1), passage[7], *lines(4, 1)])
    result = run_line_dedup(
        spark,
        [
            full_text,
            full_text,
            gap.join(prefix + passage + suffix),
            single_line_overlap,
        ],
    )
    assert [text for text, _, _ in result] == [
        full_text,
        "",
        gap.join(prefix + suffix),
        single_line_overlap,
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "a\nb"),
        (None, None, "a\nb"),
        (1, "x", "a\nb"),
        (1, "x", "a\nb"),
    ]
    rows += [(2, None, None), (3, "x", ""), (4, "x", "line"), (5, "x", "line")]
    result = remove_repeated_chunks(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    )
    assert row_multiset(
        result.select("doc_id", "text", "n_lines_removed", "numbers")
    ) == row_multiset(
        (doc_id, "", 2, "mine") if doc_id == 1 else (doc_id, text, 0, "mine")
        for doc_id, _, text in rows
    )
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()

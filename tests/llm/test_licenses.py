"""Test license detection on injected notices. The texts and notice edits are synthetic."""

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.license_templates import NOTICES, Template
from starmart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, row_multiset, table

PHRASES = [
    "MIT license",
    "mit license mit-LICENSE_apache\nlicense mit mit license license",
    "GNU General Public License, or general public",
    "permit license, mit licenses, mit é license, mİt license",
    "mit",
]


def test_baseline_matches_reference_sql(compiled, texts, sql, tmp_path):
    data_dir = write_corpus(tmp_path, texts + PHRASES)
    result = jobs.license_labels(compiled, data_dir)
    assert_matches_sql(
        result.drop("labels", "score"), sql("license_phrase_places"), data_dir
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0


def test_each_notice_matches_only_its_own_label(large):
    texts = [
        f"{random_text(1, 7)}\n{notice.text}.\n{random_text(2, 30)}"
        for notice in NOTICES
    ]
    result = scan_licenses(documents(large, texts), NOTICES).orderBy("doc_id").collect()
    assert [
        [(span.label, span.first_word, span.score) for span in row.spans]
        for row in result
    ] == [[(notice.label, 7, 1.0)] for notice in NOTICES]


def test_edits_shift_alignment_and_lower_score(spark):
    words = [f"w{i}" for i in range(40)]
    cases = [
        (words[:10] + ["added", "twice"] + words[10:], [(0, 41, 40 / 42)]),
        (words[:10] + words[13:25] + ["other"] + words[26:], [(0, 36, 36 / 40)]),
        (["x"] + words + words, [(1, 40, 1.0), (41, 80, 1.0)]),
        (words[:32], [(0, 31, 0.8)]),
        (words[:31], []),
        (words[20:] + words[:20], []),
    ]
    corpus = documents(spark, [" ".join(text) for text, _ in cases])
    result = (
        scan_licenses(corpus, [Template("own", " ".join(words))])
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(span.first_word, span.last_word, span.score) for span in row.spans]
        for row in result
    ] == [spans for _, spans in cases]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "free for all"),
        (1, "a", "free for all"),
        (1, "a", "free for all"),
    ]
    corpus = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (2, None, None), (3, None, "")])
    )
    tied_templates = [Template("b", "free for all"), Template("a", "Free, for all!")]
    result = scan_licenses(corpus, tied_templates).withColumn(
        "spans", F.array_join("spans.label", "")
    )
    assert row_multiset(result) == row_multiset(
        [(None, 3, "a"), (1, 3, "a"), (2, 0, ""), (3, 0, "")]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(corpus, [Template("wordless", "...")])

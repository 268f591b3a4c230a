"""Test the corpus pipeline stages on injected documents, edge cases and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.scratch import stored
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, table

CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(100, 130)}
PASSAGE = "\n".join(random_text(seed, 8) for seed in range(200, 240))
INJECTED_DOCS = {
    20: f"{random_text(20, 400)}\n{PASSAGE}",
    21: f"{PASSAGE}\n{random_text(21, 400)}",
    30: random_text(30, 300),
    31: random_text(30, 300),
    32: random_text(30, 295),
    **{doc_id: f"Home | About\n{random_text(doc_id, 70)}" for doc_id in range(40, 50)},
}


@pytest.fixture(scope="module")
def after(spark):
    rows = [(doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(doc_id, "planted", text) for doc_id, text in INJECTED_DOCS.items()]
    rows += [(doc_id, None, text) for doc_id, text in CLEAN_DOCS.items()]
    rows += [(None, None, random_text(1, 60)), (100, None, CLEAN_DOCS[100])]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, "unused"))
    return results


def collect_texts(df):
    return dict(df.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name].dtypes == after["input"].dtypes
        assert after[name].where("n_chars <> length(text) or kept <> 'mine'").isEmpty()


def test_removes_low_quality_documents_and_boilerplate(after):
    texts = collect_texts(after["quality_rules"])
    assert set(texts) == {None, len(EDGE_CASE_TEXTS) - 1, *INJECTED_DOCS, *CLEAN_DOCS}
    assert texts[40] == random_text(40, 70)


def test_keeps_only_first_occurrence_of_duplicate_passage(after):
    texts = collect_texts(after["line_dedup"])
    assert texts[20] == INJECTED_DOCS[20]
    assert texts[21].endswith(random_text(21, 400)) and texts[21].count("\n") < 15


def test_keeps_one_document_per_cluster_and_preserves_clean_documents(after):
    texts = collect_texts(after["jaccard_join"])
    assert set(collect_texts(after["line_dedup"])) - set(texts) == {31, 32}
    assert CLEAN_DOCS.items() <= texts.items()


def test_source_mix_is_applied_and_fully_encoded(after):
    doc_counts = row_multiset(after["source_mix"].select("doc_id"))
    assert doc_counts[100,] == doc_counts[None,] == doc_counts[20,] == 3
    assert (len(EDGE_CASE_TEXTS) - 1,) not in doc_counts
    encoded = after["sentencepiece"].where("round_trips and n_tokens > 0")
    assert row_multiset(encoded.select("doc_id")) == doc_counts


@pytest.mark.parametrize("name", ["line_dedup", "jaccard_join", "sentencepiece"])
def test_downstream_stages_keep_null_and_empty_texts(spark, name):
    docs = table(
        spark, DOCUMENT_SCHEMA, [(1, None, None), (None, None, ""), (2, "a", "")]
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").count() == 3


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()

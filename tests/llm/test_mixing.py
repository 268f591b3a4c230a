"""Compare source mixing with a sequential weighted fair queue."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.mixing import mix_sources, round_robin_weights
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, explain_plan, table


def test_schedule_matches_fair_queue_truncated_at_budget(large):
    counts = {"hot": 120, "mid": 30, "tiny": 2, "unweighted": 8}
    sources = Counter(counts).elements()
    rows = [(i, source, random_text(i, 1 + i % 9)) for i, source in enumerate(sources)]
    corpus = table(large, DOCUMENT_SCHEMA, rows)
    weights = table(
        large, "source string, weight int", [("hot", 1), ("mid", 1), ("tiny", 5)]
    )
    mix = mix_sources(corpus, weights, budget=700)

    tiny_cap = 3 * sum(
        len(text.split()) for _, source, text in rows if source == "tiny"
    )
    targets = {
        "hot": (700 - tiny_cap) / 2,
        "mid": (700 - tiny_cap) / 2,
        "tiny": tiny_cap,
        "unweighted": 0,
    }
    assert dict(mix.sources.select("source", "target").collect()) == targets

    candidates = corpus.where("source <> 'unweighted'").withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]))
    )
    running_totals, queue = Counter(), []
    shuffle_key = F.expr("xxhash64(0, epoch, doc_id, xxhash64(text))")
    for row in candidates.orderBy("epoch", shuffle_key).collect():
        running_totals[row.source] += (size := len(row.text.split()))
        queue.append(
            (
                running_totals[row.source] / targets[row.source],
                row.doc_id,
                row.epoch,
                size,
            )
        )
    offset, expected = 0, []
    for _, doc_id, epoch, size in sorted(queue):
        if offset + size > 700:
            break
        expected.append((doc_id, epoch, offset))
        offset += size
    assert row_multiset(
        mix.rows().select("doc_id", "epoch", "mix_start")
    ) == row_multiset(expected)


def test_job_assigns_round_robin_weights_and_is_deterministic(
    spark, large, corpus, texts
):
    result = jobs.source_mix(spark, corpus)
    assert "Python" not in explain_plan(result)
    rows = result.collect()
    assert row_multiset(rows) == row_multiset(jobs.source_mix(large, corpus))
    sizes = [len(split_words(text)) for text in texts]
    assert {row.doc_id: row.size for row in rows} == dict(enumerate(sizes))
    # The weights are 1, 2, 3 and 1. Source b hits its cap, so its excess share is redistributed.
    cap = 3 * sum(sizes[::4])
    rate = (sum(sizes) - cap) / 4
    assert cap < 3 * rate
    for source, target in {"B": rate, "a": 2 * rate, "b": cap, None: rate}.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(target)
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(sizes)
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [
        (1, "a", random_text(1, 88)),
        (2, "b", random_text(2, 11)),
        (3, "c", "word"),
    ]
    mix = mix_sources(
        table(spark, DOCUMENT_SCHEMA, rows), round_robin_weights([3, 2, 5])
    )
    assert dict(mix.sources.select("source", "target").collect()) == {
        "a": 64,
        "b": 33,
        "c": 3,
    }


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "x y"),
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (3, "void", ""),
    ]
    mix = mix_sources(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        round_robin_weights([1]),
        budget=6,
    )
    assert row_multiset(mix.report().select("doc_id", "copies")) == row_multiset(
        [(None, 2), (1, 1), (2, 0), (3, 0)]
    )
    assert row_multiset(
        mix.rows().select("doc_id", "epoch", "mix_start", "size")
    ) == row_multiset([(None, 0, 0, "mine"), (1, 0, 2, "mine"), (None, 1, 4, "mine")])


def test_empty_corpus_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), round_robin_weights([1]))
    assert mix.report().isEmpty() and mix.rows().isEmpty()

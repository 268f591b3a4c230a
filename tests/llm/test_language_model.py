"""Compare the stored language model with a pure-Python Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.errors import LocationError
from starmart.llm import jobs
from starmart.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_model,
    score_texts,
    train_model,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_matches_sql, row_multiset, explain_plan, table


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order):
            discount = self.discounts(counts)
            totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discount[min(count, 3)]
            self.levels.insert(0, (counts, discount, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = (
            [" begin"] * (self.order - 1) + split_words(text, lower=True) + [" end"]
        )
        return zip(*(tokens[shift:] for shift in range(self.order)))

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return 0, *estimates
        return 0, *FALLBACK_DISCOUNTS

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.levels[0][0]) + 1)
        counts, discount, totals, backoff_mass = self.levels[len(ngram) - 1]
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        discounted = counts[ngram] - discount[min(counts[ngram], 3)]
        return (
            (discounted + backoff_mass[context] * backoff_prob) / totals[context]
            if totals[context]
            else backoff_prob
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(large, texts, order, tmp_path):
    corpus = documents(large, texts)
    train_model(
        corpus.where("doc_id % 5 > 0"), str(tmp_path), order, shard_bytes=100_000
    )
    scored = score_texts(corpus, load_model(large, str(tmp_path)))
    reference = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5], order
    )
    assert "Exchange" not in explain_plan(scored)
    assert dict(scored.select("doc_id", "score").collect()) == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    )


def test_reference_model_probabilities_sum_to_one(texts):
    reference = ReferenceModel(texts[:50], 3)
    unigrams = [*reference.levels[0][0], (" unknown",)]
    for context in (" begin", " begin"), ("of", "the"), ("never", "seen"):
        assert sum(
            reference.probability(context + unigram) for unigram in unigrams
        ) == pytest.approx(1)


def test_unigram_baseline_matches_reference_sql(spark, texts, sql, tmp_path):
    ids = list(range(len(texts)))
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "held_out": held_out}), tmp_path / "folds.parquet"
    )
    result = jobs.text_likelihood(spark, write_corpus(tmp_path, texts))
    assert_matches_sql(
        result.drop("score", "perplexity"), sql("unigram_scores"), str(tmp_path)
    )


def test_model_outperforms_baseline_on_held_out_documents(compiled, sample):
    held_out = jobs.text_likelihood(compiled, sample).where("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    corpus = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(None, None, None), *[(1, "a", "To be")] * 2])
    )
    model = train_model(corpus, str(tmp_path))
    assert (model.train_tokens, model.vocabulary_size) == (7, 3)
    scored = score_texts(corpus, model).select("doc_id", "n_tokens", "n_known", "size")
    assert row_multiset(scored) == {(None, 1, 1, "mine"): 1, (1, 3, 3, "mine"): 2}
    with pytest.raises(LocationError):
        train_model(corpus, str(tmp_path))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path))
    assert score_texts(documents(spark, []), model).isEmpty()
    scored = score_texts(documents(spark, ["a b"]), model).first()
    assert (scored.n_known, scored.base_score, scored.score, scored.perplexity) == (
        0,
        0,
        0,
        1,
    )

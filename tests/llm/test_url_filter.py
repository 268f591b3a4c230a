"""Test URL rules against reference SQL and the model on held-out hosts. All URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.url_filter import Rule, TrainingConfig, classify_urls, train_url_model
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_matches_sql, row_multiset, explain_plan, table

LABELLED_URL_SCHEMA = "url string, blocked boolean"
MATCHED_URLS = {
    "https://A.Example.NET/en/x?y#z": ("example.net/en/", "allow"),
    "http://example.net/EN/": ("net/", "block"),
    "http://notexample.net/en/": ("net/", "block"),
    "x://net/": ("net/", "block"),
    "://example.com/de/\nb://org/fr/": ("example.com/de/", "block"),
    "http://ÄÖ.org/fr/" + "long/" * 5000: ("org/fr/", "allow"),
}
UNMATCHED_URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://a.net:80/",
    "http://a.net?/",
]


def test_longest_matching_rule_takes_precedence(spark, sample, sql, tmp_path):
    urls = [
        *MATCHED_URLS,
        *UNMATCHED_URLS,
        *pq.read_table(f"{sample}/pages.parquet")["url"].to_pylist(),
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    result = jobs.url_verdicts(spark, str(tmp_path))
    assert "Python" not in explain_plan(result) and "Exchange" not in explain_plan(
        result
    )
    matches = result.drop("verdict", "block_chance")
    assert_matches_sql(matches, sql("url_rule_matches"), str(tmp_path))
    rows = result.orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in rows[: len(MATCHED_URLS)]] == list(
        MATCHED_URLS.values()
    )
    assert all(
        (row.verdict == "block") == (row.block_chance > 0.5)
        for row in rows
        if not row.rule
    )


def test_model_generalizes_to_unseen_hosts(compiled):
    rng = random.Random(1)

    def make_example(i):
        patterns = [
            ("casino", "a"),
            ("news", "cheap-pills"),
            ("news", "a"),
            ("wiki", "casino"),
        ]
        host, path = rng.choice(patterns)
        url = f"http://{random_text(i, 1)}{host}{i}.example/{path}/{i}"
        return url, host == "casino" or path == "cheap-pills"

    model = train_url_model(
        table(compiled, LABELLED_URL_SCHEMA, map(make_example, range(400))),
        TrainingConfig(max_examples=300),
    )
    classified = classify_urls(
        table(compiled, LABELLED_URL_SCHEMA, map(make_example, range(400, 600))),
        [],
        model,
    )
    assert (
        classified.agg(F.avg(F.expr("int((verdict = 'block') = blocked)"))).first()[0]
        >= 0.98
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    urls = with_conflicting_columns(
        table(
            spark, LABELLED_URL_SCHEMA, [(None, True), (None, True), ("a://b/c", None)]
        )
    )
    tied_rules = [Rule("allow", "b", "/"), Rule("block", "b", "/")]
    classified = classify_urls(urls, tied_rules, train_url_model(urls), threshold=0.9)
    assert classified.first().block_chance == pytest.approx(2 / 3)
    assert row_multiset(
        classified.select("host", "path", "rule", "verdict", "label")
    ) == {
        ("", "", None, "allow", "mine"): 2,
        ("b", "/c", "b/", "block", "mine"): 1,
    }


def test_model_trained_on_empty_input_blocks_nothing(spark):
    model = train_url_model(table(spark, LABELLED_URL_SCHEMA, []))
    assert classify_urls(table(spark, LABELLED_URL_SCHEMA, []), [], model).isEmpty()
    classified = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, [("a://b", None)]), [], model
    )
    assert classified.first().verdict == "allow"

"""Test quality rules on synthetic hosts and compare their metrics with reference SQL."""

from starmart.llm import jobs
from starmart.llm.quality import TEXT_METRICS, QualityRules, apply_quality_rules
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, row_multiset, table


def test_metrics_match_reference_sql(spark, corpus, sql):
    result = jobs.quality_verdicts(spark, corpus)
    metrics = result.select("doc_id", *TEXT_METRICS, "base_failed")
    assert_matches_sql(metrics, sql("quality_measures"), corpus)
    assert result.where("kept = (base_failed or depleted)").isEmpty()


def test_removes_lines_only_on_hosts_where_they_are_boilerplate(large):
    footers = [
        "Page 1 of 9",
        "page 2 of 9!",
        "PAGE  3 OF 9",
        " Page 4, of 9\r",
        "Page 5 of 9",
    ]
    bodies = [random_text(i, 60) for i in range(9)]
    rows = [
        (i, None, f"{footer}\n{bodies[i]}\n\n{footer}")
        for i, footer in enumerate(footers)
    ]
    rows += [
        (i, "other", f"{bodies[i]}\n{footers[0]}\n{footers[0]}") for i in range(5, 9)
    ]
    result = apply_quality_rules(table(large, DOCUMENT_SCHEMA, rows))
    assert row_multiset(
        result.select("text", "n_lines_removed", "n_words_removed", "kept")
    ) == row_multiset(
        [(f"{body}\n", 2, 8, True) for body in bodies[:5]]
        + [(text, 0, 0, True) for _, _, text in rows[5:]]
    )


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    menu = random_text(1, 60)
    duplicate_text = random_text(2, 60)
    body_word_counts = [1, 59, 60, 61, 200]
    texts = [
        f"{menu}\n{random_text(10 + count, count)}" for count in body_word_counts
    ] + [duplicate_text] * 30
    result = apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept for row in result] == [False, False] + [True] * 33
    assert not any(row.base_failed for row in result)
    assert {row.text for row in result[5:]} == {duplicate_text}


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    footers = ["ten"] * 10 + ["eleven"] * 11 + [""] * 79
    texts = [f"{random_text(i, 5)}\n{footer}" for i, footer in enumerate(footers)]

    def get_stripped_documents(rules):
        result = apply_quality_rules(documents(spark, texts), rules=rules)
        return result.where("n_lines_removed > 0")

    assert get_stripped_documents(QualityRules(max_host_share=0.1)).count() == 11
    assert (
        get_stripped_documents(
            QualityRules(max_host_share=0.5, never_allowed=9)
        ).count()
        == 21
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(None, None, f"menu\n{word}") for word in "abcde"] + [
        (1, None, "menu\nf")
    ] * 2
    rows += [(2, None, None), (3, None, "")]
    result = apply_quality_rules(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    )
    assert row_multiset(
        result.select("text", "n_words_removed", "kept", "host")
    ) == row_multiset(
        [(text, 1, False, "mine") for text in "abcdeff"]
        + [(None, 0, False, "mine"), ("", 0, False, "mine")]
    )
    assert apply_quality_rules(documents(spark, [])).isEmpty()

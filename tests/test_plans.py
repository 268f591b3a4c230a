"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest

from starmart.errors import LocationError
from starmart.operators.facts import look_up_surrogate_key
from starmart.plans.catalog import discover_jobs
from starmart.scratch import materialize, new_scratch_dir
from starmart.sources.warehouse import Warehouse
from tests.support import explain_plan, session_with

JOBS = discover_jobs()


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_query_scans_only_referenced_tables_and_columns(large, awkward):
    plan = explain_plan(JOBS["evaluate_measures"](large, awkward))
    assert get_scanned_tables(plan) == ["order_items", "products", "shop_orders"]
    assert "ReadSchema: struct<product_id:bigint,category_id:bigint>" in plan
    assert "line_note" not in plan
    assert "EqualTo(order_status,4)" in plan


def test_per_order_aggregation_and_join_share_one_shuffle(large, awkward):
    plan = explain_plan(JOBS["report_subtotals"](large, awkward))
    assert re.search(r"Keys \[1\]: \[sales__order_id#\d+L\]", plan)
    assert plan.count("hashpartitioning(sales__order_id") == 1


@pytest.mark.parametrize("name", ["report_cube", "prior_period", "same_day_last_year"])
def test_totals_and_period_comparisons_scan_order_items_once(large, awkward, name):
    assert (
        get_scanned_tables(explain_plan(JOBS[name](large, awkward))).count(
            "order_items"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name, writer",
    [("reload_periods", "replace_partitions"), ("refresh_sales_summary", "upsert")],
)
def test_partial_reload_pushes_down_order_id_range(
    spark, awkward, monkeypatch, name, writer
):
    plans = []
    monkeypatch.setattr(
        Warehouse, writer, lambda _, table, df, *__: plans.append(explain_plan(df))
    )
    JOBS[name](spark, awkward)
    [pushed_filters] = re.findall(
        r"order_items\.parquet\]\nPushedFilters: (.*)", plans[0]
    )
    assert (
        "GreaterThanOrEqual(order_id" in pushed_filters
        and "LessThanOrEqual(order_id" in pushed_filters
    )


def test_dimension_lookup_uses_skew_join_for_hot_key(compiled):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    spark = session_with(compiled, skew_conf)
    hot_key_expr = "if(id % 3 = 0, 0, id) AS hot"
    lines_df = spark.range(90_000, numPartitions=8).selectExpr(hot_key_expr, "rand(1)")
    joined_df = look_up_surrogate_key(
        lines_df, "hot", spark.range(9000).selectExpr("id", "id AS key"), "id", "key"
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in explain_plan(joined_df)


def test_intermediate_results_use_reliable_checkpoints(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
    assert new_scratch_dir(spark, "work").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_scratch_dir_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(LocationError):
        new_scratch_dir(spark, "work")

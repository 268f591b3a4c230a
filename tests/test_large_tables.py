"""Tests that large-table query plans give the same results with less task memory or shuffle."""

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.loading import comparison
from starmart.loading.incremental import IncrementalFact
from starmart.model.evaluation import evaluate
from starmart.model.measures import average, distinct_count, equals, minimum, total
from starmart.operators.key_filter import KeyBloomFilter
from starmart.operators.sizing import TableSize
from starmart.plans.catalog import discover_jobs, get_reference_sql
from starmart.plans.common import open_model
from starmart.retail.staging import with_staging_tables
from starmart.retail.star import PLAIN_PRODUCT, build_returns_star, build_sales_star
from starmart.scratch import materialize
from starmart.session import TASK_ROWS
from starmart.sources.backup import BackupTarget
from starmart.sources.files import FileSource
from starmart.sources.warehouse import Warehouse
from tests.support import (
    NO_CODEGEN_CONF,
    assert_matches_sql,
    row_multiset,
    explain_plan,
    session_with,
    table,
)

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def sized(compiled):
    """Return a session that treats tables with a few hundred rows as large."""
    conf = {TASK_ROWS: "90", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    return session_with(compiled, NO_CODEGEN_CONF | conf)


@pytest.fixture(scope="module")
def even(awkward, tmp_path_factory):
    """Copy the edge-case dataset, assigning lines to orders round-robin to remove key skew."""
    folder = shutil.copytree(
        awkward, tmp_path_factory.mktemp("even"), dirs_exist_ok=True
    )
    order_items = pq.read_table(folder / "order_items.parquet")
    order_ids = order_items["order_id"].unique()
    balanced_ids = order_ids.take([i % len(order_ids) for i in range(len(order_items))])
    pq.write_table(
        order_items.set_column(0, "order_id", balanced_ids),
        folder / "order_items.parquet",
    )
    return str(folder)


def verify_job_and_get_plan(spark, folder, job_name, *job_args) -> str:
    """Assert that the job's result matches its reference SQL and return its query plan."""
    result_df = JOBS[job_name](spark, folder, *job_args)
    plan = explain_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(JOBS[job_name]), folder)
    return plan


def get_repartition_keys(plan: str) -> list[str]:
    """Return the first key of each REPARTITION_BY_NUM shuffle, which AQE will not coalesce."""
    return re.findall(r"hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", plan)


def test_repartitioning_requires_large_table_and_unskewed_key(sized):
    df = sized.range(900).selectExpr("id", "if(id % 3 = 0, null, id) AS hot")
    size = TableSize(df)
    assert (size.tasks, size.splits_by("id"), size.splits_by("hot")) == (
        10,
        True,
        False,
    )
    assert not TableSize(sized.range(300)).splits_by("id")


def test_per_tag_and_total_order_counts_repartition_by_order_id(sized, even):
    plan = verify_job_and_get_plan(sized, even, "many_to_many_sales")
    assert get_repartition_keys(plan) == ["sales__order_id"] * 2


def test_skewed_order_key_keeps_partial_aggregation_before_shuffle(sized, awkward):
    assert (
        get_repartition_keys(
            verify_job_and_get_plan(sized, awkward, "many_to_many_sales")
        )
        == []
    )


def test_bloom_filter_splits_matching_and_non_matching_rows(spark):
    bloom_filter = KeyBloomFilter(
        table(spark, "id bigint", [(None,), (-3,), (7,), (7,)])
    )
    df = table(spark, "id int", [(key,) for key in (None, -3, 7, 7, 8, 9)])
    assert row_multiset(bloom_filter.passed(df, "id")) == row_multiset(
        [(None,), (-3,), (7,), (7,)]
    )
    assert row_multiset(bloom_filter.refused(df, "id")) == row_multiset([(8,), (9,)])


@pytest.fixture(scope="module")
def audited(tmp_path_factory):
    """Return a shared warehouse directory, loaded by the first audit and unchanged afterwards."""
    return str(tmp_path_factory.mktemp("audited"))


@pytest.fixture
def paired(monkeypatch):
    """Capture the stored rows passed to `compare_rows`, which shuffles them for comparison."""
    captured = []
    original_compare = comparison.compare_rows
    monkeypatch.setattr(
        comparison,
        "compare_rows",
        lambda a, b: captured.append(b) or original_compare(a, b),
    )
    return captured


def test_cube_reuses_one_repartition_for_join_and_order_count(sized, even):
    plan = verify_job_and_get_plan(sized, even, "report_cube")
    assert get_repartition_keys(plan) == ["sales__order_id"]
    assert not re.search(r"hashpartitioning\(.*_value_", plan)


def test_reload_derives_amounts_and_date_keys_after_final_shuffle(sized, awkward):
    source = FileSource(sized, awkward)
    star = build_sales_star(PLAIN_PRODUCT, [], order_fact=True)
    star_tables = star.build(source)
    for fact, derived_column in zip(
        star.facts, ("order_date_key#", "net#"), strict=True
    ):
        plan = explain_plan(fact.build_periods(source, star_tables, [None]))
        [shuffle_input] = re.findall(r"Input (.*)\nArguments: .*REBALANCE", plan)
        assert derived_column not in shuffle_input


def test_incremental_load_filters_out_loaded_lines_within_new_key_range(
    sized, tmp_path, monkeypatch
):
    captured = []
    original_passed = KeyBloomFilter.passed
    monkeypatch.setattr(
        KeyBloomFilter,
        "passed",
        lambda *args: captured.append(original_passed(*args)) or captured[-1],
    )
    warehouse = Warehouse.create(
        FileSource(sized, str(tmp_path / "in")), str(tmp_path / "out")
    )
    fact = IncrementalFact(warehouse, "lines", "id", "recorded_at")
    lines_df = sized.range(500)
    recorded_at_expr = (
        "make_timestamp_ntz(2024, 1, if(id IN (0, 499), 2, 1), 0, 0, 0) AS recorded_at"
    )
    headers_df = sized.range(500).selectExpr("id", recorded_at_expr)
    fact.load(headers_df.where("day(recorded_at) = 1"), lines_df)
    fact.load(headers_df, lines_df)
    assert [row_multiset(df.select("id")) for df in captured] == [
        row_multiset([(0,), (499,)])
    ]
    assert row_multiset(warehouse["lines"].groupBy("load_no").count()) == row_multiset(
        [(1, 498), (2, 2)]
    )


def test_top_n_sums_and_totals_repartition_by_order_and_store(sized, even):
    verify_job_and_get_plan(sized, even, "report_top_n")
    group_by = ["orders.store_id", "sales.product_id"]
    totals_df = evaluate(open_model(sized, even), ["units"], group_by, levels=range(4))
    assert get_repartition_keys(explain_plan(totals_df)) == [
        "sales__order_id",
        "store_id",
    ]


def test_top_values_repartition_by_value_for_counting_and_ranking(sized, awkward):
    plan = verify_job_and_get_plan(sized, awkward, "profile_top_values")
    partition_keys = re.findall(
        r"hashpartitioning\(column_no#\d+, (\w+)#.*REPARTITION_BY_NUM", plan
    )
    assert set(partition_keys) == {"value", "value_text"}


def get_compression_codecs(folder) -> set[str]:
    metadata = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        meta.row_group(0).column(0).compression for meta in metadata if meta.num_rows
    }


@pytest.fixture
def numbers(spark, tmp_path):
    warehouse = Warehouse.create(
        FileSource(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    warehouse.overwrite(
        "numbers", spark.range(9).selectExpr("id", "id % 2 AS part"), ["part"]
    )
    return warehouse


def test_warehouse_tables_use_zstd_compression(numbers, tmp_path):
    assert numbers["numbers"].count() == 9
    assert get_compression_codecs(tmp_path / "out") == {"ZSTD"}


def test_returns_staging_semi_joins_lines_before_shuffle(sized, awkward):
    plan = explain_plan(with_staging_tables(FileSource(sized, awkward))["returns"])
    assert re.search(
        r"HashAggregate.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi", plan
    )


def test_matrix_uses_repartitioned_hash_join_for_orders(sized, even):
    plan = verify_job_and_get_plan(sized, even, "report_matrix")
    assert get_repartition_keys(plan) == ["sales__order_id"]
    assert re.search(r"ShuffledHashJoin\s+Left keys \[1\]: \[sales__order_id", plan)


def test_subtotals_aggregate_lines_with_one_shuffle_by_order_id(sized, even):
    plan = verify_job_and_get_plan(sized, even, "report_subtotals")
    assert get_repartition_keys(plan) == ["sales__order_id"]
    assert plan.count("hashpartitioning(sales__order_id") == 1


def test_backups_use_zstd_compression(spark, numbers, tmp_path):
    backup = BackupTarget(spark, str(tmp_path / "backup")).write(numbers, "Numbers")
    assert row_multiset(backup["numbers"]) == row_multiset(numbers["numbers"])
    assert get_compression_codecs(tmp_path / "backup") == {"ZSTD"}


def test_returns_fact_finds_every_sale_after_semi_join_filter(sized, awkward):
    assert "BroadcastHashJoin LeftSemi" in verify_job_and_get_plan(
        sized, awkward, "build_returns_fact"
    )


@pytest.fixture(scope="module")
def catalogue(even, tmp_path_factory):
    """Copy the `even` dataset, adding unsold products so the products table spans three tasks."""
    folder = shutil.copytree(
        even, tmp_path_factory.mktemp("catalogue"), dirs_exist_ok=True
    )
    products = pq.read_table(folder / "products.parquet")
    new_ids = pa.array(range(50_000 + len(products), 50_270))
    unsold = products.take([0] * len(new_ids)).set_column(0, "product_id", new_ids)
    pq.write_table(pa.concat_tables([products, unsold]), folder / "products.parquet")
    return str(folder)


def test_cube_hash_joins_medium_table_without_sorting(sized, catalogue):
    plan = verify_job_and_get_plan(sized, catalogue, "report_cube")
    assert re.search(r"ShuffledHashJoin\s+Left keys \[1\]: \[sales__product_id", plan)
    assert "Sort" not in plan


def test_matrix_joins_shuffle_one_value_column_for_all_cells(sized, catalogue):
    plan = verify_job_and_get_plan(sized, catalogue, "report_matrix")
    shuffle_inputs = re.findall(
        r"Input (.*)\nArguments: hashpartitioning\(sales__", plan
    )
    assert [columns.count("_value_") for columns in shuffle_inputs] == [1, 1]
    assert "Sort" not in plan


@pytest.fixture(scope="module")
def crowd(even, tmp_path_factory):
    """Copy `even` with more customer IDs than fit in one task, including a hot key and null."""
    folder = shutil.copytree(even, tmp_path_factory.mktemp("crowd"), dirs_exist_ok=True)
    orders = pq.read_table(folder / "shop_orders.parquet")
    customer_ids = pa.array(
        [(None, 7, i % 151, i % 151)[i % 4] for i in range(len(orders))]
    )
    pq.write_table(
        orders.set_column(1, "customer_id", customer_ids),
        folder / "shop_orders.parquet",
    )
    return str(folder)


def test_subtotals_repartition_distinct_customers_without_shuffling_expanded_rows(
    sized, crowd
):
    plan = verify_job_and_get_plan(sized, crowd, "report_subtotals")
    assert get_repartition_keys(plan) == ["sales__order_id", "_value_2"]
    assert not re.search(r"hashpartitioning\(.*(total_level|_recounted).*_value_", plan)


@pytest.mark.parametrize(
    "others",
    [
        {},
        {
            "prices": total("sales.list_price"),
            "cheapest": minimum("sales.list_price"),
            "usual": average("sales.quantity"),
        },
    ],
)
def test_partitioned_distinct_count_preserves_totals_and_types(
    spark, sized, crowd, others
):
    buyer_count = distinct_count("orders.customer_id", "sales").only(
        equals("orders.order_status", 4)
    )
    group_by = ["orders.store_id", "products.brand_id"]
    baseline_df, partitioned_df = (
        evaluate(
            open_model(session, crowd),
            {"buyers": buyer_count, **others},
            group_by,
            levels=range(4),
        )
        for session in (spark, sized)
    )
    assert "_value_0" in get_repartition_keys(explain_plan(partitioned_df))
    assert (partitioned_df.dtypes, row_multiset(partitioned_df)) == (
        baseline_df.dtypes,
        row_multiset(baseline_df),
    )


def test_returns_fact_sales_lookup_repartitions_by_order_id(sized, even):
    assert get_repartition_keys(
        verify_job_and_get_plan(sized, even, "build_returns_fact")
    ) == ["order_id"]


def test_orders_without_returns_are_filtered_before_first_shuffle(sized, awkward):
    plan = verify_job_and_get_plan(sized, awkward, "build_returns_fact")
    scan_to_exchange = re.search(r"shop_orders\.parquet.*?\) Exchange", plan, re.DOTALL)
    assert "Join type: LeftSemi" in scan_to_exchange.group()


def test_prefiltering_materialized_orders_preserves_returns_fact(spark, sized, awkward):
    star = build_returns_star()
    [fact] = star.facts
    source = with_staging_tables(FileSource(spark, awkward))
    orders_fact = fact.header.fact
    baseline_df = star.build(source)[fact.name]
    source = with_staging_tables(FileSource(sized, awkward))
    star_tables = star.build(source)
    prefiltered_df = fact.build(
        source,
        {
            **star_tables,
            orders_fact.name: materialize(orders_fact.build(source, star_tables)),
        },
    )
    assert explain_plan(prefiltered_df).count("Join type: LeftSemi") == 2
    assert row_multiset(prefiltered_df) == row_multiset(baseline_df)

"""Tests for jobs with no plain SQL equivalent, using brute-force results or error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmart.plans.loads.dimensions import match_duplicate_customers
from starmart.plans.predictions.estimates import (
    approx_distinct_customers,
    approx_sales_quantiles,
)
from starmart.plans.profiles.content import (
    JOIN_COLUMNS,
    approx_hot_keys,
    approx_profile_columns,
)
from starmart.plans.profiles.structure import discover_composite_keys
from starmart.profiling import dictionaries, discovery, keys, sketches, values
from starmart.profiling.columns import ColumnSet
from starmart.retail.source import ALL_TABLES
from tests.support import row_multiset, run_sql, table


@pytest.fixture
def spark(compiled):
    """Use the codegen-enabled session, which is faster on the sample tables these tests read."""
    return compiled


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet")


def fetch_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_minimal_keys_match_brute_force_search(spark, folder):
    expected = []
    for name in ("staff", "order_items", "customer_updates", "stock_counts"):
        columns = read(folder, name).to_pydict()
        distinct_count, minimal_keys = len(set(zip(*columns.values()))), []
        for key in (
            cols
            for size in range(len(columns))
            for cols in combinations(columns, size + 1)
        ):
            is_minimal = not any(
                set(known_key) <= set(key) for known_key in minimal_keys
            )
            if is_minimal and len(set(zip(*map(columns.get, key)))) == distinct_count:
                minimal_keys.append(key)
        for key in minimal_keys:
            expected.append(
                (
                    name,
                    ",".join(key),
                    len(key),
                    any(None in columns[col] for col in key),
                )
            )
    assert row_multiset(discover_composite_keys(spark, folder)) == row_multiset(
        expected
    )


def test_prescreened_candidate_keys_are_validated_on_all_rows(
    spark, awkward, monkeypatch
):
    expected = row_multiset(discover_composite_keys(spark, awkward))
    monkeypatch.setattr(discovery, "SCREENED_ROWS", 20)
    assert row_multiset(discover_composite_keys(spark, awkward)) == expected


def test_key_discovery_handles_duplicates_nulls_and_empty_tables(spark):
    tables = {
        "copies": table(spark, "a int, b int", [(1, None)] * 3),
        "grid": table(spark, "a int, b int", [(0, 0), (0, None), (None, 0)]),
        "nothing": table(spark, "a int", []),
    }
    assert row_multiset(discovery.find_minimal_keys(tables)) == row_multiset(
        [("copies", "a", 1, False), ("copies", "b", 1, True), ("grid", "a,b", 2, True)]
    )


def test_duplicate_customer_clusters_match_connected_components(spark, folder):
    clusters, customer_by_match_key = {}, {}
    for row in read(folder, "shop_customers").to_pylist():
        email = (row["email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        customer_id = row["customer_id"]
        clusters[customer_id] = {customer_id}
        for match_key in [email] * ("@" in email) + [phone] * (len(phone) >= 7):
            merged = (
                clusters[customer_id]
                | clusters[customer_by_match_key.setdefault(match_key, customer_id)]
            )
            clusters.update(dict.fromkeys(merged, merged))
    assert row_multiset(match_duplicate_customers(spark, folder)) == row_multiset(
        (customer, min(cluster), len(cluster)) for customer, cluster in clusters.items()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in approx_profile_columns(spark, folder).collect()
    }
    for name in ALL_TABLES:
        arrow_table = read(folder, name)
        for column in arrow_table.column_names:
            non_null_count, estimate = estimates.pop((name, column))
            assert non_null_count == pc.count(arrow_table[column]).as_py()
            assert is_close(estimate, pc.count_distinct(arrow_table[column]).as_py())
    assert not estimates


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, folder):
    hot_key_rows = approx_hot_keys(spark, folder).collect()
    for name, column in (
        (name, col) for name, columns in JOIN_COLUMNS.items() for col in columns
    ):
        counts = Counter(read(folder, name)[column].drop_null().to_pylist())
        non_null_count = counts.total()
        hot_keys = {
            row.key_value: row for row in hot_key_rows if row[:2] == (name, column)
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * non_null_count
        } <= set(hot_keys)
        for value, row in hot_keys.items():
            assert (
                row.column_rows == non_null_count
                and counts[value] >= 0.005 * non_null_count
            )
            assert abs(row.approx_rows - counts[value]) <= 0.005 * non_null_count


def test_merged_customer_sketches_are_within_five_percent(spark, folder):
    exact_rows = fetch_rows(
        """SELECT grouping(store_id, year), store_id, year, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, year(order_date) AS year FROM shop_orders)
           WHERE customer_id IS NOT NULL AND year IS NOT NULL GROUP BY CUBE (store_id, year)""",
        folder,
    )
    estimates = {
        row[:4]: row[4] for row in approx_distinct_customers(spark, folder).collect()
    }
    assert set(estimates) == {row[:4] for row in exact_rows}
    assert all(is_close(estimates[row[:4]], row[4]) for row in exact_rows)


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    net_by_category = defaultdict(list)
    for category, net in fetch_rows(
        """SELECT category_id,
                  coalesce(quantity::DECIMAL(20, 0) * i.list_price * (1 - coalesce(discount, 0)), 0)
           FROM order_items i LEFT JOIN products USING (product_id) ORDER BY 2""",
        folder,
    ):
        net_by_category[category].append(net)
    for category, count, *quantiles in approx_sales_quantiles(spark, folder).collect():
        sorted_amounts = net_by_category.pop(category)
        assert count == len(sorted_amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            assert value in sorted_amounts
            assert bisect_right(sorted_amounts, value) >= (probability - 0.01) * count
            assert bisect_left(sorted_amounts, value) <= (probability + 0.01) * count
    assert not net_by_category


def test_low_cardinality_detection_is_exact_at_threshold(spark):
    df = spark.range(5000).selectExpr(
        "*", "id % 50 AS at", "id % 51 AS above", "int(NULL) AS no"
    )
    result = dictionaries.find_low_cardinality_columns(ColumnSet.of({"t": df}), 50)
    assert row_multiset(result) == row_multiset([("t", "at", 50), ("t", "no", 0)])


@pytest.mark.parametrize(
    "profile",
    [
        keys.describe_structure,
        values.missing_values,
        values.column_statistics,
        sketches.approximate_distinct,
        dictionaries.column_roles,
    ],
)
def test_profilers_accept_any_column_name_and_type(spark, profile):
    df = spark.range(3).selectExpr(
        "id AS `a.b`",
        "string(id) AS `it's ``odd```",
        "array(id) AS list",
        "map(id, id) AS lookup",
        "float(id) AS value",
        "timestamp_seconds(id) AS moment",
        "id > 0 AS flag",
        "binary(string(id)) AS bytes",
    )
    assert row_multiset(
        profile({"o'dd": df}).select("table_name", "column_name")
    ) == row_multiset(("o'dd", name) for name in df.columns)

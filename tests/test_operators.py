"""Test generic operators against brute-force results, forcing large-data code paths on small inputs."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.analytics.baskets import frequent_pairs
from starmart.operators.allocation import allocate
from starmart.operators.cleaning import check_rules, split_valid_and_rejected
from starmart.operators.hierarchy import flatten_hierarchy, subtree_totals
from starmart.operators.matching import match_records
from starmart.operators.ranking import top_n_per_group
from starmart.operators.windows import (
    GroupWindows,
    SlicedWindows,
    add_row_numbers,
    apply_group_windows,
)
from tests.support import row_multiset, table


def test_row_numbers_are_independent_of_partitioning(large):
    ids = [*random.Random(1).sample(range(-500, 10**12), 200), -(2**63), 2**63 - 1]
    df = table(large, "id bigint", [(row_id,) for row_id in ids])
    expected = row_multiset(
        (row_id, row_number) for row_number, row_id in enumerate(sorted(ids), start=7)
    )
    for partitioned_df in (df.coalesce(1), df.repartition(9)):
        assert (
            row_multiset(add_row_numbers(partitioned_df, ["id"], "place", start=7))
            == expected
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_group_windows(large, keys):
    rng = random.Random(2)
    groups = [1, 1, 1, None, 2, 3]
    values = [None, -1, 5]
    rows = [(rng.choice(groups), time, rng.choice(values)) for time in range(120)]
    df = table(large, "key int, time int, value int", rows)

    def compute_aggregates(windows):
        running_df = windows.running(
            df, [F.desc("time")], {"so_far": F.col("value")}, {"before": F.col("value")}
        )
        return row_multiset(windows.totals(running_df, whole=F.sum("value")))

    assert compute_aggregates(SlicedWindows(keys)) == compute_aggregates(
        GroupWindows(keys)
    )


def test_only_skewed_groups_use_sliced_windows(large):
    df = table(large, "key int", [(None,)] * 5 + [(1,)] * 4 + [(2,)] * 3)

    def flag_sliced(groups_df, windows):
        return groups_df.withColumn("sliced", F.lit(isinstance(windows, SlicedWindows)))

    assert row_multiset(apply_group_windows(df, ["key"], flag_sliced)) == {
        (None, True): 5,
        (1, True): 4,
        (2, False): 3,
    }


def test_allocation_matches_largest_remainder_method(large):
    rng = random.Random(3)
    rows, expected = [], []
    for group in range(40):
        cents = rng.choice([0, 1, 100, -701, 9_999_999_999])
        weights = rng.choices([-5, 0, 0, 1, 1, 7, 10**21], k=rng.choice([1, 2, 3, 17]))
        effective_weights = (
            [max(w, 0) for w in weights] if max(weights) > 0 else [1] * len(weights)
        )
        exact_shares = [
            Fraction(cents * w, sum(effective_weights)) for w in effective_weights
        ]
        remaining_cents = cents - sum(map(math.floor, exact_shares))
        rounded_up = sorted(
            range(len(exact_shares)), key=lambda i: (-(exact_shares[i] % 1), i)
        )[:remaining_cents]
        for i, weight in enumerate(weights):
            rows.append((group, i, Decimal(cents) / 100, Decimal(weight) / 10000))
            expected.append(
                (
                    group,
                    i,
                    Decimal(math.floor(exact_shares[i]) + (i in rounded_up)) / 100,
                )
            )
    df = table(
        large, "key int, row int, total decimal(10,2), weight decimal(38,4)", rows
    )
    shares_df = allocate(
        df, ["key"], total="total", weight="weight", ties=["row"], share="share"
    )
    assert row_multiset(shares_df.select("key", "row", "share")) == row_multiset(
        expected
    )


def generate_cyclic_parent_map(seed):
    """Return a child-to-parent map with a long chain, a long cycle with a tail, and random edges.

    The random edges create additional chains and cycles.
    """
    rng = random.Random(seed)
    ids = rng.sample(range(1000), 170)
    parents = {node: rng.choice([*ids[100:], None, None, 5000]) for node in ids}
    parents |= {ids[0]: None, **dict(zip(ids[1:40], ids))}
    return parents | {ids[40]: ids[76], **dict(zip(ids[41:100], ids[40:]))}


def get_ancestor_chain(parents, node):
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


@pytest.mark.parametrize(
    "parents", [generate_cyclic_parent_map(1), {i: (i + 1) % 19 for i in range(19)}]
)
def test_hierarchy_operators_handle_arbitrary_depth_and_cycles(large, parents):
    nodes_df = table(large, "id bigint, parent bigint", parents.items())
    expected_rows, subtrees = [], defaultdict(list)
    for node in parents:
        chain = get_ancestor_chain(parents, node)
        for ancestor in chain:
            subtrees[ancestor].append(node)
        child_count = sum(parents[other] == node != other for other in parents)
        if parents[chain[-1]] in parents:
            expected_rows.append((node, "cycle", None, None, None, child_count))
        else:
            status = "ok" if parents[chain[-1]] is None else "orphan"
            path = "|".join(map(str, reversed(chain)))
            expected_rows.append(
                (node, status, chain[-1], len(chain) - 1, path, child_count)
            )

    assert row_multiset(flatten_hierarchy(nodes_df, "id", "parent")) == row_multiset(
        expected_rows
    )
    totals_df = subtree_totals(
        nodes_df, "id", "parent", {"size": F.lit(1), "ids": F.col("id")}
    )
    assert row_multiset(totals_df) == row_multiset(
        (root, len(nodes), sum(nodes)) for root, nodes in subtrees.items()
    )


def test_record_matching_handles_transitive_chains_and_skewed_identifiers(large):
    ids = random.Random(4).sample(range(10**6), 420)
    chained_rows = [
        (record_id, f"a{i // 2}", f"b{(i + 1) // 2}")
        for i, record_id in enumerate(ids[:200])
    ]
    shared_phone_rows = [(record_id, None, "club") for record_id in ids[200:400]]
    # Values only match within the same identifier type, so an email never matches a phone.
    unmatched_rows = [
        (ids[400], "club", None),
        *((record_id, None, None) for record_id in ids[401:]),
    ]
    df = table(
        large,
        "id bigint, email string, phone string",
        [*chained_rows, *shared_phone_rows, *unmatched_rows],
    )
    expected_groups = [
        ids[:200],
        ids[200:400],
        *([record_id] for record_id in ids[400:]),
    ]
    assert row_multiset(
        match_records(df, "id", [F.col("email"), F.col("phone")])
    ) == row_multiset(
        (record_id, min(group), len(group))
        for group in expected_groups
        for record_id in group
    )


@pytest.mark.parametrize("min_baskets, block_size", [(3, 4), (1, 4), (3, 256)])
def test_frequent_pair_counts_are_exact_for_small_and_large_baskets(
    large, min_baskets, block_size
):
    rng = random.Random(5)
    baskets = [
        set(rng.choices(range(40), k=rng.choice([1, 3, 3, 4, 9, 45])))
        for _ in range(30)
    ]
    lines = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, *items, None]
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    df = table(large, "receipt int, article int", lines)
    pairs_df = frequent_pairs(df, "receipt", "article", min_baskets, block_size)
    assert row_multiset(
        pairs_df.select("item_a", "item_b", "pair_baskets")
    ) == row_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_frequent_pairs_avoids_pair_explosion_for_oversized_baskets(spark):
    # Enumerating every pair in the two oversized baskets would produce ten billion rows.
    items_df = spark.range(100_000).selectExpr("id AS item")
    lines_df = items_df.selectExpr(
        "explode(array(-1, -2, item div 2)) AS basket", "item"
    )
    pairs_df = frequent_pairs(lines_df, "basket", "item", 3)
    assert row_multiset(
        pairs_df.groupBy(F.expr("item_b - item_a"), "pair_baskets").count()
    ) == row_multiset([(1, 3, 50_000)])


def test_top_n_per_group_keeps_ties_and_leaves_rank_gaps(large):
    df = table(
        large,
        "key int, value int",
        [(None, value) for value in (9, 9, 7, 7, 7, 5)] + [(1, 0)],
    )
    assert row_multiset(top_n_per_group(df, ["key"], "value", 3)) == {
        (None, 9, 1): 2,
        (None, 7, 3): 3,
        (1, 0, 1): 1,
    }


def test_validation_treats_null_as_failure_and_preserves_all_rows(spark):
    df = table(spark, "value int", [(2,), (2,), (3,), (None,)])
    rules = {"even": F.col("value") % 2 == 0, "positive": F.col("value") > 0}
    valid_df, rejected_df = split_valid_and_rejected(check_rules(df, rules))
    assert row_multiset(valid_df) == {(2,): 2}
    assert row_multiset(rejected_df) == row_multiset(
        [(3, "even"), (None, "even,positive")]
    )

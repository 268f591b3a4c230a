"""Market basket analysis with exact pair counts for baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import or_zero, ratio
from starmart.operators.frames import union_all
from starmart.scratch import materialize

PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    lines_df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    block_size: int = 256,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` in at least `min_baskets` baskets, with confidence and lift.

    Items below the minimum support are pruned first, as they cannot be part of a frequent pair.
    Pairs from a basket of up to `block_size` items are counted within one task before being
    shuffled. Larger baskets use `_count_with_large_baskets`, which avoids enumerating all pairs
    of the largest ones.
    """
    items_df = lines_df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    items_df = materialize(items_df.dropna().distinct())
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    basket_count, max_basket_size = sizes_df.agg(
        F.count("*"), or_zero(F.max("size"))
    ).first()
    support_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    support_df = materialize(support_df.where(F.col("baskets") >= min_baskets))
    items_df = items_df.join(support_df, "item", "left_semi")

    if max_basket_size <= block_size:
        pairs_df = _sum_pair_counts(_generate_small_basket_pairs(items_df))
    else:
        large_baskets_df = materialize(sizes_df.where(F.col("size") > block_size))
        pairs_df = _count_with_large_baskets(
            items_df, large_baskets_df, min_baskets, block_size
        )

    confidence = ratio("pair_baskets", "baskets_a")
    return (
        pairs_df.where(F.col("pair_baskets") >= min_baskets)
        .join(support_df.toDF("item_a", "baskets_a"), "item_a")
        .join(support_df.toDF("item_b", "baskets_b"), "item_b")
        .select(
            *PAIR_COLUMNS,
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            (confidence * basket_count / F.col("baskets_b")).alias("lift"),
        )
    )


def _sum_pair_counts(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*PAIR_COLUMNS).agg(
        F.sum("pair_baskets").alias("pair_baskets")
    )


def _generate_small_basket_pairs(items_df: DataFrame) -> DataFrame:
    return (
        items_df.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr(
            "item_a",
            "explode(slice(items, place + 2, size(items))) AS item_b",
            "1L AS pair_baskets",
        )
    )


def _count_with_large_baskets(
    items_df: DataFrame, large_baskets_df: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Compute exact counts for all candidate pairs using prefix filtering.

    Candidate generation excludes each item from its `min_baskets` - 1 largest baskets. A frequent
    pair shares more baskets than that, so it still co-occurs in one where neither item is excluded.
    Only these candidates are then looked up in the excluded baskets (Chaudhuri, Ganti and Kaushik,
    "A primitive operator for similarity joins in data cleaning", 2006).
    """
    large_basket_items_df = materialize(items_df.join(large_baskets_df, "basket"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    excluded_df = materialize(
        large_basket_items_df.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") < min_baskets)
        .select("item", "basket")
    )
    prefix_df = large_basket_items_df.join(excluded_df, ["item", "basket"], "left_anti")
    small_pairs_df = _generate_small_basket_pairs(
        items_df.join(large_baskets_df, "basket", "left_anti")
    )
    candidates_df = materialize(
        _sum_pair_counts(
            small_pairs_df.unionByName(_generate_pairs_by_block(prefix_df, block_size))
        )
    )

    def find_missed_pairs(excluded_col: str, other_col: str) -> DataFrame:
        other_items_df = large_basket_items_df.select(
            "basket", F.col("item").alias(other_col)
        )
        unchecked_df = candidates_df.select(*PAIR_COLUMNS).join(
            excluded_df.withColumnRenamed("item", excluded_col), excluded_col
        )
        return unchecked_df.join(other_items_df, ["basket", other_col], "left_semi")

    missed_df = union_all(
        [find_missed_pairs(*PAIR_COLUMNS), find_missed_pairs(*reversed(PAIR_COLUMNS))]
    ).distinct()
    return _sum_pair_counts(
        candidates_df.unionByName(
            missed_df.selectExpr(*PAIR_COLUMNS, "1L AS pair_baskets")
        )
    )


def _generate_pairs_by_block(items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs with a salted self-join that spreads each large basket across tasks."""
    block_count = F.ceil(F.col("size") / block_size)
    item_block = F.pmod(F.xxhash64("item"), block_count)
    all_blocks = F.sequence(F.lit(0), block_count - 1)
    left_df = items_df.select(
        "basket", F.col("item").alias("item_a"), item_block.alias("block")
    )
    right_df = items_df.select(
        "basket", F.col("item").alias("item_b"), F.explode(all_blocks).alias("block")
    )
    pairs_df = left_df.join(right_df.hint("merge"), ["basket", "block"]).where(
        "item_a < item_b"
    )
    return pairs_df.selectExpr(*PAIR_COLUMNS, "1L AS pair_baskets")

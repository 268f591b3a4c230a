"""Exact rankings for datasets too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import AMOUNT, ratio
from starmart.operators.frames import join_null_safe, with_global_aggregates
from starmart.operators.windows import SlicedWindows
from starmart.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return each group's rows with `rank` <= n, where rank is 1 + the rows with a greater value.

    Distinct values are ranked instead of rows, so a large tie does not cause skew. Spark keeps
    only the top n values per task and group before the window shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    rank = F.sum("_rows").over(rank_window) - F.col("_rows") + 1
    ranks_df = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_place", F.row_number().over(rank_window))
        .where(F.col("_place") <= n)
        .withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select(*keys, value_col, F.col("rank").cast("int"))
    )
    return join_null_safe(df, ranks_df, [*keys, value_col], "inner")


def assign_abc_classes(
    df: DataFrame, key: str, value_col: str, cutoffs: tuple[int, int] = (80, 95)
) -> DataFrame:
    """Add `position`, `cumulative_share` and `abc_class` columns. Values must be positive.

    A row is class 'A' or 'B' if the cumulative percentage of the preceding rows is below the first
    or second cutoff respectively, and 'C' otherwise.
    """
    df = materialize(df)
    ranked_df = SlicedWindows([]).running(
        df,
        [F.desc(value_col), key],
        {"position": F.lit(1), "_so_far": F.col(value_col)},
    )
    preceding = (F.col("_so_far") - F.col(value_col)) * 100
    total = F.col("_whole")
    label = F.when(preceding < total * cutoffs[0], "A").when(
        preceding < total * cutoffs[1], "B"
    )
    return with_global_aggregates(ranked_df, df, _whole=F.sum(value_col)).select(
        *df.columns,
        "position",
        ratio("_so_far", total).alias("cumulative_share"),
        label.otherwise("C").alias("abc_class"),
    )


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a score from 1 to `bands` per metric, based on the fraction of rows with a lower value.

    Values equal to four decimal places get the same score. Only each band's lower bound is
    attached to `df`, which avoids sorting or joining it. `df` is scanned more than once and
    should be materialized.
    """
    values = [metric.cast(AMOUNT) for metric in metrics.values()]
    histogram = (
        df.select(F.posexplode(F.array(*values)).alias("metric", "value"))
        .groupBy("metric", "value")
        .agg(F.count("*").alias("holders"))
    )
    counts_df = SlicedWindows(["metric"]).running(
        histogram, ["value"], {"up_to": F.col("holders")}
    )
    bounds = (
        with_global_aggregates(counts_df, df, everyone=F.count("*"))
        .groupBy(
            "metric", F.expr(f"1 + ({bands} * (up_to - holders)) div everyone AS score")
        )
        .agg(F.min("value").alias("start"))
    )

    def score(index: int) -> Column:
        eligible_bands = F.filter(
            "_bands",
            lambda band: (band["metric"] == index) & (band["start"] <= values[index]),
        )
        return F.array_max(eligible_bands["score"]).cast("int")

    banded_df = with_global_aggregates(
        df, bounds, _bands=F.collect_list(F.struct(*bounds.columns))
    )
    return banded_df.withColumns(
        {name: score(i) for i, name in enumerate(metrics)}
    ).drop("_bands")

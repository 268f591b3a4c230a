"""Skew-tolerant window functions.

A standard window sorts each group in a single task. `SlicedWindows` instead range-partitions by the
sort order, computes each partition locally, and propagates one summary row between partitions. This
costs an extra shuffle and a checkpoint, so `apply_group_windows` uses it only for skewed groups.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import or_zero
from starmart.operators.frames import (
    join_null_safe,
    alias_columns,
    with_global_aggregates,
)
from starmart.scratch import materialize
from starmart.session import get_hot_group_threshold

Order = Sequence[Column | str]
Expressions = Mapping[str, Column]

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class GroupWindows:
    """Window functions for groups that each fit in a single task."""

    keys: Sequence[str]

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def running(
        self,
        rows: DataFrame,
        order: Order,
        sums: Expressions | None = None,
        previous: Expressions | None = None,
        maxima: Expressions | None = None,
    ) -> DataFrame:
        """Add running calculations for each group, sorted by `order`, which must have no ties.

        `sums` are running totals including the current row, with null treated as 0. `previous` are
        values lagged by one row, null on the first. `maxima` are running maximums.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {
                name: F.sum(or_zero(expr)).over(running_window)
                for name, expr in (sums or {}).items()
            }
            | {
                name: F.lag(expr).over(window)
                for name, expr in (previous or {}).items()
            }
            | {
                name: F.max(expr).over(running_window)
                for name, expr in (maxima or {}).items()
            }
        )


class SlicedWindows(GroupWindows):
    """Window functions for groups of any size. Without keys, the whole table is one group."""

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        if not self.keys:
            return with_global_aggregates(rows, rows, **aggregates)
        # Materializing gives the totals their own shuffle before the join, which lets adaptive
        # query execution split a skewed key when the totals are too large to broadcast.
        totals_df = materialize(
            rows.groupBy(*self.keys).agg(*alias_columns(aggregates))
        )
        return join_null_safe(rows, totals_df, self.keys, "left")

    def running(
        self,
        rows: DataFrame,
        order: Order,
        sums: Expressions | None = None,
        previous: Expressions | None = None,
        maxima: Expressions | None = None,
    ) -> DataFrame:
        sums, previous, maxima = sums or {}, previous or {}, maxima or {}
        slice_keys = ["_slice", *self.keys]
        local_window = Window.partitionBy(*slice_keys).orderBy(*order)
        partitioned_df = rows.repartitionByRange(*self.keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        # Range boundaries are randomly sampled, so materialize to keep them stable across both uses.
        local_df = materialize(
            GroupWindows(slice_keys)
            .running(partitioned_df, order, sums, previous, maxima)
            .withColumn("_opens", F.lag(F.lit(False), default=True).over(local_window))
            .withColumn(
                "_closes", F.lead(F.lit(False), default=True).over(local_window)
            )
        )

        # Each group has at most one summary row per shuffle partition, which bounds this window.
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = {
            name: or_zero(F.sum(name).over(preceding_window)) for name in sums
        }
        carry_cols |= {
            name: F.lag(expr).over(summary_window) for name, expr in previous.items()
        }
        carry_cols |= {name: F.max(name).over(preceding_window) for name in maxima}
        carry_df = local_df.where("_closes").select(
            *slice_keys, F.struct(*alias_columns(carry_cols)).alias("_carry")
        )

        carry = F.col("_carry")
        result_cols = {
            name: (F.col(name) + carry[name]).cast(local_df.schema[name].dataType)
            for name in sums
        }
        for name in previous:
            result_cols[name] = F.when(F.col("_opens"), carry[name]).otherwise(
                F.col(name)
            )
        result_cols |= {name: F.greatest(name, carry[name]) for name in maxima}
        joined_df = join_null_safe(local_df, carry_df, slice_keys, "left")
        return joined_df.withColumns(result_cols).drop(
            "_slice", "_opens", "_closes", "_carry"
        )


def apply_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    window_fn: Callable[[DataFrame, GroupWindows], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `window_fn` using `SlicedWindows` for skewed groups and `GroupWindows` for the rest.

    Group sizes are counted first. If `rows` is expensive to compute, pass a cheaper DataFrame with
    similar or larger groups as `sized_by`; `rows` is then computed only once.
    """
    sizes = (
        (rows if sized_by is None else sized_by)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    hot_keys = sizes.where(
        F.col("_rows") > get_hot_group_threshold(rows.sparkSession)
    ).select(*keys)
    if hot_keys.isEmpty():
        return window_fn(rows, GroupWindows(keys))
    hot_keys = materialize(hot_keys)
    if sized_by is not None:
        rows = materialize(rows)
    regular_df = window_fn(
        join_null_safe(rows, hot_keys, keys, "left_anti"), GroupWindows(keys)
    )
    skewed_df = window_fn(
        join_null_safe(rows, hot_keys, keys, "left_semi"), SlicedWindows(keys)
    )
    return regular_df.unionByName(skewed_df)


def add_row_numbers(
    rows: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in `order`, using one range shuffle and no global window."""
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    position = F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    # Collects only one count per shuffle partition, regardless of table size.
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sorted_df.withColumn(output_col, offset_array[partition_id] + position).drop(
        "_place"
    )

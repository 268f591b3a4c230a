"""Allocate a group-level amount proportionally across the group's rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import to_minor_units, or_zero
from starmart.operators.windows import GroupWindows, Order, apply_group_windows

CENT = Decimal("0.01")


def allocate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    total: str,
    weight: str,
    ties: Order,
    share: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Allocate each group's `total` by `weight` into a `share` column that sums to it exactly.

    Uses the largest-remainder method: each proportional share is rounded down to a cent, and the
    leftover cents go to the rows with the largest remainders, with `ties` as the tie-breaker. A
    negative weight is treated as 0, and a group with zero total weight is split evenly. Weights may
    have up to four decimal places; all arithmetic is on integers.
    """
    scaled_df = df.withColumns(
        {
            "_cents": to_minor_units(or_zero(total), 2).cast("bigint"),
            "_weight": to_minor_units(F.greatest(weight, F.lit(0)), 4),
        }
    )

    def compute_shares(groups_df: DataFrame, windows: GroupWindows) -> DataFrame:
        weights_df = windows.totals(
            groups_df, _weights=F.sum("_weight"), _rows=F.count("*")
        )
        fractions_df = weights_df.selectExpr(
            "*",
            "_cents * if(_weights = 0, 1, _weight) AS _top",
            "if(_weights = 0, _rows, _weights) AS _bottom",
        )
        floored_df = fractions_df.selectExpr(
            "*", "pmod(_top, _bottom) AS _lost"
        ).selectExpr("*", "(_top - _lost) div _bottom AS _floor")
        ranked_df = windows.running(
            floored_df, [F.col("_lost").desc(), *ties], {"_turn": F.lit(1)}
        )
        allocated_df = windows.totals(ranked_df, _given=F.sum("_floor"))
        cents = F.expr("_floor + if(_turn <= _cents - _given, 1, 0)").cast(
            "decimal(18,0)"
        )
        return allocated_df.select(*df.columns, (cents * F.lit(CENT)).alias(share))

    return apply_group_windows(scaled_df, keys, compute_shares, sized_by)

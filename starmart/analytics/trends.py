"""Linear trend fitting for many sparse time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import with_global_aggregates
from starmart.operators.periods import PERIOD
from starmart.scratch import materialize


def fit_linear_trends(
    df: DataFrame, key_cols: Sequence[str], value_col: str, min_periods: int
) -> DataFrame:
    """Return `periods` and the least-squares `slope`, `intercept` and `r_squared` for each series.

    `df` has one row per series and period with a value. Each series runs from its own first period
    through the latest period of any series, with gaps treated as 0. The zeros add nothing to the
    sums, so they are handled in closed form without generating rows.
    """
    y, period = F.col(value_col), F.col(PERIOD)
    stats_df = materialize(
        df.groupBy(*key_cols).agg(
            F.min(period).alias("first"),
            F.max(period).alias("own_last"),
            F.count("*").alias("filled"),
            F.sum(y).alias("total"),
            F.sum(y * period).alias("moment"),
            F.var_pop(y).alias("variance"),
            (F.min(y) == F.max(y)).alias("all_equal"),
        )
    )
    first, last, n_observed, total = map(F.col, ("first", "last", "filled", "total"))
    periods = last - first + 1
    n = periods.cast("double")
    # 2 * sum(y * (x - mean(x))), kept as a decimal to avoid floating-point cancellation error.
    twice_sxy = F.col("moment") * 2 - total * (first + last)
    slope = twice_sxy.cast("double") * 6 / (n * (n * n - 1))
    intercept = (total * (periods + 1) - twice_sxy * 3).cast("double") / (n * (n + 1))
    ss_total = n_observed * F.col("variance") + F.pow(total, 2) * (n - n_observed) / (
        n * n_observed
    )
    is_constant = F.col("all_equal") & ((n_observed == periods) | (total == 0))
    r_squared = F.when(
        ~is_constant, F.try_divide(slope * twice_sxy.cast("double") / 2, ss_total)
    )
    return (
        with_global_aggregates(stats_df, stats_df, last=F.max("own_last"))
        .where(periods >= min_periods)
        .select(
            *key_cols,
            periods.alias("periods"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )

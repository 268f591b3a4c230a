"""Profile the delay between event time and arrival time in log tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import MONTH
from starmart.functions.numbers import or_zero
from starmart.operators.frames import literal_dataframe, union_all
from starmart.operators.windows import SlicedWindows
from starmart.scratch import materialize


def arrival_delays(
    logs: Mapping[str, DataFrame], percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the `event` to `arrival` delay per table, in whole seconds.

    Also counts rows arriving on a later day or in a later month, and reports the maximum lag in
    calendar months as `reload_months`. Rows with a null event time only count as `undated_rows`.
    """
    event = F.col("event").cast("timestamp_ntz")
    arrival = F.col("arrival").cast("timestamp_ntz")
    dates = event.cast("date"), arrival.cast("date")
    delay_months = MONTH.number(dates[1]) - MONTH.number(dates[0])
    delay_seconds = F.floor((arrival - event).cast("decimal(24,6)")).cast("bigint")
    histogram = materialize(
        union_all(
            df.groupBy(
                F.lit(table_name).alias("table_name"), delay_seconds.alias("delay")
            ).agg(
                F.count(event).alias("dated"),
                F.count_if(event.isNull()).alias("undated"),
                F.count_if(dates[1] > dates[0]).alias("later_day"),
                F.count_if(delay_months > 0).alias("later_month"),
                F.max(delay_months).alias("months"),
            )
            for table_name, df in logs.items()
        )
    )
    cumulative_counts = SlicedWindows(["table_name"]).running(
        histogram, ["delay"], {"up_to": F.col("dated")}
    )
    row_counts = histogram.groupBy("table_name").agg(F.sum("dated").alias("size"))
    percentile_exprs = (
        F.expr(
            f"min(if(100 * up_to >= {percent} * size, delay, NULL)) AS p{percent}_seconds"
        )
        for percent in percentiles
    )
    return (
        literal_dataframe(histogram.sparkSession, zip(logs), table_name="string")
        .unionByName(
            cumulative_counts.join(row_counts, "table_name"), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(
            or_zero(F.sum("dated")).alias("row_count"),
            or_zero(F.sum("undated")).alias("undated_rows"),
            *percentile_exprs,
            F.max("delay").alias("max_seconds"),
            or_zero(F.sum("later_day")).alias("later_day_rows"),
            or_zero(F.sum("later_month")).alias("later_month_rows"),
            F.max("months").alias("reload_months"),
        )
    )


def with_inferred_arrival(df: DataFrame, sequence_col: str) -> DataFrame:
    """Infer `arrival` as the running maximum of `event`, ordered by `sequence_col`.

    Intended for logs without arrival times. The result is a lower bound on the true arrival time.
    """
    return SlicedWindows([]).running(
        df, [sequence_col], maxima={"arrival": F.col("event")}
    )

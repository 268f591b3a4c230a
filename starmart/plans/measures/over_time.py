"""Jobs that compute time intelligence measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.activity import rolling_activity
from starmart.functions.dates import DAY, MONTH, QUARTER, YEAR
from starmart.functions.numbers import MONEY, or_zero, ratio
from starmart.model.time_series import TimeSeries
from starmart.operators.periods import (
    PERIOD,
    LevelInterval,
    levels_over_time,
    period_span,
)
from starmart.plans.common import open_model, open_source
from starmart.retail.source import Status, dated_orders, has_status, with_line_totals
from starmart.retail.stock import closing_levels


def period_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-, quarter- and year-to-date sales per store, including days without sales."""
    model = open_model(spark, source_dir)
    series = TimeSeries(
        model, "order_calendar", DAY, "calendar_date", ["orders.store_id"]
    )
    reset_periods = {
        "month_to_date": MONTH,
        "quarter_to_date": QUARTER,
        "year_to_date": YEAR,
    }
    return series.to_date("net", reset_periods)


def prior_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly category sales with the prior month and year, with year-over-year growth."""
    model = open_model(spark, source_dir)
    series = TimeSeries(
        model, "order_calendar", MONTH, "order_month", ["products.category_id"]
    )
    comparison = series.with_earlier(
        "net", {"prior_month_net": 1, "prior_year_net": 12}
    )
    yoy_change = F.col("net") - F.col("prior_year_net")
    return comparison.withColumns(
        {"year_change": yoy_change, "year_growth": ratio(yoy_change, "prior_year_net")}
    )


def same_day_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily product sales with the same date and the same weekday one year earlier."""
    model = open_model(spark, source_dir)
    series = TimeSeries(
        model, "order_calendar", DAY, "order_date", ["sales.product_id"]
    )
    return series.with_last_year("net", "same_date_net", "same_weekday_net")


def rolling_customers(
    spark: SparkSession, source_dir: str, days: int = 90
) -> DataFrame:
    """Count orders and distinct customers per store over a rolling window of `days` days."""
    orders = open_source(spark, source_dir)["shop_orders"]
    activity = rolling_activity(orders, ["store_id"], "customer_id", "order_date", days)
    return activity.toDF("store_id", "calendar_date", "order_count", "customer_count")


def closing_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each store's quarter-end stock value at current list prices.

    Stock is semi-additive: it sums across products but not over time, so only the latest level per
    store and product is used.
    """
    source = open_source(spark, source_dir)
    quantity = F.col("quantity")
    return (
        closing_levels(source, QUARTER, "quarter_end")
        .join(
            source["products"].select("product_id", "list_price"), "product_id", "left"
        )
        .groupBy("store_id", "quarter_end")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(quantity <= 0).alias("out_of_stock"),
            F.sum(quantity).alias("closing_units"),
            or_zero(F.sum(quantity * F.col("list_price")))
            .cast(MONEY)
            .alias("closing_value"),
        )
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily open order count, overdue order count and open order value per store.

    An order is open from its order date until the day it ships, and overdue from the day after its
    required date. Rejected orders are excluded.
    """
    source = open_source(spark, source_dir)
    orders = dated_orders(source).where(~has_status(Status.REJECTED).eqNullSafe(True))
    order_day = DAY.number("order_date")
    ship_day = DAY.number("shipped_date")
    overdue_day = F.greatest(order_day, DAY.number("required_date") + 1)
    intervals = {
        "open_orders": LevelInterval(order_day, ship_day, F.lit(1)),
        "overdue_orders": LevelInterval(
            overdue_day, ship_day, F.isnotnull("required_date").cast("int")
        ),
        "open_net": LevelInterval(order_day, ship_day, F.col("net")),
    }
    orders_with_totals = with_line_totals(
        orders, source["order_items"], keep_empty=True
    )
    span = period_span(orders, "order_date", DAY)
    calendar_date = DAY.first_day(F.col(PERIOD)).alias("calendar_date")
    levels = levels_over_time(orders_with_totals, ["store_id"], intervals, span)
    return levels.select("store_id", calendar_date, *intervals)

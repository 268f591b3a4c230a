"""Jobs that fit models to historical retail data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.changes import explain_anomalies, detect_anomalous_days
from starmart.analytics.forecast import forecast_counts
from starmart.analytics.risk import score_risk
from starmart.analytics.segments import assign_segments
from starmart.analytics.trends import fit_linear_trends
from starmart.functions.dates import DAY, MONTH
from starmart.functions.text import tidy_code, tidy_label
from starmart.model.evaluation import evaluate
from starmart.model.joins import join_related_columns
from starmart.model.measures import is_not_null
from starmart.operators.periods import PERIOD
from starmart.plans.common import open_model, open_source
from starmart.retail.customers import compute_rfm_metrics
from starmart.retail.source import dated_orders, line_net

EXPLANATORY_ATTRIBUTES = {
    "store": "stores.store_id",
    "channel": "orders.channel",
    "brand": "brands.brand_id",
    "category": "categories.category_id",
    "customer_state": "customers.state_code",
}


def fit_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear trend to each product's monthly sales to identify growth or decline.

    Months without sales count as 0. Products with less than three months of history have no trend.
    """
    source = open_source(spark, source_dir)
    monthly_sales = (
        source["order_items"]
        .where(F.col("product_id").isNotNull())
        .join(dated_orders(source), "order_id")
        .groupBy("product_id", MONTH.number("order_date").alias(PERIOD))
        .agg(F.sum(line_net()).alias("net"))
    )
    trends = fit_linear_trends(monthly_sales, ["product_id"], "net", min_periods=3)
    return trends.withColumnRenamed("periods", "month_count")


def forecast_store_orders(
    spark: SparkSession,
    source_dir: str,
    start_date: str = "2024-10-01",
    end_date: str = "2024-12-31",
) -> DataFrame:
    """Forecast daily order counts per store for staff planning, and return them with the actuals.

    Trains only on orders before `start_date`. Stores with no training data get a forecast of 0.
    """
    source = open_source(spark, source_dir)
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    join_keys = ["store_id", "calendar_date"]
    orders = (
        dated_orders(source)
        .join(source["stores"], "store_id", "left_semi")
        .select("store_id", F.col("order_date").alias("calendar_date"))
    )
    actuals = (
        orders.where(F.col("calendar_date").between(start, end))
        .groupBy(*join_keys)
        .count()
    )
    days = F.sequence(DAY.number(F.lit(start)), DAY.number(F.lit(end)))
    return (
        source["stores"]
        .select(
            "store_id",
            F.explode(F.transform(days, DAY.first_day)).alias("calendar_date"),
        )
        .join(actuals, join_keys, "left")
        .join(forecast_counts(orders, *join_keys, start, end), join_keys, "left")
        .fillna(0, ["count", "forecast"])
        .toDF(*join_keys, "actual_orders", "forecast_orders")
    )


def predict_late_shipment(
    spark: SparkSession, source_dir: str, start_date: str = "2024-01-01"
) -> DataFrame:
    """Predict the late shipment probability of orders from `start_date` onward, for follow-up.

    Trains on orders placed and shipped before that date, using only features available at order
    time. `was_late` is the actual outcome, or null for unshipped orders.
    """
    features = {
        "store": F.col("store_id"),
        "channel": tidy_code("channel"),
        "payment": tidy_code("payment_method"),
        "promised_days": F.datediff("required_date", "order_date"),
        "month": F.month("order_date"),
    }
    orders = (
        dated_orders(open_source(spark, source_dir))
        .where(F.col("required_date").isNotNull())
        .withColumns(
            {"was_late": F.col("shipped_date") > F.col("required_date"), **features}
        )
    )
    start = date.fromisoformat(start_date)
    training_df = orders.where(
        (F.col("order_date") < start) & (F.col("shipped_date") < start)
    )
    scoring_df = orders.where(F.col("order_date") >= start)
    predictions = score_risk(
        training_df, scoring_df, list(features), "was_late", "late_probability"
    )
    return predictions.select("order_id", "was_late", "late_probability")


def segment_customers(
    spark: SparkSession, source_dir: str, num_segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value. Segment 1 spends the most."""
    customers = compute_rfm_metrics(open_source(spark, source_dir))
    features = ["recency_days", "order_count", "net"]
    return assign_segments(customers, features, num_segments, "segment_no")


def explain_sales_change(
    spark: SparkSession,
    source_dir: str,
    threshold: float = 3.0,
    max_attributes: int = 3,
    min_score: float = 0.1,
) -> DataFrame:
    """Detect anomalies in daily sales and find the segments that best explain each one.

    A day is anomalous if it is `threshold` deviations from its baseline, the same weekday in the
    surrounding weeks. A segment combines up to `max_attributes` of store, channel, brand, category
    and customer state; `explained_share` is its share of the day's deviation from the baseline.
    Returns all segments that meet `min_score`, followed by the unexplained residual.
    """
    model = open_model(spark, source_dir)
    date_col = "orders.order_date"
    daily_sales = evaluate(model, ["net"], [date_col], [is_not_null(date_col)])
    anomalies = detect_anomalous_days(daily_sales, "order_date", "net", threshold)
    lines = join_related_columns(
        model,
        "sales",
        {"order_date": date_col, "net": "sales.net", **EXPLANATORY_ATTRIBUTES},
    ).withColumns({name: tidy_code(name) for name in ("channel", "customer_state")})
    label_lookups = {
        name: model.tables[table].select(f"{name}_id", tidy_label(f"{name}_name"))
        for name, table in {
            "store": "stores",
            "brand": "brands",
            "category": "categories",
        }.items()
    }
    attributes = list(EXPLANATORY_ATTRIBUTES)
    return explain_anomalies(
        lines,
        anomalies,
        "order_date",
        "net",
        attributes,
        label_lookups,
        max_attributes,
        min_score,
    )

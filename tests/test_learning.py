"""Tests for fitted models, evaluated on held-out data."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmart.analytics.changes import explain_anomalies, detect_anomalous_days
from starmart.analytics.forecast import build_daily_history, forecast_counts
from starmart.analytics.risk import score_risk
from starmart.analytics.segments import assign_segments
from starmart.plans.predictions import learning
from tests.awkward import write_empty_source, write_tables
from tests.support import row_multiset, data_folder, table


@pytest.fixture
def spark(compiled):
    """Use the codegen-enabled session, which is faster on the sample tables these tests read."""
    return compiled


def test_forecast_outperforms_prior_year_mean_baseline(spark):
    folder = data_folder("sf0.1")
    start_date = date(2024, 10, 1)
    result = learning.forecast_store_orders(spark, folder).toArrow().to_pandas()
    orders = pd.read_parquet(f"{folder}/shop_orders.parquet").dropna(
        subset="order_date"
    )
    store_ids = pd.read_parquet(f"{folder}/stores.parquet").store_id
    prior_year = orders[
        (orders.order_date >= start_date - timedelta(365))
        & (orders.order_date < start_date)
    ]
    baseline = result.store_id.map(prior_year.groupby("store_id").size() / 365).fillna(
        0
    )

    assert len(result) == len(store_ids) * 92
    holdout_orders = orders[
        (orders.order_date >= start_date) & orders.store_id.isin(store_ids)
    ]
    assert result.actual_orders.sum() == len(holdout_orders)
    assert (
        np.isfinite(result.forecast_orders).all()
        and (result.forecast_orders >= 0).all()
    )
    assert (result.forecast_orders[~result.store_id.isin(orders.store_id)] == 0).all()
    total_abs_error = (result.forecast_orders - result.actual_orders).abs().sum()
    assert total_abs_error <= 0.85 * (baseline - result.actual_orders).abs().sum()


def test_forecast_is_independent_of_future_data_and_partitioning(spark, large, awkward):
    start_date = date(2024, 10, 1)
    end_date = date(2024, 10, 9)

    def run_forecast(session, condition):
        orders_df = session.read.parquet(f"{awkward}/shop_orders.parquet").where(
            condition
        )
        return row_multiset(
            forecast_counts(orders_df, "store_id", "order_date", start_date, end_date)
        )

    assert run_forecast(spark, F.lit(True)) == run_forecast(
        large, F.col("order_date") < start_date
    )


def test_single_outlier_day_does_not_inflate_forecast(spark):
    baseline_df = spark.range(7300).selectExpr(
        "date_add(DATE '2022-01-01', int(id div 10)) AS day"
    )
    outlier_df = spark.range(4000).selectExpr("DATE '2023-06-01' AS day")
    events_df = baseline_df.union(outlier_df).withColumn("store", F.lit(1))
    forecast_df = forecast_counts(
        events_df, "store", "day", date(2024, 1, 1), date(2024, 1, 28)
    )
    assert forecast_df.agg(F.avg("forecast")).first()[0] == pytest.approx(10, rel=0.05)


def test_training_history_includes_every_past_order(spark, sample):
    orders_df = spark.read.parquet(f"{sample}/shop_orders.parquet")
    cutoff_date = date(2024, 10, 1)
    history_df = build_daily_history(orders_df, "store_id", "order_date", cutoff_date)
    training_order_count = history_df.agg(
        F.sum(F.col("regular") + F.col("one_off"))
    ).first()[0]
    assert (
        training_order_count
        == orders_df.where(F.col("order_date") < cutoff_date).count()
    )


def test_forecast_captures_full_annual_promotion_spike(spark):
    baseline_df = spark.range(5480).selectExpr(
        "date_add(DATE '2022-07-02', int(id div 10)) AS day"
    )
    promo_df = spark.range(600).selectExpr(
        "make_date(2022 + int(id % 2), 11, 11) AS day"
    )
    events_df = baseline_df.union(promo_df).withColumn("store", F.lit(1))
    promo_date = date(2024, 11, 11)
    forecast_df = forecast_counts(
        events_df, "store", "day", date(2024, 1, 1), promo_date
    )
    assert forecast_df.where(
        F.col("day") == promo_date
    ).first().forecast == pytest.approx(310, rel=0.25)


def test_late_shipment_scores_meet_auc_and_calibration_thresholds(spark, large, sample):
    scored_df = learning.predict_late_shipment(spark, sample)
    assert row_multiset(scored_df) == row_multiset(
        learning.predict_late_shipment(large, sample)
    )
    result = scored_df.toArrow().to_pandas()
    assert result.late_probability.between(0, 1).all()
    labeled = result.dropna(subset="was_late")
    is_late = labeled.was_late.astype(bool)
    mann_whitney_u = (
        labeled.late_probability.rank()[is_late].sum()
        - is_late.sum() * (is_late.sum() + 1) / 2
    )
    assert mann_whitney_u / (is_late.sum() * (~is_late).sum()) >= 0.8
    assert abs(labeled.late_probability.mean() - is_late.mean()) <= 0.05


def test_unseen_and_null_feature_values_get_intermediate_risk(spark):
    train_df = table(
        spark, "trait string, late boolean", [("slow", True), ("fast", False)] * 50
    )
    test_df = table(spark, "trait string", [("slow",), ("fast",), ("new",), (None,)])
    risk = dict(score_risk(train_df, test_df, ["trait"], "late", "risk").collect())
    assert risk["fast"] < 0.2 < risk["new"] == risk[None] < 0.8 < risk["slow"]


def test_risk_scoring_works_after_observation_in_same_session(spark):
    train_df = table(
        spark, "trait string, late boolean", [("slow", True), ("fast", False)] * 50
    )
    train_df.observe(Observation(), F.count("*")).collect()
    scored_df = score_risk(train_df, train_df.distinct(), ["trait"], "late", "risk")
    assert row_multiset(scored_df.select("late", F.col("risk") > 0.5)) == row_multiset(
        [(True, True), (False, False)]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    result = learning.segment_customers(spark, data_folder(scale)).toArrow().to_pandas()
    log_features = np.log1p(
        result[["recency_days", "order_count", "net"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = result.segment_no.to_numpy() - 1
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(labels)), labels].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_identical_rows_share_segment_with_fewer_distinct_points_than_clusters(spark):
    features_df = table(spark, "same int, spent int", [(7, 1), (7, 900)] * 10)
    segmented_df = assign_segments(features_df, ["same", "spent"], 5, "segment")
    assert row_multiset(segmented_df) == {(7, 900, 1): 10, (7, 1, 2): 10}


def test_injected_spike_and_drop_are_detected_and_explained(spark):
    rng = random.Random(1)
    spike_date = date(2024, 2, 14)
    drop_date = date(2024, 4, 2)
    holiday = date(2024, 5, 3)
    rows = []
    for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(150)):
        for store in "ABC":
            for brand in "xyz":
                baseline = rng.randrange(95, 105) * (2 if day.weekday() == 5 else 1)
                is_open = day != holiday and (day, store) != (drop_date, "C")
                factor = (
                    9 if (day, store, brand) == (spike_date, "B", "y") else int(is_open)
                )
                rows.append((day, store, brand, Decimal(baseline * factor)))
    sales_df = table(
        spark, "day date, store string, brand string, net decimal(10,2)", rows
    )
    anomalous_days = detect_anomalous_days(
        sales_df.groupBy("day").agg(F.sum("net").alias("net")), "day", "net", 6
    )
    explained_df = explain_anomalies(
        sales_df, anomalous_days, "day", "net", ["store", "brand"]
    )
    assert row_multiset(
        explained_df.select("day", "segment", F.round("explained_share", 1))
    ) == row_multiset(
        [
            (spike_date, "store = B, brand = y", 1.0),
            (spike_date, "everything else", 0.0),
            (drop_date, "store = C", 1.0),
            (drop_date, "everything else", 0.0),
            (holiday, "across the board", 1.0),
        ]
    )


def test_sales_change_is_fully_attributed_to_both_closed_stores(spark, tmp_path):
    closure_date = date(2024, 3, 5)
    store_names = {1: "Twin", 2: "Twin", 3: "Harbour", 4: "Hill", 5: "Park"}
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(120)]
    sales = [
        (day, store)
        for day in days
        for store in store_names
        if day != closure_date or store not in (2, 3)
    ]
    tables = {
        "stores": [
            {"store_id": store, "store_name": name}
            for store, name in store_names.items()
        ],
        "shop_orders": [
            dict(
                order_id=order_id,
                order_date=day,
                store_id=store,
                channel=["web", " WEB"][order_id % 2],
            )
            for order_id, (day, store) in enumerate(sales)
        ],
        "order_items": [
            {
                "order_id": order_id,
                "line_no": 1,
                "quantity": 100 + store,
                "list_price": Decimal(1),
            }
            for order_id, (_, store) in enumerate(sales)
        ],
    }
    write_empty_source(tmp_path)
    explained_df = learning.explain_sales_change(spark, write_tables(tmp_path, tables))
    assert row_multiset(
        explained_df.select("order_date", "segment", "explained_share")
    ) == row_multiset(
        [
            (closure_date, "store = 3 (Harbour)", 103 / 205),
            (closure_date, "store = 2 (Twin)", 102 / 205),
            (closure_date, "everything else", 0),
        ]
    )

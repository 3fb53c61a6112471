"""Tests for the ML models, using holdout accuracy and brute-force reference results."""

from datetime import date
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from dishledger.learning import forecast, recommendations, risks, segments
from dishledger.model.star import StagedStarSchema
from dishledger.queries import plain_sql, predictions
from dishledger.queries.common import build_star
from tests import builders as make
from tests.comparing import rows, run_sql

JUNE_17 = date(2024, 6, 17)
JULY_1 = date(2024, 7, 1)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def run_reference_query(name, data_dir):
    return run_sql(plain_sql.statement(name), data_dir).to_pandas()


def table(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def test_adjusted_ratings_match_pandas_reference(spark, messy_dir):
    deliveries = run_reference_query("paid_deliveries", messy_dir).query(
        "1 <= rate <= 5"
    )
    mean = deliveries.rate.mean()

    def estimate_effects(other_effects, group_col):
        groups = (deliveries.rate - mean - other_effects).groupby(deliveries[group_col])
        return groups.transform("sum") / (groups.transform("size") + 5)

    courier_effects = 0
    for _ in range(10):
        courier_effects = estimate_effects(
            estimate_effects(courier_effects, "restaurant_id"), "courier_id"
        )
    expected = deliveries.assign(adjusted=mean + courier_effects).groupby("courier_id")
    expected = expected.agg(
        n=("rate", "size"), plain=("rate", "mean"), fair=("adjusted", "first")
    )

    actual = table(predictions.courier_rating_adjusted(spark, messy_dir)).set_index(
        "courier_id"
    )
    assert sorted(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual.sort_index(), expected, rtol=1e-12)


def test_low_rating_model_exceeds_auc_threshold(spark, sample):
    scored = table(predictions.low_rating_model(spark, sample))
    assert (
        len(scored)
        == (
            run_reference_query("first_delivery_records", sample).order_ts
            >= "2024-06-01"
        ).sum()
    )
    assert scored.low_probability.between(0, 1).all()
    rated = scored.dropna()
    assert area_under_curve(rated.low_probability, rated.is_low.astype(bool)) > 0.78


def test_cancellation_model_exceeds_auc_threshold(spark, sample):
    scored = table(predictions.cancellation_model(spark, sample))
    assert (
        len(scored)
        == (run_reference_query("dm_orders", sample).ts >= "2024-06-17").sum()
    )
    assert area_under_curve(scored.cancel_probability, scored.cancelled) > 0.64


def test_orders_with_invalid_costs_are_still_scored(spark, messy_dir):
    scored = table(predictions.cancellation_model(spark, messy_dir)).set_index(
        "order_key"
    )
    orders = (
        run_reference_query("winning_orders", messy_dir)
        .set_index("order_key")
        .query("ts >= '2024-06-17'")
    )
    assert orders.cost.isna().any() and scored.cancel_probability.between(0, 1).all()
    assert scored.cancelled.to_dict() == (orders.order_status == "CANCELLED").to_dict()


def test_low_rating_scores_have_no_label_leakage(spark, messy_dir):
    star = build_star(spark, messy_dir)
    original = dict(
        rows(risks.low_rating_scores(star, JUNE_17), "delivery_id", "low_probability")
    )
    star.deliveries = star.deliveries.withColumn(
        "rate", expr("if(month(order_ts) < 6, rate, 1)")
    )
    altered = dict(
        rows(risks.low_rating_scores(star, JUNE_17), "delivery_id", "low_probability")
    )
    assert altered == pytest.approx(original) and all(
        0 <= p <= 1 for p in original.values()
    )


def test_forecast_beats_seasonal_naive_baseline_and_is_unbiased(spark, sample):
    days = table(predictions.revenue_forecast(spark, sample))
    days = days.astype({"actual": float, "baseline": float})
    assert (days.groupby("restaurant_id").forecast_date.nunique() == 14).all()
    assert (days.forecast - days.actual).abs().sum() < (
        days.baseline - days.actual
    ).abs().sum()
    assert days.forecast.sum() == pytest.approx(days.actual.sum(), rel=0.1)


def test_forecast_does_not_leak_future_data(spark, messy_dir):
    star = build_star(spark, messy_dir)
    revenue = {
        (restaurant, day.toordinal()): amount or 0
        for restaurant, day, amount in rows(
            star.settlement, "restaurant_id", "settlement_date", "orders_total_sum"
        )
    }
    with_holdout = rows(forecast.revenue_forecast(star, JULY_1))
    for restaurant, day, predicted, actual, baseline in with_holdout:
        same_weekday = JULY_1.toordinal() - 7 + day.weekday()
        assert predicted >= 0 and actual == revenue.get(
            (restaurant, day.toordinal()), 0
        )
        assert baseline == revenue.get((restaurant, same_weekday), 0)
    star.settlement = star.settlement.where(col("settlement_date") < JULY_1)
    without_holdout = rows(forecast.revenue_forecast(star, JULY_1))
    assert [row[2] for row in without_holdout] == pytest.approx(
        [row[2] for row in with_holdout]
    )


def test_forecast_is_robust_to_single_outlier(spark):
    def forecast_with(outlier):
        days = spark.range(1, 181).selectExpr(
            "string(id % 2) as restaurant_id",
            "date_sub(date'2024-07-01', int((id + 1) div 2)) as settlement_date",
            f"if(id = 61, {outlier}, 100) as orders_total_sum",
        )
        return rows(
            forecast.revenue_forecast(SimpleNamespace(settlement=days), JULY_1),
            "forecast",
        )

    np.testing.assert_allclose(forecast_with(100), 100)
    np.testing.assert_allclose(forecast_with(1_000_000), 100, rtol=0.05)


def split_purchases(data_dir):
    sales = run_reference_query("closed_sales", data_dir)
    is_train = sales.ts < str(JUNE_17)
    return sales[is_train], sales[~is_train].groupby("user_id").product_id.agg(set)


def test_recommendations_beat_popularity_baseline(spark, sample):
    train, holdout = split_purchases(sample)
    buyer_counts = train.groupby("product_id").user_id.nunique()
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index
    baseline = {
        user: set(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        for user, purchased in train.groupby("user_id").product_id.agg(set).items()
    }
    recommended = (
        table(predictions.product_recommendations(spark, sample))
        .groupby("user_id")
        .product_id
    )

    def count_hits(recs_by_user):
        return sum(
            bool(products & holdout.get(user, set()))
            for user, products in recs_by_user.items()
        )

    assert count_hits(recommended.agg(set)) > 1.2 * count_hits(baseline)


def test_recommends_unpurchased_products_up_to_limit(spark, messy_dir):
    train, _ = split_purchases(messy_dir)
    actual = table(
        recommendations.recommend(build_star(spark, messy_dir), JUNE_17, count=12)
    )
    for user, purchased in train.groupby("user_id").product_id.agg(set).items():
        user_recs = actual[actual.user_id == user].sort_values("list_rank")
        candidates = set(train.product_id) - purchased
        assert list(user_recs.list_rank) == list(range(1, min(12, len(candidates)) + 1))
        assert (
            user_recs.product_id.is_unique and set(user_recs.product_id) <= candidates
        )
        assert user_recs.score.is_monotonic_decreasing


@pytest.mark.parametrize("data", ["sample", "messy_dir"])
def test_segments_explain_most_of_the_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users = (
        table(predictions.customer_segments(spark, data_dir))
        .set_index("user_id")
        .sort_index()
    )
    orders = run_reference_query("order_totals", data_dir).merge(
        run_reference_query("dm_orders", data_dir)
    )
    per_user = orders.query("order_status == 'CLOSED'").groupby("user_id")
    last_order_dates = per_user.ts.max().dt.normalize()
    assert list(users.orders_count) == list(per_user.size())
    assert list(users.recency_days) == list(
        (last_order_dates.max() - last_order_dates).dt.days
    )
    assert list(users.revenue) == [
        max(amount, 0) for amount in per_user.total_sum.sum()
    ]

    log_features = np.log1p(
        users[["recency_days", "orders_count", "revenue"]].astype(float)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled - scaled.groupby(users.segment).transform("mean")
    assert (residuals**2).sum().sum() < 0.3 * (scaled**2).sum().sum()
    by_revenue = scaled.revenue.groupby(users.segment).mean().sort_values()
    assert list(by_revenue.index) == [0, 1, 2, 3, 4]


def test_models_handle_single_order(stage):
    time = "2024-07-02 10:00:00"
    star = StagedStarSchema(
        stage(make.user("u1"), make.restaurant("r1", {}), make.order("o1", time))
    )
    assert rows(risks.cancellation_scores(star, JUNE_17)) == [("o1", 0.5, False)]
    assert rows(segments.customer_segments(star)) == [("u1", 0, 1, 0, 0)]
    assert rows(forecast.revenue_forecast(star, JULY_1)) == []
    assert rows(recommendations.recommend(star, JUNE_17)) == []

"""ML model queries. Those with a cutoff date train on earlier rows and predict on the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishledger.learning import forecast, ratings, recommendations, risks, segments
from dishledger.queries.common import build_star


def courier_rating_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's rating adjusted for restaurant effects."""
    return ratings.adjusted_ratings(build_star(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Forecast two weeks of daily revenue per restaurant, with actuals and a naive baseline."""
    return forecast.revenue_forecast(build_star(spark, data_dir), train_cutoff)


def low_rating_model(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict the probability of a low rating for both rated and unrated deliveries."""
    return risks.low_rating_scores(build_star(spark, data_dir), train_cutoff)


def cancellation_model(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2024, 6, 17)
) -> DataFrame:
    """Predict an order's cancellation probability from its user, restaurant and cost."""
    return risks.cancellation_scores(build_star(spark, data_dir), train_cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2024, 6, 17)
) -> DataFrame:
    """Recommend ten products to each customer that they have not ordered yet."""
    return recommendations.recommend(build_star(spark, data_dir), train_cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, revenue and segment (one of five)."""
    return segments.customer_segments(build_star(spark, data_dir))

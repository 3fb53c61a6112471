"""Decompose delivery ratings into courier and restaurant effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dishledger.model.dimensions import closed
from dishledger.model.star import StarSchema
from dishledger.operators.joins import lookup
from dishledger.scratch import pin

# Iterations within one query plan reuse the shuffles of the courier-restaurant pairs, but a
# longer plan is slower to optimize.
_ITERATIONS_PER_CHECKPOINT = 2


def adjusted_ratings(
    star: StarSchema, iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for restaurant effects.

    A rating is modeled as the global mean plus a restaurant effect and a courier effect, fitted by
    alternating least squares. `damping` regularizes the fit like that many extra ratings at the
    mean, so a small sample cannot produce an extreme effect.
    """
    pair_stats = pin(
        closed(star.deliveries)
        .filter("courier_id is not null and rate between 1 and 5")
        .groupBy("courier_id", "restaurant_id")
        .agg(count("*").alias("rated"), F.sum("rate").alias("rate_sum"))
    )
    raw_mean = F.sum("rate_sum") / F.sum("rated")
    global_mean = pair_stats.agg(raw_mean).first()[0] or 0.0

    def fit_effects(
        group_key: str, other_effects: DataFrame, join_key: str
    ) -> DataFrame:
        residual = col("rate_sum") - col("rated") * (global_mean + col("effect"))
        return (
            lookup(pair_stats, other_effects.select(join_key, "effect"), join_key)
            .groupBy(group_key)
            .agg(
                F.sum("rated").alias("rated_count"),
                raw_mean.alias("rate_avg"),
                (F.sum(residual) / (F.sum("rated") + damping)).alias("effect"),
            )
        )

    couriers = pair_stats.groupBy("courier_id").agg(
        F.sum("rated").alias("rated_count"),
        raw_mean.alias("rate_avg"),
        lit(0.0).alias("effect"),
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            couriers = pin(couriers)
        couriers = fit_effects(
            "courier_id",
            fit_effects("restaurant_id", couriers, "courier_id"),
            "restaurant_id",
        )
    return couriers.withColumn("adjusted_rating", global_mean + col("effect")).drop(
        "effect"
    )

"""Predict low-rating and cancellation probabilities with logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    hour,
    isnull,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from dishledger.functions.times import timestamp_lit, seconds_between
from dishledger.model.dimensions import CANCELLED
from dishledger.model.star import StarSchema
from dishledger.operators.joins import lookup
from dishledger.scratch import pin

_NUM_FOLDS = 5
# Target encoding is smoothed with this many pseudo-observations at the base rate.
_PRIOR_OUTCOMES = 20


def low_rating_scores(star: StarSchema, cutoff_date: date) -> DataFrame:
    """Predict the probability of a 1-3 rating for deliveries ordered on or after `cutoff_date`."""
    rating = col("rate")
    minutes = seconds_between(col("order_ts"), col("delivery_ts")).cast("double") / 60
    examples_df = star.deliveries.select(
        col("delivery_id").alias("id"),
        when(rating.between(1, 5), rating <= 3).alias("outcome"),
        (col("order_ts") < timestamp_lit(cutoff_date)).alias("is_past"),
        # Cap at three hours: nearly everyone complains beyond that, and bad timestamps must not
        # dominate the fit.
        when(minutes >= 0, least(minutes, lit(180.0))).alias("minutes"),
        hour("order_ts").alias("hour"),
        "recorded_courier_id",
        "restaurant_id",
    )
    scores_df = score(
        examples_df, ["minutes"], ["hour", "recorded_courier_id", "restaurant_id"]
    )
    return scores_df.toDF("delivery_id", "low_probability", "is_low")


def cancellation_scores(star: StarSchema, cutoff_date: date) -> DataFrame:
    """Predict the cancellation probability for orders that finished on or after `cutoff_date`.

    Uses only features that were available when the order was placed.
    """
    examples_df = star.orders.select(
        col("order_key").alias("id"),
        (col("order_status") == CANCELLED).alias("outcome"),
        (col("ts") < timestamp_lit(cutoff_date)).alias("is_past"),
        when(col("cost") > 0, log("cost")).alias("log_cost"),
        "user_id",
        "restaurant_id",
    )
    scores_df = score(examples_df, ["log_cost"], ["user_id", "restaurant_id"])
    return scores_df.toDF("order_key", "cancel_probability", "cancelled")


def score(
    examples_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Train on the `is_past` rows and return `id`, `probability` and `outcome` for the rest.

    Outcomes of the scored rows are never used for training. Features may be null.
    """
    label = when(col("is_past"), col("outcome").cast("double"))
    fold = when(label.isNotNull(), pmod(xxhash64("id"), lit(_NUM_FOLDS))).otherwise(-1)
    df = pin(examples_df.withColumns({"label": label, "fold": fold}))
    base_rate = df.agg(avg("label")).first()[0]

    if base_rate is None or base_rate in (0, 1):
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        encodings = {
            name: _target_encode_out_of_fold(df, name, base_rate)
            for name in categorical_cols
        }
        for name, encoding_df in encodings.items():
            df = lookup(df, encoding_df, name, "fold")
        df = pin(df.drop(*categorical_cols))
        features = [coalesce(f"{name}_record", lit(0.0)) for name in categorical_cols]
        features += [coalesce(name, lit(0.0)) for name in numeric_cols]
        features += [isnull(name).cast("double") for name in numeric_cols]
        probability = _fit_predict_probability(df.filter("label is not null"), features)
    return df.filter("not is_past").select(
        "id", probability.alias("probability"), "outcome"
    )


def _target_encode_out_of_fold(
    df: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Target-encode a categorical column as a log-odds offset from the base rate, per fold.

    Each fold is encoded using only the other folds' labels. Including its own would leak the
    target and make the model overfit to the encoding.
    """
    counts_df = df.groupBy(column, "fold").agg(
        count("label").alias("seen"), count_if(col("label") == 1).alias("hits")
    )
    window = Window.partitionBy(column)
    num_labeled, num_positive = (
        F.sum(name).over(window) - col(name) for name in ("seen", "hits")
    )
    smoothed_rate = (num_positive + _PRIOR_OUTCOMES * base_rate) / (
        num_labeled + _PRIOR_OUTCOMES
    )
    encoding = log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    return counts_df.select(column, "fold", encoding.alias(f"{column}_record"))


def _fit_predict_probability(train_df: DataFrame, features: Sequence[Column]) -> Column:
    vectors_df = train_df.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(vectors_df)
    terms = [
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

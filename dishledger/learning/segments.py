"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from dishledger.functions.money import TOTAL_TYPE, total
from dishledger.functions.times import day_of, timestamp_lit
from dishledger.model.dimensions import closed
from dishledger.model.star import StarSchema
from dishledger.operators.winners import get_max_timestamp
from dishledger.reports.customers import get_closed_orders_with_revenue
from dishledger.scratch import pin
from dishledger.session import in_parallel

_RFM_FEATURES = ("recency_days", "orders_count", "revenue")


def customer_segments(
    star: StarSchema, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster users with k-means, numbering the segments in ascending order of revenue.

    Keeps the lowest-cost model of `num_runs` initialisations, since a single run can assign a
    whole cluster to one outlier, such as the guest account.
    """
    as_of_date = timestamp_lit(get_max_timestamp(closed(star.orders), "ts")).cast(
        "date"
    )
    rfm_df = pin(
        get_closed_orders_with_revenue(star)
        .groupBy("user_id")
        .agg(
            datediff(as_of_date, F.max(day_of("ts"))).alias("recency_days"),
            count("*").alias("orders_count"),
            greatest(total("revenue"), lit(0)).cast(TOTAL_TYPE).alias("revenue"),
        )
    )
    features = _standardise_features(rfm_df)
    if not features:
        return rfm_df.withColumn("segment", lit(0))

    features_df = rfm_df.withColumn("features", array_to_vector(array(*features)))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.005) for seed in range(num_runs)
    ]
    models = in_parallel(
        star.spark, [partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(cluster_ranks, F.col("prediction")).alias("segment")
    return best_model.transform(features_df).select("user_id", *_RFM_FEATURES, segment)


def _standardise_features(rfm_df: DataFrame) -> list[Column]:
    """Log-transform each non-constant RFM feature and scale it to zero mean and unit variance."""
    log_features = [log1p(name) for name in _RFM_FEATURES]
    stats = rfm_df.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]

"""Approximate metrics from mergeable sketches whose size does not grow with order volume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from dishledger.functions.times import day_of, month_text
from dishledger.model.dimensions import closed
from dishledger.model.marts import aggregate_settled_orders
from dishledger.model.star import StarSchema
from dishledger.sources.warehouse import Table

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    "restaurant_id string, day date, orders_count bigint, customers binary, month string",
    key=("restaurant_id", "day"),
    derived={"month": partial(month_text, "day")},
    partition="month",
)


def build_daily_customer_sketches(star: StarSchema) -> DataFrame:
    """Build a HyperLogLog sketch of the users with a closed order, per restaurant and day."""
    # Hash the id first: sketches ignore the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    return (
        closed(star.orders)
        .groupBy("restaurant_id", day_of("ts").alias("day"))
        .agg(count("*").alias("orders_count"), sketch.alias("customers"))
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate monthly and all-time distinct customers per restaurant."""
    periods = explode(array(month_text("day"), lit("ALL"))).alias("period")
    return (
        sketches.select("*", periods)
        .groupBy("restaurant_id", "period")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )


def estimate_order_value_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per restaurant."""
    order_value = col("total_sum").cast("double")
    return (
        aggregate_settled_orders(star.sales)
        .filter(order_value.isNotNull())
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("orders_count"),
            percentile_approx(order_value, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .selectExpr(
            "restaurant_id",
            "orders_count",
            "found[0] as p50",
            "found[1] as p90",
            "found[2] as p99",
        )
    )

"""Forecast daily revenue per restaurant.

Most restaurants have too few orders to estimate their own trend or weekly seasonality. Both are
therefore fitted at platform level, and the forecast is allocated by recent revenue share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import combinations
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, posexplode

from dishledger.functions.money import zero_if_null
from dishledger.model.star import StarSchema
from dishledger.operators.joins import lookup
from dishledger.scratch import pin

_SHRINKAGE_DAYS = 28


def revenue_forecast(
    star: StarSchema, origin: date, days: int = 14, half_life: int = 42
) -> DataFrame:
    """Forecast revenue for `days` days starting at `origin`, training only on earlier dates.

    The result includes the `actual` revenue and a seasonal naive `baseline`: the same weekday of
    the last training week. Revenue shares use exponential decay, halving every `half_life` days.
    """
    revenue = pin(
        star.settlement.select(
            "restaurant_id",
            datediff("settlement_date", lit(origin)).alias("day"),
            zero_if_null("orders_total_sum").alias("revenue"),
        )
    )
    history = revenue.filter("day < 0").withColumn(
        "revenue", expr("double(greatest(revenue, 0))")
    )
    # Safe to collect: one row per calendar day, regardless of the number of restaurants.
    totals = dict(history.groupBy("day").sum("revenue").collect())
    platform_forecast = posexplode(lit(_forecast_platform_revenue(totals, days))).alias(
        "day", "total"
    )
    forecast_grid = _compute_revenue_shares(history, totals, half_life).select(
        "*", platform_forecast
    )

    actual = revenue.withColumnRenamed("revenue", "actual")
    last_week = revenue.filter("day between -7 and -1").selectExpr(
        "restaurant_id", "day + 7 as weekday", "revenue as baseline"
    )
    return (
        forecast_grid.join(actual, ["restaurant_id", "day"], "left")
        .withColumn("weekday", col("day") % 7)
        .join(last_week, ["restaurant_id", "weekday"], "left")
        .select(
            "restaurant_id",
            date_add(lit(origin), "day").alias("forecast_date"),
            (col("share") * col("total")).alias("forecast"),
            zero_if_null("actual").alias("actual"),
            zero_if_null("baseline").alias("baseline"),
        )
    )


def _forecast_platform_revenue(totals: Mapping[int, float], days: int) -> list[float]:
    """Forecast daily platform revenue as a linear trend times a day-of-week factor.

    All estimates are medians, so they are robust to outliers. The slope is the Theil-Sen estimate
    over all pairs of days with the same weekday. A short history's trend is mostly noise, so the
    slope is smoothly shrunk toward zero: by half at four weeks, and negligibly at four months.
    """
    slopes = [
        (totals[later_day] - totals[day]) / (later_day - day)
        for day, later_day in combinations(sorted(totals), 2)
        if (later_day - day) % 7 == 0
    ]
    # The variance of a fitted slope is inversely proportional to the cube of the number of days.
    slope = (
        median(slopes or [0.0])
        * len(totals) ** 3
        / (len(totals) ** 3 + _SHRINKAGE_DAYS**3)
    )
    intercept = median([total - slope * day for day, total in totals.items()] or [0.0])

    def trend(day: int) -> float:
        return max(intercept + slope * day, 0.0)

    def weekday_factor(day: int) -> float:
        same_weekdays = [d for d in totals if (d - day) % 7 == 0 and trend(d)]
        return median([totals[d] / trend(d) for d in same_weekdays] or [1.0])

    return [trend(day) * weekday_factor(day) for day in range(days)]


def _compute_revenue_shares(
    history: DataFrame, totals: Mapping[int, float], half_life: int
) -> DataFrame:
    """Compute each restaurant's recency-weighted share of platform revenue since its first day.

    Daily platform revenue is capped at twice the median to limit the influence of outliers.
    """
    days = np.array(sorted(totals, reverse=True), dtype=np.int32)
    revenue = np.array([totals[day] for day in days])
    capped_revenue = np.minimum(revenue, 2 * median(totals.values() or [0.0]))
    decay = 2.0 ** (days / half_life)
    columns = {
        "day": days,
        "weight": decay * capped_revenue / np.where(revenue > 0, revenue, 1.0),
        "platform_since": np.cumsum(decay * capped_revenue),
    }
    daily_weights = history.sparkSession.createDataFrame(pa.table(columns))

    shares = (
        lookup(history, daily_weights, "day")
        .groupBy("restaurant_id")
        .agg(F.min("day").alias("day"), expr("sum(revenue * weight) as own"))
        .transform(lookup, daily_weights, "day")
        .selectExpr(
            "restaurant_id", "coalesce(try_divide(own, platform_since), 0) as share"
        )
    )
    # Normalize: new restaurants are measured over fewer days, so raw shares may not sum to 1.
    return shares.withColumn(
        "share", col("share") / (shares.agg(F.sum("share")).first()[0] or 1)
    )

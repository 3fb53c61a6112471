"""Restaurant settlement, revenue and service level reports.

Windows run over daily aggregates, so even the busiest restaurant has one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from dishledger.functions.money import (
    PAYOUT_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    total,
    sum_or_zero,
)
from dishledger.functions.times import (
    month_start,
    month_text,
    seconds_between,
    week_start,
)
from dishledger.model import marts
from dishledger.model.dimensions import CANCELLED, closed
from dishledger.model.star import StarSchema
from dishledger.operators.joins import lookup
from dishledger.operators.ordered import running_sum, with_preceding
from dishledger.scratch import pin


def settlement_by_order(star: StarSchema) -> DataFrame:
    """Return the settlement at order level so that restaurants can reconcile their payouts."""
    by_order = marts.aggregate_settled_orders(star.sales).select(
        "restaurant_id",
        "order_key",
        "settlement_date",
        "line_count",
        "total_sum",
        "bonus_payment_sum",
        "bonus_granted_sum",
    )
    return marts.with_restaurant_payout(
        by_order, star.tariff, "total_sum", "bonus_payment_sum"
    )


def settlement_rollup(star: StarSchema) -> DataFrame:
    """Aggregate payouts per restaurant and month, per restaurant, per month and overall."""
    level_names = lit(["restaurant_month", "restaurant", "month", "total"])
    cube_df = (
        star.settlement.withColumn("settlement_month", month_text("settlement_date"))
        .cube("restaurant_id", "settlement_month")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level"),
            count("*").alias("restaurant_days"),
            F.sum("orders_count").alias("orders_count"),
            total("orders_total_sum").alias("orders_total_sum"),
            total("order_processing_fee", PAYOUT_TYPE).alias("order_processing_fee"),
            total("restaurant_reward_sum", PAYOUT_TYPE).alias("restaurant_reward_sum"),
        )
        .fillna("ALL", ["restaurant_id", "settlement_month"])
    )
    return cube_df.select("level", *cube_df.drop("level").columns)


def payout_carryover(star: StarSchema) -> DataFrame:
    """Compute the daily payable amount, carrying negative rewards forward as debt.

    Payouts are never clawed back, so the cumulative payout is the running maximum of cumulative
    earnings, and the debt is that maximum minus the current cumulative earnings.
    """
    daily_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    prior_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        star.settlement.withColumn(
            "reward", zero_if_null("restaurant_reward_sum", PAYOUT_TYPE)
        )
        .withColumn("earned", F.sum("reward").over(daily_window).cast(PAYOUT_TYPE))
        .withColumn("paid_before", greatest(F.max("earned").over(prior_window), lit(0)))
    )
    return running_totals.selectExpr(
        "restaurant_id",
        "settlement_date",
        "reward",
        f"cast(paid_before - (earned - reward) as {PAYOUT_TYPE}) as debt_before",
        f"cast(greatest(earned - paid_before, 0) as {PAYOUT_TYPE}) as payable",
        f"cast(greatest(paid_before - earned, 0) as {PAYOUT_TYPE}) as debt_after",
    )


def revenue_trend(star: StarSchema) -> DataFrame:
    """Compute daily revenue and running totals per restaurant, filling gaps between settlements."""
    day = col("settlement_date")
    daily_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    fill_end_date = coalesce(date_sub(lead(day).over(daily_window), 1), day)
    daily_revenue = (
        star.settlement.withColumn("covered", sequence(day, fill_end_date))
        .select("*", posexplode("covered").alias("days_later", "day"))
        .select(
            "restaurant_id",
            col("day").alias("settlement_date"),
            zero_if_null(expr("if(days_later = 0, orders_total_sum, null)")).alias(
                "revenue"
            ),
        )
    )
    month_window = Window.partitionBy(
        "restaurant_id", month_start("settlement_date")
    ).orderBy(day)
    totals = daily_revenue.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(daily_window.rowsBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "month_to_date": F.sum("revenue").over(month_window).cast(TOTAL_TYPE),
        }
    )
    revenue_7d = col("revenue_7d").cast("double")
    previous_revenue_7d = lag(revenue_7d, 7).over(daily_window)
    return totals.withColumn(
        "weekly_ratio", try_divide(revenue_7d, previous_revenue_7d)
    )


def top_products(star: StarSchema, top: int = 5) -> DataFrame:
    """Return the top products by revenue per restaurant and month, with their revenue share."""
    group_keys = ["restaurant_id", "month_start"]
    product_sales = pin(
        closed(star.sales)
        .groupBy("restaurant_id", month_start("ts").alias("month_start"), "product_id")
        .agg(
            sum_or_zero("count", "bigint").alias("units"),
            sum_or_zero("total_sum").alias("revenue"),
        )
    )
    # Spark pushes a row_number limit down into each task, ahead of the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    ranked = product_sales.withColumn("sales_rank", row_number().over(rank_window))
    totals = product_sales.groupBy(*group_keys).agg(
        F.sum("revenue").alias("all_revenue")
    )
    product_names = star.products.select("restaurant_id", "product_id", "product_name")
    return (
        ranked.filter(col("sales_rank") <= top)
        .join(totals, group_keys)
        .join(product_names, ["restaurant_id", "product_id"], "left")
        .selectExpr(
            *group_keys,
            "product_id",
            "product_name",
            "units",
            "revenue",
            "sales_rank",
            "try_divide(double(revenue), double(all_revenue)) as revenue_share",
        )
    )


def service_levels(star: StarSchema) -> DataFrame:
    """Compute service level metrics per restaurant and week.

    These include the cancellation rate, exact delivery time percentiles and the average rating.
    """
    group_keys = ["restaurant_id", "week_start"]
    week = week_start("ts").alias("week_start")
    order_stats = star.orders.groupBy("restaurant_id", week).agg(
        count("*").alias("orders_count"),
        avg((col("order_status") == CANCELLED).cast("int")).alias("cancelled_share"),
    )

    duration = seconds_between(col("order_ts"), col("delivery_ts"))
    histogram = (
        closed(star.deliveries)
        .withColumn("seconds", when(duration >= 0, duration.cast("bigint")))
        .groupBy("restaurant_id", week, "seconds")
        .agg(
            count("seconds").alias("timed"),
            F.sum("rate").alias("rate_sum"),
            count("rate").alias("rated"),
        )
        .transform(with_preceding, group_keys, ["seconds"], faster=running_sum("timed"))
    )
    weekly_stats = histogram.groupBy(*group_keys).agg(
        F.sum("timed").alias("timed_deliveries"),
        try_divide(F.sum("rate_sum"), F.sum("rated")).alias("rate_avg"),
    )

    def percentile(percent: int) -> Column:
        condition = (
            f"100 * (coalesce(faster, 0) + timed) >= {percent} * timed_deliveries"
        )
        return expr(f"min(if({condition}, seconds, null))")

    delivery_stats = (
        lookup(histogram, weekly_stats, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max("timed_deliveries").alias("timed_deliveries"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("rate_avg").alias("rate_avg"),
        )
    )
    return order_stats.join(delivery_stats, group_keys, "left").fillna(
        0, ["timed_deliveries"]
    )

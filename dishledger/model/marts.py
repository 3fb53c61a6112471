"""Payout marts: a daily settlement per restaurant and a monthly ledger per courier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, year

from dishledger.functions.money import PAYOUT_TYPE, total
from dishledger.functions.tariff import STANDARD_TARIFF, Tariff
from dishledger.functions.times import day_of
from dishledger.model.dimensions import closed
from dishledger.model.tables import (
    DM_COURIER_LEDGER,
    DM_SETTLEMENT_REPORT,
    LEDGER_MEASURES,
    SETTLEMENT_MEASURES,
)
from dishledger.operators.joins import lookup

SETTLEMENT_COLUMNS = (
    "restaurant_id",
    "restaurant_name",
    "settlement_date",
    *SETTLEMENT_MEASURES,
)
LEDGER_COLUMNS = (
    "courier_id",
    "courier_name",
    "settlement_year",
    "settlement_month",
    *LEDGER_MEASURES,
)


def aggregate_settled_orders(sales: DataFrame) -> DataFrame:
    """Aggregate the sales of closed orders by order and the restaurant that owns the products."""
    return (
        closed(sales)
        .groupBy("order_key", "restaurant_id", "ts")
        .agg(
            count("*").alias("line_count"),
            total("total_sum").alias("total_sum"),
            total("bonus_payment").alias("bonus_payment_sum"),
            total("bonus_grant").alias("bonus_granted_sum"),
        )
        .withColumn("settlement_date", day_of("ts"))
    )


def settlement(order_totals: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute revenue, bonuses, fee and reward per restaurant and day.

    `order_totals` is the output of `aggregate_settled_orders`.
    """
    daily_totals = order_totals.groupBy(*DM_SETTLEMENT_REPORT.key).agg(
        count("*").alias("orders_count"),
        total("total_sum").alias("orders_total_sum"),
        total("bonus_payment_sum").alias("orders_bonus_payment_sum"),
        total("bonus_granted_sum").alias("orders_bonus_granted_sum"),
        F.max("ts").alias("last_order_ts"),
    )
    return with_restaurant_payout(daily_totals, tariff)


def with_restaurant_payout(
    totals: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    revenue_column: str = "orders_total_sum",
    bonus_payment_column: str = "orders_bonus_payment_sum",
) -> DataFrame:
    """Split revenue into the platform's fee and the restaurant's reward."""
    fee = tariff.processing_fee(col(revenue_column))
    reward = tariff.restaurant_reward(col(revenue_column), col(bonus_payment_column))
    return totals.withColumns(
        {"order_processing_fee": fee, "restaurant_reward_sum": reward}
    )


def with_restaurant_name(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the restaurant's current name."""
    return lookup(
        df, restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id"
    )


def order_revenue(sales: DataFrame) -> DataFrame:
    """Compute the total `revenue` of each order that has sales, across all its restaurants."""
    return sales.groupBy("order_key").agg(total("total_sum").alias("revenue"))


def filter_payable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to deliveries of closed orders by known couriers and add their settlement month."""
    return with_ledger_month(closed(deliveries).filter("courier_id is not null"))


def paid_deliveries(deliveries: DataFrame, revenue: DataFrame) -> DataFrame:
    """Join each payable delivery to its order's revenue.

    Revenue is aggregated per order before the join to avoid fan-out between the two fact tables.
    """
    revenue_by_order = revenue.withColumnRenamed("order_key", "recorded_order_id")
    return lookup(
        filter_payable_deliveries(deliveries), revenue_by_order, "recorded_order_id"
    )


def with_ledger_month(df: DataFrame) -> DataFrame:
    """Add the settlement year and month from when the order finished, not when it was placed."""
    return df.withColumns(
        {"settlement_year": year("ts"), "settlement_month": month("ts")}
    )


def ledger(deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute delivery count, revenue, rating, pay and tips per courier and month.

    `deliveries` is the output of `paid_deliveries`.
    """
    monthly_totals = deliveries.groupBy(*DM_COURIER_LEDGER.key).agg(
        count("*").alias("orders_count"),
        total("revenue").alias("orders_total_sum"),
        avg("rate").alias("rate_avg"),
        total("tip_sum").alias("courier_tips_sum"),
    )
    return with_courier_pay(monthly_totals, tariff)


def with_courier_pay(totals: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Derive fee, pay and reward from a month's revenue, mean rating and tips."""
    revenue = col("orders_total_sum")
    pay = tariff.courier_pay(col("rate_avg"), revenue)
    reward = col("courier_order_sum") + tariff.courier_tips(col("courier_tips_sum"))
    return totals.withColumns(
        {
            "order_processing_fee": tariff.processing_fee(revenue),
            "courier_order_sum": pay,
        }
    ).withColumn("courier_reward_sum", reward.cast(PAYOUT_TYPE))


def with_courier_name(df: DataFrame, couriers: DataFrame) -> DataFrame:
    """Add the courier's current name."""
    return lookup(df, couriers.select("courier_id", "courier_name"), "courier_id")

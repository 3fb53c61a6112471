"""Reports on courier pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from dishledger.functions.money import PAYOUT_TYPE, total
from dishledger.model import marts
from dishledger.model.star import StarSchema
from dishledger.model.tables import DM_COURIER_LEDGER
from dishledger.operators.joins import lookup
from dishledger.operators.ordered import running_sum, with_preceding
from dishledger.operators.screening import first_matching_condition
from dishledger.scratch import pin

_LEDGER_KEY = DM_COURIER_LEDGER.key
_MONTH_COLUMNS = ("settlement_year", "settlement_month")


def pay_per_delivery(star: StarSchema) -> DataFrame:
    """Calculate each courier's monthly pay as if the pay floor applied to every delivery."""
    paid_deliveries = pin(
        star.paid_deliveries.select(*_LEDGER_KEY, "revenue", "rate", "tip_sum")
    )
    ledger = marts.ledger(paid_deliveries, star.tariff)
    delivery_pay = star.tariff.courier_pay(col("rate_avg"), col("revenue"))
    pay_floor = star.tariff.pay_floor(col("rate_avg"))
    extra_pay = col("per_delivery_sum") - col("courier_order_sum")
    return (
        lookup(paid_deliveries, ledger, *_LEDGER_KEY, how="inner")
        .groupBy(*_LEDGER_KEY, "orders_count", "courier_order_sum")
        .agg(
            total(delivery_pay, PAYOUT_TYPE).alias("per_delivery_sum"),
            count_if(delivery_pay == pay_floor).alias("floor_deliveries"),
        )
        .withColumn("extra_pay", extra_pay.cast(PAYOUT_TYPE))
    )


def tier_moves(star: StarSchema) -> DataFrame:
    """Return each courier's month-over-month pay tier change and monthly rank by reward."""
    tier = star.tariff.tier_number(col("rate_avg")).alias("tier")
    courier_months = pin(
        star.ledger.select(
            *_LEDGER_KEY, tier, col("courier_reward_sum").alias("reward")
        )
    )
    ranks = (
        courier_months.filter("reward is not null")
        .groupBy(*_MONTH_COLUMNS, "reward")
        .count()
        .transform(
            with_preceding,
            _MONTH_COLUMNS,
            [desc("reward")],
            better_paid=running_sum("count"),
        )
        .selectExpr(
            *_MONTH_COLUMNS, "reward", "coalesce(better_paid, 0) + 1 as reward_rank"
        )
    )
    month_index = col("settlement_year") * 12 + col("settlement_month")
    prev_month_window = (
        Window.partitionBy("courier_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    with_prev_tier = courier_months.withColumn(
        "previous_tier", F.max("tier").over(prev_month_window)
    )
    tier_diff = col("tier") - col("previous_tier")
    change_type = first_matching_condition(
        new=tier_diff.isNull(),
        up=tier_diff > 0,
        down=tier_diff < 0,
        same=tier_diff == 0,
    )
    return lookup(with_prev_tier, ranks, *_MONTH_COLUMNS, "reward").select(
        *_LEDGER_KEY, "tier", "previous_tier", change_type.alias("move"), "reward_rank"
    )

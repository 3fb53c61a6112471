"""Detect data issues that affect payouts and quantify their financial impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    sort_array,
    struct,
    when,
)

from dishledger.functions.money import (
    PAYOUT_TYPE,
    TOTAL_TYPE,
    line_total,
    zero_if_null,
    total,
    sum_or_zero,
)
from dishledger.model import facts, marts
from dishledger.model.dimensions import CANCELLED, closed
from dishledger.model.price_history import (
    detect_price_changes,
    build_price_periods,
    with_menu_price,
)
from dishledger.model.star import StarSchema
from dishledger.operators.joins import among
from dishledger.operators.merge import union_all
from dishledger.operators.screening import filter_accepted, first_matching_condition
from dishledger.operators.winners import last_per_key
from dishledger.scratch import pin
from dishledger.session import in_parallel
from dishledger.sources.staging import DELIVERIES

_MONTH_COLUMNS = ("settlement_year", "settlement_month")


def order_totals(star: StarSchema) -> DataFrame:
    """Return each order with its sales and delivery totals, both aggregated before the join."""
    sales_totals = star.sales.groupBy("order_key").agg(
        count("*").alias("line_count"),
        total("total_sum").alias("total_sum"),
        total("bonus_payment").alias("bonus_payment_sum"),
    )
    delivery_totals = star.deliveries.groupBy("order_key").agg(
        count("*").alias("delivery_count"),
        total("tip_sum").alias("tip_sum"),
        avg("rate").alias("rate_avg"),
    )
    return (
        star.orders.select("order_key", "order_status", "ts")
        .join(sales_totals, "order_key", "left")
        .join(delivery_totals, "order_key", "left")
        .fillna(0, ["line_count", "delivery_count"])
    )


def order_findings(star: StarSchema) -> DataFrame:
    """Return one row per failed sales or delivery check for each closed order."""
    sales_totals = (
        closed(star.sales)
        .groupBy("order_key")
        .agg(
            total("total_sum").alias("sales_sum"),
            F.min("restaurant_id").alias("first_seller"),
            F.max("restaurant_id").alias("last_seller"),
        )
    )
    delivery_counts = (
        closed(star.deliveries)
        .groupBy("order_key")
        .agg(count("*").alias("deliveries"), count("courier_id").alias("with_courier"))
    )
    checks = {
        "no_sales": "first_seller is null",
        "other_restaurant": "first_seller != restaurant_id or last_seller != restaurant_id",
        "cost_differs": "cost != sales_sum",
        "no_delivery": "deliveries is null",
        "several_deliveries": "deliveries > 1",
        "no_courier": "with_courier < deliveries",
    }
    findings = array(
        *[when(expr(condition), name) for name, condition in checks.items()]
    )
    orders = closed(star.orders).join(sales_totals, "order_key", "left")
    return orders.join(delivery_counts, "order_key", "left").select(
        "order_key",
        explode(array_compact(findings)).alias("finding"),
        "restaurant_id",
        "cost",
        "sales_sum",
    )


def shared_products(star: StarSchema) -> DataFrame:
    """Find product ids that appear on multiple menus and the resulting overcounted revenue.

    Each product's restaurant ids are collected into one row because the output includes the list.
    """
    shared_ids = pin(
        star.products.groupBy("product_id")
        .agg(
            count("*").alias("restaurant_count"),
            sort_array(collect_list("restaurant_id")).alias("restaurant_ids"),
        )
        .filter("restaurant_count > 1")
    )
    booked_revenue = (
        closed(star.sales)
        .groupBy("order_key", "product_id")
        .agg(total("total_sum").alias("booked"), F.max("total_sum").alias("sold"))
        .transform(among, shared_ids, "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("orders_count"),
            total("booked").alias("booked_sum"),
            total(col("booked") - col("sold")).alias("overcounted_sum"),
        )
    )
    return shared_ids.join(booked_revenue, "product_id", "left").fillna(0)


def reconciliation(star: StarSchema) -> DataFrame:
    """Build and reconcile the settlement and ledger marts; see `reconcile`."""
    sales, deliveries = star.sales, closed(star.deliveries).drop("address")
    settled_orders, deliveries = in_parallel(
        star.spark,
        [lambda: pin(marts.aggregate_settled_orders(sales)), lambda: pin(deliveries)],
    )
    paid_deliveries = marts.paid_deliveries(
        deliveries, marts.order_revenue(settled_orders)
    )
    settlement = marts.settlement(settled_orders, star.tariff)
    ledger = marts.ledger(paid_deliveries, star.tariff)
    return reconcile(settlement, ledger, settled_orders, deliveries)


def reconcile(
    settlement: DataFrame,
    ledger: DataFrame,
    settled_orders: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Break down the monthly revenue difference between the settlement and ledger marts.

    The ledger omits orders not delivered by a known courier and overcounts those delivered more
    than once. Evaluating the result fails unless these cases explain the difference exactly.
    """
    delivery_counts = deliveries.groupBy("order_key").agg(
        count("courier_id").alias("trips")
    )
    orders = marts.with_ledger_month(settled_orders).join(
        delivery_counts, "order_key", "left"
    )
    revenue_sources = [
        settlement.selectExpr(
            "year(settlement_date) as settlement_year",
            "month(settlement_date) as settlement_month",
            "orders_total_sum as settlement_revenue",
            "order_processing_fee as fee_sum",
        ),
        orders.selectExpr(
            *_MONTH_COLUMNS,
            "if(trips > 0, null, total_sum) as undelivered_revenue",
            "if(trips > 1, total_sum * int(trips - 1), null) as repeated_revenue",
        ),
        ledger.selectExpr(
            *_MONTH_COLUMNS,
            "orders_total_sum as ledger_revenue",
            "courier_order_sum as courier_pay_sum",
        ),
    ]
    revenue_columns = (
        "settlement_revenue",
        "undelivered_revenue",
        "repeated_revenue",
        "ledger_revenue",
    )
    monthly_totals = (
        union_all(revenue_sources)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            *[sum_or_zero(name).alias(name) for name in revenue_columns],
            *[
                sum_or_zero(name, PAYOUT_TYPE).alias(name)
                for name in ("fee_sum", "courier_pay_sum")
            ],
        )
    )
    expected_revenue = expr(
        "settlement_revenue - undelivered_revenue + repeated_revenue"
    )
    is_reconciled = col("ledger_revenue") == expected_revenue
    error_message = format_string(
        "The revenue of %04d-%02d does not reconcile", *_MONTH_COLUMNS
    )
    margin = (col("fee_sum") - col("courier_pay_sum")).cast(PAYOUT_TYPE)
    validated = monthly_totals.filter(
        assert_true(is_reconciled, error_message).isNull()
    )
    return validated.withColumn("platform_margin", margin)


def status_flips(star: StarSchema) -> DataFrame:
    """Return revenue adjustments for orders whose latest and stored final statuses differ."""
    versions = star.order_documents.filter("ts is not null").selectExpr(
        "order_key", "order_status as latest_status", "ts as latest_ts", "row_id"
    )
    changed_orders = (
        star.orders.selectExpr(
            "order_key", "order_status as stored_status", "ts as stored_ts"
        )
        .join(
            last_per_key(versions, ["order_key"], ["latest_ts", "row_id"]), "order_key"
        )
        .filter("latest_status != stored_status")
        .join(marts.order_revenue(star.sales), "order_key", "left")
    )
    sign = when(col("latest_status") == CANCELLED, -1).otherwise(1)
    return changed_orders.select(
        "order_key",
        "stored_status",
        "stored_ts",
        "latest_status",
        "latest_ts",
        (sign * zero_if_null("revenue")).cast(TOTAL_TYPE).alias("revenue_adjustment"),
    )


def delivery_revisions(star: StarSchema) -> DataFrame:
    """Find deliveries whose rating or tip changed after the version stored in the fact table."""
    record = struct("loaded_at", "payload", "recorded_courier_id", "rate", "tip_sum")
    revised = (
        filter_accepted(facts.validate_deliveries(star.sound(DELIVERIES)))
        .groupBy("delivery_id")
        .agg(F.min(record).alias("kept"), F.max(record).alias("latest"))
        .filter("not (kept.rate <=> latest.rate and kept.tip_sum <=> latest.tip_sum)")
    )
    tip_change = zero_if_null("latest.tip_sum") - zero_if_null("kept.tip_sum")
    return revised.select(
        "delivery_id",
        col("kept.recorded_courier_id").alias("courier_id"),
        col("kept.rate").alias("first_rate"),
        col("latest.rate").alias("latest_rate"),
        col("kept.tip_sum").alias("first_tip"),
        col("latest.tip_sum").alias("latest_tip"),
        star.tariff.courier_tips(tip_change).alias("reward_adjustment"),
    )


def sale_prices(star: StarSchema) -> DataFrame:
    """Compare each sale's price with the menu price in effect when its order finished."""
    sales = star.sales.select(*facts.SALE_KEY, "ts", "count", "price")
    sales, periods = in_parallel(
        star.spark,
        [
            lambda: pin(sales),
            lambda: build_price_periods(
                detect_price_changes(star.restaurant_documents, star.restaurants)
            ),
        ],
    )
    price_diff = col("price") - col("menu_price")
    price_status = first_matching_condition(
        off_menu=~col("on_menu"),
        unknown=price_diff.isNull(),
        match=price_diff == 0,
        below=price_diff < 0,
        above=price_diff > 0,
    )
    return with_menu_price(sales, periods).select(
        *facts.SALE_KEY,
        "price",
        "menu_price",
        price_status.alias("verdict"),
        line_total(col("count"), price_diff).alias("difference_sum"),
    )

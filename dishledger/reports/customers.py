"""Reports on customers: loyalty balances, retention, linked accounts and basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, greatest, lit

from dishledger.functions.money import TOTAL_TYPE, zero_if_null, total, sum_or_zero
from dishledger.functions.times import week_start
from dishledger.model import marts
from dishledger.model.dimensions import closed
from dishledger.model.star import StarSchema
from dishledger.operators.components import connected_components
from dishledger.operators.itemsets import find_frequent_itemsets
from dishledger.operators.joins import lookup
from dishledger.operators.ordered import running_sum, with_preceding
from dishledger.scratch import pin


def get_closed_orders_with_revenue(star: StarSchema) -> DataFrame:
    """Return every closed order with its `revenue`, which is null if it has no sales."""
    return closed(star.orders).join(
        marts.order_revenue(closed(star.sales)), "order_key", "left"
    )


def bonus_balance(star: StarSchema) -> DataFrame:
    """Calculate each user's loyalty balance after every closed order and flag overdrafts."""
    transactions = (
        closed(star.sales)
        .groupBy("order_key")
        .agg(
            sum_or_zero("bonus_grant").alias("granted"),
            sum_or_zero("bonus_payment").alias("spent"),
        )
        .join(star.orders.select("order_key", "user_id", "ts"), "order_key")
        .withColumn("change", col("granted") - col("spent"))
    )
    running_balances = with_preceding(
        transactions, ["user_id"], ["ts", "order_key"], before=running_sum("change")
    )
    opening_balance = zero_if_null("before")
    return running_balances.select(
        "user_id",
        "order_key",
        "ts",
        "granted",
        "spent",
        (opening_balance + col("change")).cast(TOTAL_TYPE).alias("balance"),
        (col("spent") > greatest(opening_balance, lit(0))).alias("overdrawn"),
    )


def cohorts(star: StarSchema) -> DataFrame:
    """Calculate weekly retention and revenue per cohort (week of a user's first closed order)."""
    user_weeks = (
        get_closed_orders_with_revenue(star)
        .groupBy("user_id", week_start("ts").alias("week"))
        .agg(count("*").alias("orders_count"), total("revenue").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_metrics = user_weeks.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_users"),
        F.sum("orders_count").alias("orders_count"),
        sum_or_zero("revenue").alias("revenue"),
    )
    # Every user is active in their first week, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_metrics.withColumn("cohort_users", cohort_users).selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_users",
        "active_users",
        "active_users / cohort_users as retention",
        "orders_count",
        "revenue",
    )


def linked_accounts(star: StarSchema, max_addresses: int = 10) -> DataFrame:
    """Group users into connected components by shared delivery address.

    Accounts with more than `max_addresses` addresses are treated as shared (e.g. guest checkout)
    and excluded, because they would link unrelated users.
    """
    user_addresses = pin(
        star.deliveries.selectExpr("user_id", "lower(trim(address)) as address")
        .filter("user_id is not null and address != ''")
        .distinct()
    )
    accounts = (
        user_addresses.groupBy("user_id")
        .agg(count("*").alias("address_count"))
        .filter(col("address_count") <= max_addresses)
    )
    # Link all users at an address to one representative, so it needs only one edge per user.
    personal_addresses = lookup(user_addresses, accounts, "user_id", how="inner")
    representatives = personal_addresses.groupBy("address").agg(
        F.min("user_id").alias("other")
    )
    edges = lookup(personal_addresses, representatives, "address").select(
        "user_id", "other"
    )

    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = pin(
        accounts.join(components, "user_id", "left").withColumn(
            "component", coalesce("component", "user_id")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").selectExpr(
        "user_id", "group_id", "group_size", "int(address_count) as address_count"
    )


def frequent_baskets(
    star: StarSchema, min_baskets: int = 5, min_support: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find frequent itemsets of two or more products ordered together at each restaurant."""
    items = closed(star.sales).selectExpr(
        "restaurant_id as shop", "order_key as basket", "product_id as item"
    )
    return find_frequent_itemsets(items, min_baskets, min_support).selectExpr(
        "shop as restaurant_id",
        "array_join(items, ',') as product_ids",
        "size(items) as set_size",
        "baskets as basket_count",
        "baskets / all_baskets as support",
    )

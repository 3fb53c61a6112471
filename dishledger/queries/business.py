"""Reports and exports on restaurants, couriers and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishledger.plans import exports
from dishledger.queries.common import create_temp_warehouse, build_star
from dishledger.reports import couriers, customers, estimates, restaurants


def settlement_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement amounts for each order."""
    return restaurants.settlement_by_order(build_star(spark, data_dir))


def settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payouts per restaurant and month, with subtotals and a grand total."""
    return restaurants.settlement_rollup(build_star(spark, data_dir))


def restaurant_payout_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payable amounts, with negative rewards carried forward as debt."""
    return restaurants.payout_carryover(build_star(spark, data_dir))


def restaurant_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling seven-day and month-to-date totals."""
    return restaurants.revenue_trend(build_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per restaurant and month."""
    return restaurants.top_products(build_star(spark, data_dir))


def restaurant_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cancellations, delivery times and ratings per restaurant."""
    return restaurants.service_levels(build_star(spark, data_dir))


def sales_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales and all their dimensions as a denormalized table, and read it back."""
    return exports.export_flat_sales(
        create_temp_warehouse(spark), build_star(spark, data_dir)
    )


def statement_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each restaurant's monthly statement as JSON, and read it back."""
    warehouse = create_temp_warehouse(spark)
    exports.export_statements(warehouse, build_star(spark, data_dir))
    return exports.read_statements(warehouse)


def approx_restaurant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per restaurant and period from stored daily sketches."""
    sketches = estimates.build_daily_customer_sketches(build_star(spark, data_dir))
    stored_sketches = create_temp_warehouse(spark).store(
        estimates.CUSTOMER_SKETCHES, sketches
    )
    return estimates.estimate_customers_per_period(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per restaurant."""
    return estimates.estimate_order_value_quantiles(build_star(spark, data_dir))


def courier_pay_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate what couriers would earn if the pay floor applied to each delivery."""
    return couriers.pay_per_delivery(build_star(spark, data_dir))


def courier_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's month-over-month pay tier changes and rank by reward."""
    return couriers.tier_moves(build_star(spark, data_dir))


def user_bonus_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running loyalty balance and the orders that overdrew it."""
    return customers.bonus_balance(build_star(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue by cohort (week of the first closed order)."""
    return customers.cohorts(build_star(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared delivery addresses."""
    return customers.linked_accounts(build_star(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of dishes ordered together at each restaurant."""
    return customers.frequent_baskets(build_star(spark, data_dir))

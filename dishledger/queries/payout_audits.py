"""Audits of the data used to calculate payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishledger.model.price_history import (
    PRICE_HISTORY,
    detect_price_changes,
    build_price_periods,
)
from dishledger.queries.common import create_temp_warehouse, build_star
from dishledger.reports import audits


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its sales and delivery totals."""
    return audits.order_totals(build_star(spark, data_dir))


def order_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed orders whose sales or deliveries would cause an incorrect payout."""
    return audits.order_findings(build_star(spark, data_dir))


def shared_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids that appear on multiple menus and the resulting overcounted revenue."""
    return audits.shared_products(build_star(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly settlement and ledger revenue; fail on any unexplained difference."""
    return audits.reconciliation(build_star(spark, data_dir))


def order_status_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose final status changed after it was stored, with the affected revenue."""
    return audits.status_flips(build_star(spark, data_dir))


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings and tips that were revised after the delivery was stored."""
    return audits.delivery_revisions(build_star(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's menu price history, with one row per validity period."""
    star = build_star(spark, data_dir)
    periods = build_price_periods(
        detect_price_changes(star.restaurant_documents, star.restaurants)
    )
    return create_temp_warehouse(spark).store(PRICE_HISTORY, periods)


def sale_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the menu price in effect at the time."""
    return audits.sale_prices(build_star(spark, data_dir))

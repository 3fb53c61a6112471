"""Run an initial load of all staged rows and return each warehouse table with its business keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishledger.model import tables
from dishledger.model.facts import SALE_KEY, SALE_MEASURES
from dishledger.model.marts import LEDGER_COLUMNS, SETTLEMENT_COLUMNS
from dishledger.plans.monthly import LEDGER_INPUTS, update_ledger
from dishledger.queries.common import run_initial_load
from dishledger.sources.warehouse import Table

USER_COLUMNS = ("user_id", "user_name", "user_login")
RESTAURANT_COLUMNS = ("restaurant_id", "restaurant_name", "active_from", "active_to")
TIME_COLUMNS = ("ts", "year", "month")
COURIER_COLUMNS = ("courier_id", "courier_name")
PRODUCT_COLUMNS = (
    "restaurant_id",
    "product_id",
    "product_name",
    "product_price",
    "active_from",
    "active_to",
)
ORDER_COLUMNS = ("order_key", "order_status", "user_id", "restaurant_id", "ts")
SALE_COLUMNS = (*SALE_KEY, *SALE_MEASURES)
DELIVERY_COLUMNS = ("delivery_id", "order_key", "courier_id", "rate", "tip_sum")


def _load_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return run_initial_load(spark, data_dir, table).read(table)


def dm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and login for each user."""
    return _load_and_read(spark, data_dir, tables.DM_USERS).select("id", *USER_COLUMNS)


def dm_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's current name and validity dates."""
    return _load_and_read(spark, data_dir, tables.DM_RESTAURANTS).select(
        "id", *RESTAURANT_COLUMNS
    )


def dm_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which orders were closed or cancelled."""
    return _load_and_read(spark, data_dir, tables.DM_TIMESTAMPS).select(
        "id", *TIME_COLUMNS
    )


def dm_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier with their most recently staged name."""
    return _load_and_read(spark, data_dir, tables.DM_COURIERS).select(
        "id", *COURIER_COLUMNS
    )


def dm_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product ever listed on a menu, with its latest name and price."""
    return _load_and_read(spark, data_dir, tables.DM_PRODUCTS).select(
        "id", *PRODUCT_COLUMNS
    )


def dm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished orders with a matching user, restaurant and timestamp."""
    return _load_and_read(spark, data_dir, tables.DM_ORDERS).select(
        "id", *ORDER_COLUMNS
    )


def fct_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, price and bonuses per order and product."""
    return _load_and_read(spark, data_dir, tables.FCT_PRODUCT_SALES).select(
        *SALE_COLUMNS
    )


def fct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's rating and tip, even if it has no matching order or courier."""
    return _load_and_read(spark, data_dir, tables.FCT_DELIVERIES).select(
        *DELIVERY_COLUMNS
    )


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, platform fees and payouts per restaurant."""
    return _load_and_read(spark, data_dir, tables.DM_SETTLEMENT_REPORT).select(
        *SETTLEMENT_COLUMNS
    )


def courier_ledger(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Return each courier's pay and tips for a range of months (all months by default)."""
    warehouse = run_initial_load(spark, data_dir, *LEDGER_INPUTS)
    update_ledger(warehouse, first_month, last_month)
    return warehouse.read(tables.DM_COURIER_LEDGER).select(*LEDGER_COLUMNS)

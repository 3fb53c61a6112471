"""Run initial and incremental loads and return each table with the incremental action per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishledger.model import tables
from dishledger.model.marts import LEDGER_COLUMNS, SETTLEMENT_COLUMNS
from dishledger.plans.monthly import LEDGER_INPUTS, update_ledger
from dishledger.queries import first_loads
from dishledger.queries.common import (
    IncrementalLoadResult,
    run_initial_and_incremental_loads,
)
from dishledger.sources.warehouse import Table


def _get_increment_result(
    spark: SparkSession, data_dir: str, table: Table, columns: tuple[str, ...]
) -> DataFrame:
    rows = run_initial_and_incremental_loads(spark, data_dir, table).outcome(table)
    return rows.select(*columns, "action", "cursor_ts")


def _with_previous_value(
    result: IncrementalLoadResult, table: Table, column: str, name: str
) -> DataFrame:
    previous_values = result.first.read(table).select(
        *table.key, col(column).alias(name)
    )
    return result.outcome(table).join(previous_values, list(table.key), "left")


def dm_users_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users changed after the cursor, overwriting name and login."""
    return _get_increment_result(
        spark, data_dir, tables.DM_USERS, first_loads.USER_COLUMNS
    )


def dm_restaurants_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restaurants changed after the cursor, updating names but not validity dates."""
    return _get_increment_result(
        spark, data_dir, tables.DM_RESTAURANTS, first_loads.RESTAURANT_COLUMNS
    )


def dm_timestamps_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the completion timestamps of orders updated after the cursor."""
    return _get_increment_result(
        spark, data_dir, tables.DM_TIMESTAMPS, first_loads.TIME_COLUMNS
    )


def dm_couriers_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only new or renamed couriers."""
    result = run_initial_and_incremental_loads(spark, data_dir, tables.DM_COURIERS)
    rows = _with_previous_value(
        result, tables.DM_COURIERS, "courier_name", "previous_name"
    )
    return rows.select(*first_loads.COURIER_COLUMNS, "previous_name", "action")


def dm_products_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products from menus changed after the cursor, overwriting names and prices."""
    return _get_increment_result(
        spark, data_dir, tables.DM_PRODUCTS, first_loads.PRODUCT_COLUMNS
    )


def dm_orders_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders that finished after the cursor. Existing orders are never updated."""
    return _get_increment_result(
        spark, data_dir, tables.DM_ORDERS, first_loads.ORDER_COLUMNS
    )


def fct_product_sales_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sale lines from events after the cursor, skipping existing keys."""
    return _get_increment_result(
        spark, data_dir, tables.FCT_PRODUCT_SALES, first_loads.SALE_COLUMNS
    )


def fct_deliveries_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries ordered after the cursor, skipping existing keys."""
    return _get_increment_result(
        spark, data_dir, tables.FCT_DELIVERIES, first_loads.DELIVERY_COLUMNS
    )


def settlement_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add orders closed after the cursor to each restaurant's daily totals."""
    return _get_increment_result(
        spark, data_dir, tables.DM_SETTLEMENT_REPORT, SETTLEMENT_COLUMNS
    )


def courier_ledger_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all ledger months after each load; the second run overwrites the measures."""
    result = run_initial_and_incremental_loads(
        spark, data_dir, *LEDGER_INPUTS, then=update_ledger
    )
    ledger = tables.DM_COURIER_LEDGER
    rows = _with_previous_value(
        result, ledger, "courier_reward_sum", "previous_reward_sum"
    )
    return rows.select(*LEDGER_COLUMNS, "previous_reward_sum", "action")

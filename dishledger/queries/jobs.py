"""End-to-end scheduled jobs and their follow-up repair jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dishledger.model.marts import LEDGER_COLUMNS, SETTLEMENT_COLUMNS
from dishledger.model.star import RebuiltStarSchema
from dishledger.model.tables import (
    DM_COURIER_LEDGER,
    DM_SETTLEMENT_REPORT,
    FCT_DELIVERIES,
    FCT_PRODUCT_SALES,
)
from dishledger.plans import daily, drills, monthly, repairs, takeover
from dishledger.plans.layers import DAILY_TABLES, run_loads
from dishledger.queries.common import (
    FIRST_RUN_CUTOFF,
    run_initial_and_incremental_loads,
    create_temp_warehouse,
)
from dishledger.reports import warehouse_health
from dishledger.sources.staging import SETTINGS, Staging
from dishledger.sources.warehouse import Warehouse


def _open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return (
        create_temp_warehouse(spark)
        if warehouse_dir is None
        else Warehouse(spark, warehouse_dir)
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 7, 15),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Stage both feeds, load all nine tables, and return their row counts, totals and cursors."""
    warehouse = _open_warehouse(spark, warehouse_dir)
    daily.run_daily_refresh(warehouse, Staging.in_folder(spark, data_dir), run_date)
    return daily.summary(warehouse)


def daily_catchup(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 7, 12),
    end_date: date = date(2024, 7, 15),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily load for each missed day and return the resulting settlement report."""
    warehouse = _open_warehouse(spark, warehouse_dir)
    daily.catch_up_loads(
        warehouse, Staging.in_folder(spark, data_dir), start_date, end_date
    )
    return warehouse.read(DM_SETTLEMENT_REPORT).select(*SETTLEMENT_COLUMNS)


def feed_catchup_close(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 7, 11),
    end_date: date = date(2024, 7, 14),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Stage the feeds and load each missed day, then close all months and return the ledger."""
    warehouse = _open_warehouse(spark, warehouse_dir)
    daily.catch_up(warehouse, Staging.in_folder(spark, data_dir), start_date, end_date)
    monthly.close_all_months(warehouse, start_date, end_date)
    return warehouse.read(DM_COURIER_LEDGER).select(*LEDGER_COLUMNS)


def warehouse_takeover(
    spark: SparkSession,
    data_dir: str,
    handed_over: datetime = datetime(2024, 6, 16),
    cursors: DataFrame | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Migrate a warehouse and its cursors, resume loading, and summarize the changes per table."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = _open_warehouse(spark, warehouse_dir)
    cursors = staging.raw(SETTINGS) if cursors is None else cursors
    star = takeover.build_migration_star(warehouse, staging, handed_over)
    takeover.migrate_tables(warehouse, star, cursors)
    takeover.migrate_cursors(warehouse, cursors)

    resumed_warehouse = Warehouse(spark, warehouse.root)
    run_loads(resumed_warehouse, staging)
    return daily.summarize_changes_since(warehouse, resumed_warehouse)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a daily load twice between data and cursor writes, restart, and summarize tables."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_loads(warehouse, staging.before(FIRST_RUN_CUTOFF))
    crash_tables = [FCT_PRODUCT_SALES, DM_SETTLEMENT_REPORT]
    return daily.summary(
        drills.load_with_simulated_crashes(warehouse.root, staging, crash_tables)
    )


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 4, 1),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily load and the monthly close for the run date; the close is idempotent."""
    warehouse = _open_warehouse(spark, warehouse_dir)
    daily.load_day(warehouse, Staging.in_folder(spark, data_dir), run_date)
    monthly.close_month(warehouse, run_date)
    monthly.close_month(warehouse, run_date)
    return warehouse.read(DM_COURIER_LEDGER).select(*LEDGER_COLUMNS)


def delivery_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill foreign keys for stored deliveries whose order or courier arrived late."""
    warehouse = run_initial_and_incremental_loads(
        spark, data_dir, FCT_DELIVERIES
    ).warehouse
    return repairs.repair_delivery_keys(
        warehouse, RebuiltStarSchema(warehouse.snapshot())
    )


def settlement_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the restaurant-days affected by late-arriving rows and return the adjustments."""
    return repairs.repair_settlement(
        run_initial_and_incremental_loads(
            spark, data_dir, DM_SETTLEMENT_REPORT
        ).warehouse
    )


def courier_ledger_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the courier-months affected by late-arriving rows and return the adjustments."""
    warehouse = run_initial_and_incremental_loads(
        spark, data_dir, *monthly.LEDGER_INPUTS
    ).warehouse
    monthly.update_ledger(warehouse)
    return repairs.repair_ledger(warehouse)


def late_rows_reload(
    spark: SparkSession, data_dir: str, look_back: timedelta = timedelta(days=14)
) -> DataFrame:
    """Load late-arriving rows up to `look_back` behind the cursors and return the adjustments."""
    warehouse = run_initial_and_incremental_loads(
        spark, data_dir, *DAILY_TABLES
    ).warehouse
    return repairs.reload_late_rows(warehouse, look_back)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness and the referential integrity of surrogate keys after two loads."""
    warehouse = run_initial_and_incremental_loads(
        spark, data_dir, *DAILY_TABLES
    ).warehouse
    monthly.update_ledger(warehouse)
    return warehouse_health.integrity(warehouse)

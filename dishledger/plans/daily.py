"""The daily job, backfills for missed runs, and summaries of the stored tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from dishledger.functions.money import PAYOUT_TYPE, total
from dishledger.functions.tariff import STANDARD_TARIFF, Tariff
from dishledger.functions.times import as_moment, timestamp_lit
from dishledger.model.tables import DM_COURIERS, DM_SETTLEMENT_REPORT, FCT_PRODUCT_SALES
from dishledger.operators.merge import union_all
from dishledger.plans.ingest import (
    stage_courier_roster,
    stage_delivery_days,
    get_unprocessed_responses,
)
from dishledger.plans.layers import DAILY_TABLES, run_loads
from dishledger.session import in_parallel
from dishledger.sources.pages import Feed
from dishledger.sources.staging import (
    COURIER_PAGES,
    COURIERS,
    DELIVERIES,
    DELIVERY_PAGES,
    InputTable,
    Source,
    Staging,
)
from dishledger.sources.warehouse import AUDIT_COLUMNS, Snapshot, Table, Warehouse

_RUNS_CURSOR = "daily_runs"
_RUN_DELAY = timedelta(days=1, hours=6)
_CONTROL_TOTALS = {
    FCT_PRODUCT_SALES: "total_sum",
    DM_SETTLEMENT_REPORT: "restaurant_reward_sum",
}


def run_daily_refresh(
    warehouse: Warehouse,
    staging: Staging,
    run_date: date,
    tariff: Tariff = STANDARD_TARIFF,
    last_day: date = date.max,
) -> dict[str, int]:
    """Stage both feeds and run the daily load; return the number of changed rows per table.

    Every pull that is new or has new responses is staged, regardless of its date. Already processed
    pulls are not reparsed. Deliveries ordered after `last_day` are deferred to a later run.
    """

    def read_feed(source: Source, response_log: InputTable) -> Feed:
        return Feed(
            get_unprocessed_responses(warehouse, source, staging.raw(response_log))
        )

    def stage_deliveries() -> None:
        stage_delivery_days(
            warehouse, read_feed(DELIVERIES, DELIVERY_PAGES), last_day=last_day
        )

    def stage_couriers() -> None:
        stage_courier_roster(warehouse, read_feed(COURIERS, COURIER_PAGES))

    stage_feeds = partial(
        in_parallel, warehouse.spark, [stage_deliveries, stage_couriers]
    )
    change_counts = run_loads(
        warehouse, staging, tariff=tariff, stage_feeds=stage_feeds
    )
    _record_run(warehouse, run_date)
    return change_counts


def load_day(
    warehouse: Warehouse,
    staging: Staging,
    run_date: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> dict[str, int]:
    """Load dimensions, facts and settlement from staging, then record the run as completed."""
    change_counts = run_loads(warehouse, staging, tariff=tariff)
    _record_run(warehouse, run_date)
    return change_counts


def catch_up(
    warehouse: Warehouse,
    staging: Staging,
    first_date: date,
    last_date: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> list[date]:
    """Backfill the missing daily runs from `first_date` to `last_date`, oldest first.

    Each run stages the feeds up to its date and reads its input as of its scheduled time, 06:00 the
    next day. The run for `last_date` reads all input. Completed dates are skipped, so an
    interrupted backfill can safely be restarted. Returns the dates that were run.
    """
    missing_dates = get_missing_run_dates(warehouse, first_date, last_date)
    for day in missing_dates:
        if day == last_date:
            run_daily_refresh(warehouse, staging, day, tariff)
        else:
            run_daily_refresh(
                warehouse, staging.before(as_moment(day) + _RUN_DELAY), day, tariff, day
            )
    return missing_dates


def catch_up_loads(
    warehouse: Warehouse,
    staging: Staging,
    first_date: date,
    last_date: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> list[date]:
    """Backfill like `catch_up`, but run only the loads, for feeds staged by another system.

    Each run reads staging as of the start of its day. The run for `last_date` reads all input.
    """
    missing_dates = get_missing_run_dates(warehouse, first_date, last_date)
    for day in missing_dates:
        load_day(
            warehouse, staging if day == last_date else staging.before(day), day, tariff
        )
    return missing_dates


def get_completed_run_dates(snapshot: Snapshot) -> list[date]:
    """Return the run dates for which the daily load has succeeded."""
    return [
        date.fromisoformat(day)
        for day in snapshot.cursor(_RUNS_CURSOR).get("finished", [])
    ]


def get_missing_run_dates(
    snapshot: Snapshot, first_date: date, last_date: date
) -> list[date]:
    """Return the dates in the inclusive range for which the daily load has not succeeded."""
    if last_date < first_date:
        raise ValueError(
            f"The last run date {last_date} lies before the first, {first_date}"
        )
    days = (
        first_date + timedelta(days=n) for n in range((last_date - first_date).days + 1)
    )
    return sorted(set(days) - set(get_completed_run_dates(snapshot)))


def summary(snapshot: Snapshot) -> DataFrame:
    """Return the stored row count, control total and cursor of each table in the daily load."""
    return summarize_changes_since(snapshot, snapshot).drop(
        "start_cursor_ts", "rows_inserted", "rows_updated"
    )


def summarize_changes_since(baseline: Snapshot, current: Snapshot) -> DataFrame:
    """Return the `summary` plus each table's baseline cursor and insert and update counts since."""

    def summarize_table(table: Table) -> DataFrame:
        amount = _CONTROL_TOTALS.get(table, lit(None).cast(PAYOUT_TYPE))
        # Omit the courier cursor: it is a wall-clock time and says nothing about the data.
        start_cursor, end_cursor = (
            timestamp_lit(
                None if table is DM_COURIERS else snapshot.cursor_time(table.name)
            )
            for snapshot in (baseline, current)
        )
        is_inserted, is_written = (
            col(name) > baseline.version for name in AUDIT_COLUMNS
        )
        return _read_rows_for_summary(current, table).agg(
            lit(table.name).alias("entity_name"),
            start_cursor.alias("start_cursor_ts"),
            count_if(is_inserted).alias("rows_inserted"),
            count_if(is_written & ~is_inserted).alias("rows_updated"),
            count("*").alias("row_count"),
            total(amount, PAYOUT_TYPE).alias("amount_sum"),
            end_cursor.alias("cursor_ts"),
        )

    return union_all(map(summarize_table, DAILY_TABLES))


def _read_rows_for_summary(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read the current rows, shuffling only key and audit columns when deduplicating versions."""
    if table.versioned and len(snapshot.folders(table)) > 1:
        return table.last_versions(
            snapshot.scan(table).select(*table.key, *AUDIT_COLUMNS)
        )
    return snapshot.read(table)


def _record_run(warehouse: Warehouse, run_date: date) -> None:
    with warehouse.update() as update:
        completed_dates = sorted({*get_completed_run_dates(update), run_date})
        update.save_cursor(
            _RUNS_CURSOR, finished=[day.isoformat() for day in completed_dates]
        )

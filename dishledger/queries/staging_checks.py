"""Staging data quality checks: invalid, rejected, pending and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishledger.model.star import StagedStarSchema
from dishledger.plans import housekeeping, rejects
from dishledger.queries.common import create_temp_warehouse, build_star
from dishledger.reports import staging_health
from dishledger.sources.staging import EVENTS, ORDERS, SETTINGS, Staging


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads from all six staging tables, with the rejection reason."""
    staging = Staging.in_folder(spark, data_dir)
    return housekeeping.quarantine_staging(create_temp_warehouse(spark), staging)


def strict_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the staged batches with no invalid payloads and report each batch's outcome."""
    staging = Staging.in_folder(spark, data_dir)
    return housekeeping.load_batches_atomically(create_temp_warehouse(spark), staging)


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log, partition it by day, and return input and output row counts."""
    events = Staging.in_folder(spark, data_dir).raw(EVENTS)
    return housekeeping.compact_events(create_temp_warehouse(spark), events)


def cursor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending rows after each load's cursor."""
    staging = Staging.in_folder(spark, data_dir)
    return staging_health.summarize_backlog(
        staging, staging_health.read_cursors(staging.raw(SETTINGS))
    )


def cursor_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows behind each load's cursor and report their lag in days."""
    staging = Staging.in_folder(spark, data_dir)
    return staging_health.count_late_rows(
        staging, staging_health.read_cursors(staging.raw(SETTINGS))
    )


def envelope_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose envelope key or timestamp does not match the payload."""
    return staging_health.envelope_mismatches(Staging.in_folder(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and value types by staging table and month."""
    return staging_health.profile_payload_fields(Staging.in_folder(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, restaurants and couriers that account for roughly 1% or more of staged rows."""
    return staging_health.find_hot_keys(Staging.in_folder(spark, data_dir))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished order documents rejected by the dimension load, storing them for replay."""
    staging = Staging.in_folder(spark, data_dir)
    rejected = rejects.store_rejected_orders(
        create_temp_warehouse(spark), StagedStarSchema(staging), staging.raw(ORDERS)
    )
    return rejected.select(
        "row_id", "order_key", "user_id", "restaurant_id", "ts", "reason"
    )


def rejected_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event line items rejected by the sales fact load, storing them for replay."""
    rejected = rejects.store_rejected_sale_lines(
        create_temp_warehouse(spark), build_star(spark, data_dir)
    )
    return rejected.select(
        "event_id",
        "loaded_at",
        "line_no",
        "order_key",
        "product_id",
        "total_sum",
        "reason",
    )

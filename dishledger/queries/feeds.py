"""Read, validate and stage the courier service's paginated feeds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from dishledger.functions.times import day_of, timestamp_lit
from dishledger.operators.joins import lookup
from dishledger.operators.payloads import VALID
from dishledger.operators.screening import filter_rejected
from dishledger.plans import exports, ingest
from dishledger.queries.common import create_temp_warehouse, build_star
from dishledger.reports import feeds
from dishledger.session import in_parallel
from dishledger.sources.pages import Feed, validate_responses
from dishledger.sources.staging import (
    COURIER_PAGES,
    COURIERS,
    DELIVERIES,
    DELIVERY_PAGES,
    SETTINGS,
    InputTable,
    Staging,
)
from dishledger.sources.writes import write_rejects


def _read_feed(spark: SparkSession, data_dir: str, log_table: InputTable) -> Feed:
    return Feed(Staging.in_folder(spark, data_dir).raw(log_table))


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.build_roster(
        ingest.validate_roster_records(_read_feed(spark, data_dir, COURIER_PAGES))
    )


def ingest_deliveries_day(
    spark: SparkSession, data_dir: str, rerun_day: date = date(2024, 7, 1)
) -> DataFrame:
    """Stage the delivery feed by day, reprocess `rerun_day`, and return the staged rows."""
    feed = _read_feed(spark, data_dir, DELIVERY_PAGES)
    warehouse = create_temp_warehouse(spark)
    ingest.stage_delivery_days(warehouse, feed)
    ingest.stage_delivery_days(warehouse, feed, rerun_day, rerun_day)
    return DELIVERIES.with_fields(warehouse.read(ingest.STG_DELIVERY_DAYS)).select(
        "delivery_id",
        "order_ts",
        "load_day",
        "loaded_at",
        "object_value",
        "address",
        "rate",
    )


def ingest_deliveries_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage deliveries starting at the saved cursor and return them with the new cursor."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    start = ingest.read_legacy_feed_cursor(staging.raw(SETTINGS)).get("next_load_ts")
    feed = Feed(staging.raw(DELIVERY_PAGES))
    ingest.stage_next_deliveries(warehouse, feed, start, staging.raw(DELIVERIES))
    cursor = warehouse.cursor(DELIVERIES.name)
    return DELIVERIES.with_fields(warehouse.read(ingest.STG_DELIVERIES)).select(
        "delivery_id",
        "order_ts",
        timestamp_lit(cursor.get("last_order_ts")).alias("last_order_ts"),
        lit(cursor.get("next_load_ts")).cast("string").alias("next_load_ts"),
    )


def ingest_couriers_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each pull's couriers past the city's offset and return them with the final offset."""
    warehouse = create_temp_warehouse(spark)
    ingest.stage_couriers_from_offset(
        warehouse, _read_feed(spark, data_dir, COURIER_PAGES)
    )
    staged = COURIERS.with_fields(warehouse.read(ingest.STG_COURIERS))
    return lookup(staged, warehouse.read(ingest.COURIER_OFFSETS), "city_id").select(
        "city_id",
        "list_position",
        "pull_id",
        "courier_id",
        "courier_name",
        "saved_offset",
    )


def ingest_couriers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each city's latest complete roster and return the staged rows."""
    warehouse = create_temp_warehouse(spark)
    ingest.stage_courier_roster(warehouse, _read_feed(spark, data_dir, COURIER_PAGES))
    return COURIERS.with_fields(warehouse.read(ingest.STG_COURIERS)).select(
        "courier_id", "courier_name", "city_id", "loaded_at", "object_value"
    )


def staging_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all fetched records to a copy of staging and count existing and new rows per day."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    staging_copy = staging.raw(DELIVERIES).withColumn("delivery_id", lit(None))
    warehouse.store(ingest.STG_DELIVERIES, staging_copy)
    is_existing = col("created_in") <= warehouse.version
    ingest.append_delivery_records(warehouse, Feed(staging.raw(DELIVERY_PAGES)))

    order_day = coalesce(day_of("order_ts").cast("string"), lit("unknown"))
    staged = warehouse.read(ingest.STG_DELIVERIES).withColumn("order_day", order_day)
    valid_delivery_id = when(col("verdict") == VALID, col("delivery_id"))
    return (
        DELIVERIES.with_fields(staged)
        .groupBy("order_day")
        .agg(
            count_if(is_existing).alias("rows_before"),
            count_if(~is_existing).alias("rows_appended"),
            count("*").alias("rows_after"),
            count_distinct(valid_delivery_id).alias("distinct_deliveries"),
        )
    )


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivery feed records as a typed table, writing failed responses to rejects."""
    feed = _read_feed(spark, data_dir, DELIVERY_PAGES)
    failed_responses = filter_rejected(validate_responses(feed.log)).drop("records")
    with create_temp_warehouse(spark).update() as txn:
        records, _ = in_parallel(
            spark,
            [
                lambda: feeds.read_delivery_records(feed),
                lambda: write_rejects(txn, DELIVERY_PAGES.name, failed_responses),
            ],
        )
    return records


def feed_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime | date | str = date(2024, 7, 3),
    end: datetime | date | str = date(2024, 7, 8),
    page_size: int = 50,
) -> DataFrame:
    """Return the feed's deliveries from `start` up to `end`, numbered by time and paginated."""
    records = ingest.validate_delivery_records(
        _read_feed(spark, data_dir, DELIVERY_PAGES)
    )
    return feeds.paginate_deliveries(
        ingest.get_latest_deliveries(records), start, end, page_size
    )


def feed_offset_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Export each city's roster as replayable JSON pages and return a summary of each page."""
    roster = _read_roster(spark, data_dir)
    return exports.export_roster_pages(create_temp_warehouse(spark), roster, page_size)


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, completeness and the resume position for every pull of both feeds."""
    staging = Staging.in_folder(spark, data_dir)
    return feeds.audit_pulls(
        {
            DELIVERIES.name: staging.raw(DELIVERY_PAGES),
            COURIERS.name: staging.raw(COURIER_PAGES),
        }
    )


def courier_roster_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return couriers added, renamed or removed in the roster compared with the dimension."""
    return feeds.detect_roster_changes(
        build_star(spark, data_dir).couriers, _read_roster(spark, data_dir)
    )

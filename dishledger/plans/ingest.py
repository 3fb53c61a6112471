"""Ingest the courier service's two feeds into warehouse-managed staging tables.

Only complete pulls are staged. Each job commits its rows, its cursor and its record of excluded
data in a single transaction.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, lit

from dishledger.functions.times import day_of, timestamp_lit
from dishledger.operators.joins import among, lookup, anti_join
from dishledger.operators.merge import union_all
from dishledger.operators.ordered import running_max, running_sum, with_preceding
from dishledger.operators.payloads import TIME, Field, parse_payloads
from dishledger.operators.screening import filter_accepted, filter_rejected, screen
from dishledger.operators.winners import last_per_key
from dishledger.scratch import cached, pin, materialize_and_count
from dishledger.session import in_parallel
from dishledger.sources.pages import RECORD_KEY, Feed, read_records
from dishledger.sources.staging import COURIERS, DELIVERIES, Source
from dishledger.sources.warehouse import (
    AUDIT_COLUMNS,
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    WriteResult,
)
from dishledger.sources.writes import insert_new, merge_into, get_target_partitions

log = logging.getLogger(__name__)

# Default start time for the delivery feed when no cursor has been saved.
FEED_START = datetime(2022, 1, 1)
_SECOND = timedelta(seconds=1)

STG_DELIVERY_DAYS = Table(
    "stg_delivery_days",
    f"""delivery_id string, {DELIVERIES.schema}, pull_id bigint, page_no int, place int,
    load_day date""",
    key=("delivery_id",),
    derived={"load_day": partial(day_of, "order_ts")},
    partition="load_day",
    gathered=True,
)
STG_DELIVERIES = Table("stg_deliveries", f"{DELIVERIES.schema}, delivery_id string")
STG_COURIERS = Table(
    "stg_couriers",
    f"{COURIERS.schema}, city_id bigint, pull_id bigint, list_position bigint",
    key=("pull_id", "courier_id"),
)
COURIER_OFFSETS = Table(
    "courier_offsets", "city_id bigint, saved_offset bigint", key=("city_id",)
)
CITY_CURSORS = Table(
    "city_cursors", "city_id bigint, last_order_ts timestamp_ntz", key=("city_id",)
)

# Tables that the daily load reads in addition to each source's staging table.
FETCHED_TABLES = {
    DELIVERIES: (STG_DELIVERY_DAYS, STG_DELIVERIES),
    COURIERS: (STG_COURIERS,),
}


def get_failed_pulls_table(source: Source) -> Table:
    """Return the table of incomplete pulls. `is_newest` flags a city with stale data."""
    return Table(
        f"{source.name}_failed_pulls",
        "pull_id bigint, city_id bigint, resume_page_no int, is_newest boolean",
    )


def get_invalid_records_table(source: Source) -> Table:
    """Return the feed's quarantine table, for records missing an id or a timestamp."""
    return Table(
        f"{source.name}_unusable_records",
        "pull_id bigint, page_no int, place int, object_value string, reason string",
        key=RECORD_KEY,
    )


def get_unprocessed_responses(
    snapshot: Snapshot, source: Source, responses_df: DataFrame
) -> DataFrame:
    """Return all responses for pulls that are new or have grown since they were last processed.

    For couriers, also include each city's latest complete pull, which the roster is built from.
    """
    processed_df = snapshot.read(_get_processed_pulls_table(source))
    if not snapshot.folders(_get_processed_pulls_table(source)):
        return responses_df
    response_counts_df = responses_df.groupBy("pull_id").agg(
        count("*").alias("responses")
    )
    pending_df = anti_join(response_counts_df, processed_df, "pull_id", "responses")
    if source is COURIERS:
        pending_df = union_all(
            [pending_df, _get_latest_pulls(processed_df.filter("complete"))]
        )
    pending_df = pin(pending_df.select("pull_id"))
    # The lower bound on pull_id lets Spark skip the files of old pulls.
    recent_df = responses_df.filter(
        col("pull_id") >= lit(pending_df.agg(F.min("pull_id")).first()[0])
    )
    return among(recent_df, pending_df, "pull_id")


def validate_delivery_records(feed: Feed) -> DataFrame:
    """Validate the records of complete pulls. Staging requires only an id and a timestamp."""
    records_df = read_records(feed.pages_of(feed.complete_pulls), DELIVERIES)
    projected_df = records_df.select(
        *RECORD_KEY, "delivery_id", "order_ts", "object_value", "loaded_at"
    )
    return screen(
        projected_df, no_key=isnull("delivery_id"), no_time=isnull("order_ts")
    )


def get_latest_deliveries(validated_df: DataFrame) -> DataFrame:
    """Return the most recently fetched valid record for each delivery."""
    return last_per_key(
        filter_accepted(validated_df), ["delivery_id"], ["loaded_at", *RECORD_KEY]
    )


def validate_roster_records(feed: Feed) -> DataFrame:
    """Validate the records of each city's latest complete pull. A courier id is required."""
    pages_df = feed.pages_of(_get_latest_pulls(feed.complete_pulls))
    return screen(_read_courier_records(pages_df), no_key=isnull("courier_id"))


def build_roster(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid records by courier, keeping the last one in feed order."""
    return last_per_key(filter_accepted(validated_df), ["courier_id"], RECORD_KEY)


def stage_delivery_days(
    warehouse: Warehouse,
    feed: Feed,
    first_day: date = date.min,
    last_day: date = date.max,
) -> WriteResult:
    """Stage the deliveries ordered between `first_day` and `last_day`, inclusive.

    Each day partition present in the feed is rewritten by merging incoming and existing rows.
    Reruns are therefore idempotent, revised deliveries are upserted, and one city's pull preserves
    the other cities' rows. Other partitions are unchanged.
    """
    table = STG_DELIVERY_DAYS
    validated_df = validate_delivery_records(feed)
    records_df = table.with_derived(filter_accepted(validated_df))
    in_date_range = col("load_day").between(str(first_day), str(last_day))

    def write_records(txn: Transaction, _: DataFrame) -> WriteResult:
        partitions = (
            get_target_partitions(table, records_df.filter(in_date_range))
            if txn.folders(table)
            else ()
        )
        combined_df = union_all([txn.read(table, partitions), records_df])
        # A restaged row keeps its audit values, so it is not ingested twice.
        latest_df = last_per_key(
            combined_df, table.key, ["loaded_at", *RECORD_KEY, "created_in"]
        )
        result = txn.replace_partitions(
            table, latest_df.filter(in_date_range), partitions, latest="order_ts"
        )
        _advance_time_cursor(txn, result)
        return result

    processed_pulls_df = anti_join(
        feed.pulls, records_df.filter(~in_date_range), "pull_id"
    )
    return _ingest(
        warehouse, DELIVERIES, feed, validated_df, write_records, processed_pulls_df
    )


def stage_next_deliveries(
    warehouse: Warehouse,
    feed: Feed,
    fallback_start: datetime | None = None,
    staged_elsewhere: DataFrame | None = None,
) -> WriteResult:
    """Append the deliveries ordered at or after the saved cursor, or `fallback_start` if unset.

    The second before that start may have been only partially fetched. Its deliveries are also
    appended, unless they were already staged by this job or are in the raw `staged_elsewhere` rows.
    """

    def write_records(txn: Transaction, validated_df: DataFrame) -> WriteResult:
        start = txn.cursor_time(DELIVERIES.name, "next_load_ts") or fallback_start
        latest_df = get_latest_deliveries(validated_df)
        order_ts = col("order_ts")
        new_df = latest_df.filter(order_ts >= timestamp_lit(start or FEED_START))
        if start:
            overlap_df = latest_df.filter(
                (order_ts >= timestamp_lit(start - _SECOND))
                & (order_ts < timestamp_lit(start))
            )
            new_df = new_df.unionByName(
                _exclude_staged_deliveries(txn, overlap_df, staged_elsewhere)
            )
        return _append_deliveries(txn, new_df)

    return _ingest(
        warehouse, DELIVERIES, feed, validate_delivery_records(feed), write_records
    )


def get_resume_points(
    snapshot: Snapshot, city_ids: Collection[int]
) -> dict[int, tuple[datetime, int]]:
    """Return the delivery timestamp and courier offset to resume from for each city.

    The timestamp is the last second staged for the city, falling back to that of the whole feed.
    """

    def read_by_city(table: Table, column: str) -> dict:
        cities_df = snapshot.read(table).filter(col("city_id").isin(list(city_ids)))
        return dict(cities_df.select("city_id", column).collect())

    cursors = read_by_city(CITY_CURSORS, "last_order_ts")
    offsets = read_by_city(COURIER_OFFSETS, "saved_offset")
    feed_cursor = snapshot.cursor_time(DELIVERIES.name, "next_load_ts")
    fallback = feed_cursor - _SECOND if feed_cursor else FEED_START
    return {
        city_id: (
            cursors.get(city_id, fallback).replace(microsecond=0),
            offsets.get(city_id, 0),
        )
        for city_id in city_ids
    }


def stage_resumed_deliveries(
    warehouse: Warehouse, feed: Feed, staged_elsewhere: DataFrame | None = None
) -> WriteResult:
    """Append new deliveries fetched from `get_resume_points` on, and update each city's cursor."""

    def write_records(txn: Transaction, validated_df: DataFrame) -> WriteResult:
        fetched_df = lookup(
            filter_accepted(validated_df), feed.complete_pulls, "pull_id"
        )
        cursors_df = fetched_df.groupBy("city_id").agg(
            F.max("order_ts").alias("last_order_ts")
        )
        merge_into(txn, CITY_CURSORS, cursors_df, overwrite=["last_order_ts"])
        new_df = _exclude_staged_deliveries(
            txn, get_latest_deliveries(validated_df), staged_elsewhere
        )
        return txn.append(STG_DELIVERIES, new_df)

    return _ingest(
        warehouse, DELIVERIES, feed, validate_delivery_records(feed), write_records
    )


def stage_resumed_couriers(warehouse: Warehouse, feed: Feed) -> WriteResult:
    """Append one pull per city, fetched from its saved offset, and advance the offsets."""
    offsets_df = warehouse.read(COURIER_OFFSETS).drop(*AUDIT_COLUMNS)
    pulls_df = lookup(feed.complete_pulls, offsets_df, "city_id").fillna(
        0, ["saved_offset"]
    )
    offset_columns = dict.fromkeys(["skipped", "start"], col("saved_offset"))
    return _append_couriers(warehouse, feed, pulls_df.withColumns(offset_columns))


def append_delivery_records(warehouse: Warehouse, feed: Feed) -> WriteResult:
    """Append all records of complete pulls as is, including duplicates and invalid records."""
    records_df = read_records(feed.pages_of(feed.complete_pulls), DELIVERIES)
    with warehouse.update() as txn:
        result = txn.append(STG_DELIVERIES, records_df, latest="order_ts")
        _advance_time_cursor(txn, result)
    return result


def stage_courier_roster(warehouse: Warehouse, feed: Feed) -> WriteResult:
    """Stage each city's full roster, capturing renames and ids that sort before its offset."""

    def write_records(txn: Transaction, validated_df: DataFrame) -> WriteResult:
        roster_df = build_roster(validated_df).withColumn("list_position", lit(None))
        result = insert_new(txn, STG_COURIERS, roster_df, latest="loaded_at")
        if result.rows:
            txn.save_cursor(COURIERS.name, roster_fetched_at=result.latest)
        return result

    return _ingest(
        warehouse,
        COURIERS,
        feed,
        validate_roster_records(feed),
        write_records,
        feed.pulls,
    )


def stage_couriers_from_offset(warehouse: Warehouse, feed: Feed) -> WriteResult:
    """Incrementally stage the records beyond each city's saved offset, in pull order.

    This is cheaper than a full roster load but misses changes before the offset. The offset after
    each pull is the running maximum of the record counts, so all pulls are processed in one pass.
    """
    pulls_df = with_preceding(
        feed.complete_pulls,
        ["city_id"],
        ["pull_id"],
        longest=running_max("record_count"),
    )
    pulls_df = lookup(
        pulls_df, warehouse.read(COURIER_OFFSETS).drop(*AUDIT_COLUMNS), "city_id"
    )
    offset_columns = {
        "skipped": lit(0),
        "start": greatest("longest", "saved_offset", lit(0)),
    }
    return _append_couriers(warehouse, feed, pulls_df.withColumns(offset_columns))


def read_legacy_feed_cursor(settings_df: DataFrame) -> dict[str, datetime]:
    """Read the delivery feed's cursor timestamps from a legacy cursor table."""
    fields = [Field("last_order_ts", TIME), Field("next_load_ts", TIME)]
    cursor_df = parse_payloads(
        settings_df.filter(col("entity_name") == DELIVERIES.name), "settings", fields
    )
    timestamps = cursor_df.agg(
        *[F.max(field.column).alias(field.column) for field in fields]
    ).first()
    return {name: ts for name, ts in timestamps.asDict().items() if ts}


def _get_processed_pulls_table(source: Source) -> Table:
    """Return the table of processed pulls and their `responses` counts at processing time."""
    return Table(
        f"{source.name}_handled_pulls",
        "pull_id bigint, city_id bigint, responses bigint, complete boolean",
        key=("pull_id", "responses"),
    )


def _get_latest_pulls(pulls_df: DataFrame) -> DataFrame:
    return pulls_df.groupBy("city_id").agg(F.max("pull_id").alias("pull_id"))


def _read_courier_records(pages_df: DataFrame) -> DataFrame:
    return read_records(pages_df, COURIERS).withColumnRenamed(
        "document_id", "courier_id"
    )


def _exclude_staged_deliveries(
    txn: Transaction, df: DataFrame, staged_elsewhere: DataFrame | None
) -> DataFrame:
    staged_ids_df = txn.read(STG_DELIVERIES).select("delivery_id")
    if staged_elsewhere is not None:
        staged_ids_df = staged_ids_df.union(
            DELIVERIES.sound(staged_elsewhere).select("delivery_id")
        )
    return anti_join(df, among(staged_ids_df, df, "delivery_id"), "delivery_id")


def _append_deliveries(txn: Transaction, df: DataFrame) -> WriteResult:
    df, row_count = materialize_and_count(df)
    result = (
        txn.append(STG_DELIVERIES, df, latest="order_ts")
        if row_count
        else WriteResult()
    )
    _advance_time_cursor(txn, result)
    return result


def _append_couriers(
    warehouse: Warehouse, feed: Feed, pulls_df: DataFrame
) -> WriteResult:
    """Append each pull's records from offset `start` on. `skipped` is the pull's initial offset."""
    pulls_df = pulls_df.withColumn("end", col("skipped") + col("record_count"))
    pending_pulls_df, pull_count = materialize_and_count(
        pulls_df.filter(col("end") > col("start"))
    )
    if not pull_count:
        return WriteResult()

    pages_df = with_preceding(
        feed.pages_of(pending_pulls_df),
        ["pull_id"],
        ["page_no"],
        page_offset=running_sum("record_count"),
    )
    records_df = (
        _read_courier_records(pages_df)
        .withColumn("list_position", expr("skipped + coalesce(page_offset, 0) + place"))
        .filter("list_position >= start")
    )
    end_offsets_df = pending_pulls_df.groupBy("city_id").agg(
        F.max("end").alias("saved_offset")
    )
    with warehouse.update() as txn:
        merge_into(txn, COURIER_OFFSETS, end_offsets_df, overwrite=["saved_offset"])
        return txn.append(STG_COURIERS, records_df)


def _ingest(
    warehouse: Warehouse,
    source: Source,
    feed: Feed,
    validated_df: DataFrame,
    write_records: Callable[[Transaction, DataFrame], WriteResult],
    processed_pulls_df: DataFrame | None = None,
) -> WriteResult:
    """Atomically run `write_records` and save invalid records, failed pulls and processed pulls."""
    failed_table = get_failed_pulls_table(source)
    processed_table = _get_processed_pulls_table(source)
    with warehouse.update() as txn, cached(validated_df):
        previous_failures_df = anti_join(txn.read(failed_table), feed.pulls, "pull_id")
        all_pulls_df = union_all(
            [feed.pulls, previous_failures_df, txn.read(processed_table)]
        )
        incomplete_df = union_all(
            [previous_failures_df, feed.pulls.filter("not complete")]
        )
        incomplete_df = lookup(
            incomplete_df,
            _get_latest_pulls(all_pulls_df).toDF("city_id", "newest"),
            "city_id",
        )
        incomplete_df = incomplete_df.withColumn("is_newest", expr("pull_id = newest"))
        tasks = [
            lambda: write_records(txn, validated_df),
            lambda: insert_new(
                txn, get_invalid_records_table(source), filter_rejected(validated_df)
            ),
            lambda: txn.replace(failed_table, incomplete_df),
        ]
        if processed_pulls_df is not None:
            tasks.append(lambda: insert_new(txn, processed_table, processed_pulls_df))
        staged, quarantined, failed, *_ = in_parallel(warehouse.spark, tasks)
    log.info(
        "%s: %d staged, %d quarantined", source.name, staged.rows, quarantined.rows
    )
    if failed.rows:
        log.warning("%d pulls failed; see %s", failed.rows, failed_table.name)
    return staged


def _advance_time_cursor(txn: Transaction, result: WriteResult) -> None:
    """Advance the cursor to the second after the latest staged order. Backfills never rewind it."""
    cursor = txn.cursor_time(DELIVERIES.name, "last_order_ts")
    if result.latest is not None and (cursor is None or result.latest > cursor):
        resume_at = result.latest.replace(microsecond=0) + _SECOND
        txn.save_cursor(
            DELIVERIES.name, last_order_ts=result.latest, next_load_ts=resume_at
        )

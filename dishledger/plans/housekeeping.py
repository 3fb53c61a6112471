"""Staging and warehouse maintenance jobs: quarantine, atomic batch loading and compaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from dishledger.functions.times import day_of
from dishledger.operators.joins import anti_join
from dishledger.operators.merge import union_all
from dishledger.operators.payloads import VALID
from dishledger.operators.winners import first_per_key
from dishledger.plans.exports import publish_manifest
from dishledger.plans.intake import take_in
from dishledger.plans.layers import DAILY_TABLES
from dishledger.session import in_parallel
from dishledger.sources.staging import EVENTS, SOURCES, Source, Staging
from dishledger.sources.typed import (
    get_invalid_rows,
    sound_rows,
    build_typed_schema,
    typed_table,
)
from dishledger.sources.warehouse import AUDIT_COLUMNS, Table, Warehouse
from dishledger.sources.writes import compact


def _event_day() -> Column:
    return coalesce(day_of("event_ts"), day_of("loaded_at"))


QUARANTINE = Table(
    "quarantine",
    "loaded_at timestamp_ntz, payload string, reason string, source_table string",
    partition="source_table",
)

COMPACTED_EVENTS = Table(
    "compacted_events",
    f"{EVENTS.schema}, event_day date",
    key=("event_id",),
    derived={"event_day": _event_day},
    partition="event_day",
    sorted_by=("event_day", "event_ts"),
    gathered=True,
)


def quarantine_staging(warehouse: Warehouse, staging: Staging) -> DataFrame:
    """Validate all staged payloads, quarantine the invalid ones by source table and return them."""
    invalid_df = get_invalid_rows(
        {source: staging.parsed(source) for source in SOURCES}
    )
    return warehouse.store(QUARANTINE, invalid_df).select(*invalid_df.columns)


def get_accepted_table(source: Source) -> Table:
    """Return the table of typed rows from a source's fully valid batches."""
    return Table(f"accepted_{source.name}", build_typed_schema(source))


def load_batches_atomically(warehouse: Warehouse, staging: Staging) -> DataFrame:
    """Load each batch (the rows of a table that share a `loaded_at`) atomically.

    An invalid payload rejects only its own batch. Returns a summary row for every batch.
    """

    def load_source(source: Source) -> DataFrame:
        take_in(warehouse, staging, source)
        table = get_accepted_table(source)
        parsed_df = warehouse.read(typed_table(source))
        is_invalid = col("verdict") != VALID
        with warehouse.update() as txn:
            invalid_df = parsed_df.filter(is_invalid)
            loaded_df = txn.read(table)
            skipped_batches_df = (
                invalid_df.select("loaded_at")
                .union(loaded_df.select("loaded_at"))
                .distinct()
            )
            valid_df = sound_rows(txn, source).drop(*AUDIT_COLUMNS)
            txn.append(table, anti_join(valid_df, skipped_batches_df, "loaded_at"))

        batch_stats_df = parsed_df.groupBy("loaded_at").agg(
            count("*").alias("row_count"), count_if(is_invalid).alias("broken_count")
        )
        written_counts_df = warehouse.read(table).groupBy("loaded_at").count()
        return batch_stats_df.join(written_counts_df, "loaded_at", "left").selectExpr(
            f"'{source.name}' as source_table",
            "loaded_at",
            "row_count",
            "broken_count",
            "broken_count = 0 as accepted",
            "coalesce(count, 0) as rows_written",
        )

    return union_all(
        in_parallel(
            warehouse.spark, [partial(load_source, source) for source in SOURCES]
        )
    )


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the directories added by the daily loads and drop superseded dimension rows.

    Query results are unchanged. Run this weekly or monthly.
    """
    with warehouse.update() as txn:
        tables = [*DAILY_TABLES, *map(typed_table, SOURCES)]
        in_parallel(warehouse.spark, [partial(compact, txn, table) for table in tables])


def compact_events(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest loaded copy, and return daily statistics.

    The stored events are partitioned by day and sorted by event time.
    """
    table = COMPACTED_EVENTS
    stored_df = warehouse.store(
        table, first_per_key(events_df, table.key, ["loaded_at"])
    )
    publish_manifest(warehouse, table)

    event_times_df = events_df.select("event_id", "loaded_at", "event_ts")
    copy_counts_df = table.with_derived(
        first_per_key(event_times_df, table.key, ["loaded_at"], copies=count("*"))
    )
    input_stats_df = copy_counts_df.groupBy("event_day").agg(
        F.sum("copies").alias("rows_in")
    )
    output_stats_df = stored_df.groupBy("event_day").agg(
        count("*").alias("rows_out"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        expr("coalesce(sum(octet_length(event_value)), 0) as payload_bytes"),
    )
    return input_stats_df.join(output_stats_df, "event_day")

"""Stage delivery records as their pages arrive, without waiting for a pull to complete."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from dishledger.functions.times import day_of
from dishledger.operators.merge import filter_new_rows
from dishledger.operators.payloads import BAD_FIELD, NOT_JSON
from dishledger.operators.screening import filter_accepted, filter_rejected, screen
from dishledger.operators.winners import first_per_key
from dishledger.scratch import cached
from dishledger.session import in_parallel
from dishledger.sources.pages import read_records, validate_responses
from dishledger.sources.staging import DELIVERIES, DELIVERY_PAGES
from dishledger.sources.warehouse import Snapshot, Table, Transaction
from dishledger.sources.writes import get_target_partitions, write_rejects
from dishledger.streaming.runner import InputFrames, StreamJob

DELIVERY_STATES = Table(
    "stg_delivery_states",
    """delivery_id string, order_ts timestamp_ntz, order_id string, courier_id string, rate int,
    tip_sum decimal(14,2), object_value string, loaded_at timestamp_ntz, load_day date""",
    key=("delivery_id", "order_ts", "order_id", "courier_id", "rate", "tip_sum"),
    derived={"load_day": partial(day_of, "order_ts")},
    partition="load_day",
)


class FeedIngestStream(StreamJob):
    """Stages each distinct delivery state once, dropping duplicates and appending revisions."""

    name = "feed_ingest"
    inputs = (DELIVERY_PAGES,)

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        responses_df = validate_responses(batch[DELIVERY_PAGES])
        failed_responses_df = filter_rejected(responses_df).drop("records")
        records_df = screen(
            read_records(filter_accepted(responses_df), DELIVERIES),
            not_json=col("verdict") == NOT_JSON,
            bad_field=col("verdict") == BAD_FIELD,
            no_key=isnull("delivery_id"),
            no_time=isnull("order_ts"),
        )
        with cached(responses_df), cached(records_df):
            in_parallel(
                update.spark,
                [
                    lambda: _append_new_states(update, filter_accepted(records_df)),
                    lambda: write_rejects(
                        update, DELIVERY_STATES.name, filter_rejected(records_df)
                    ),
                    lambda: write_rejects(
                        update, DELIVERY_PAGES.name, failed_responses_df
                    ),
                ],
            )

    def result(self, state: Snapshot) -> DataFrame:
        return state.read(DELIVERY_STATES).select(*DELIVERY_STATES.key)


def _append_new_states(update: Transaction, records_df: DataFrame) -> None:
    """Append new states. Duplicates share `order_ts`, so only the batch's partitions are scanned."""
    table = DELIVERY_STATES
    order_by = ["loaded_at", "object_value"]
    deduped_df = first_per_key(
        records_df.select(*table.key, *order_by), table.key, order_by
    )
    new_df = filter_new_rows(
        deduped_df,
        update.read(table, get_target_partitions(table, records_df)),
        table.key,
    )
    update.append(table, table.with_derived(new_df).hint("rebalance", table.partition))

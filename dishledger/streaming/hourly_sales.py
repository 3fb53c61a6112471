"""Hourly revenue and bonus totals, aggregated directly from loyalty events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, collect_set, count, transform

from dishledger.functions.money import TOTAL_TYPE, array_sum, line_total, zero_if_null
from dishledger.functions.times import day_of, hour_start, month_text
from dishledger.model.facts import sale_events
from dishledger.operators.tallies import AggregateSpec
from dishledger.operators.winners import first_per_key
from dishledger.sources.staging import EVENTS
from dishledger.sources.warehouse import Snapshot, Table, Transaction, to_ddl
from dishledger.streaming.journal import Journal
from dishledger.streaming.runner import (
    CHANGED_KEYS,
    InputFrames,
    StreamJob,
    collect_distinct_periods,
)
from dishledger.streaming.totals import LiveAggregate

_REVENUE_MEASURES = {
    "line_count": "bigint",
    "total_sum": TOTAL_TYPE,
    "bonus_payment_sum": TOTAL_TYPE,
    "bonus_granted_sum": TOTAL_TYPE,
}
_HOURLY_AGGREGATE = AggregateSpec(("hour_start",), "event_count", _REVENUE_MEASURES)

EVENT_REVENUE = Journal(
    Table(
        "event_takings",
        f"event_id bigint, hour_start timestamp_ntz, {to_ddl(_REVENUE_MEASURES)}, day date",
        key=("event_id",),
        derived={"day": partial(day_of, "hour_start")},
        partition="day",
        gathered=True,
    )
)
HOURLY_SALES = LiveAggregate(
    _HOURLY_AGGREGATE,
    Journal(
        Table(
            "hourly_sales",
            f"hour_start timestamp_ntz, {to_ddl(_HOURLY_AGGREGATE.measures)}, month string",
            key=_HOURLY_AGGREGATE.key,
            derived={"month": partial(month_text, "hour_start")},
            partition="month",
        )
    ),
)


class HourlySalesStream(StreamJob):
    """Aggregates sales by event-time hour, counting only the first-loaded record of each event.

    Deduplication uses the state store. Only events with duplicates need their earlier contribution
    retracted, and only their day partitions are scanned to find it.
    """

    name = "hourly_sales"
    inputs = (EVENTS,)
    journals = (EVENT_REVENUE, HOURLY_SALES.journal)

    def upstream(self, streams: InputFrames) -> InputFrames:
        revenue_df = _compute_event_revenue(EVENTS.sound(streams[EVENTS]))
        agg_exprs = {"copies": count("*"), "days": collect_set(day_of("hour_start"))}
        return {
            CHANGED_KEYS: first_per_key(
                revenue_df, ["event_id"], ["loaded_at"], **agg_exprs
            )
        }

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        duplicates_df = batch[CHANGED_KEYS].filter("copies > 1")
        ids_df = duplicates_df.select("event_id")
        days = collect_distinct_periods(duplicates_df, "days")
        previous_df = EVENT_REVENUE.read(update.base, ids_df, days)
        current_df = EVENT_REVENUE.upsert(update, batch[CHANGED_KEYS])
        HOURLY_SALES.adjust(update, added=current_df, withdrawn=previous_df)

    def result(self, state: Snapshot) -> DataFrame:
        return HOURLY_SALES.read(state).select(
            "hour_start", "event_count", *_REVENUE_MEASURES
        )


def _compute_event_revenue(events_df: DataFrame) -> DataFrame:
    sales_df = sale_events(events_df).filter("event_ts is not null")
    line_totals = transform(
        "lines", lambda line: line_total(line["count"], line["price"])
    )
    return sales_df.select(
        "event_id",
        "loaded_at",
        hour_start("event_ts").alias("hour_start"),
        zero_if_null(array_size("lines"), "bigint").alias("line_count"),
        array_sum(line_totals).alias("total_sum"),
        array_sum("lines.bonus_payment").alias("bonus_payment_sum"),
        array_sum("lines.bonus_grant").alias("bonus_granted_sum"),
    )

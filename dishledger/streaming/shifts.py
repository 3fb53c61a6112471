"""Group each courier's deliveries into working shifts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, isnotnull, lit

from dishledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from dishledger.functions.times import day_of
from dishledger.model.facts import RECORD_PRECEDENCE, validate_deliveries
from dishledger.operators.merge import diff_snapshots
from dishledger.operators.screening import filter_accepted
from dishledger.operators.sessions import merge_sessions, sessionize
from dishledger.operators.winners import first_per_key
from dishledger.scratch import materialize_and_list_periods
from dishledger.sources.staging import DELIVERIES
from dishledger.sources.warehouse import Snapshot, Table, Transaction, to_ddl
from dishledger.streaming.journal import Journal
from dishledger.streaming.runner import (
    CHANGED_KEYS,
    InputFrames,
    StreamJob,
    collect_distinct_periods,
)

_ADDITIVE_MEASURES = {
    "delivery_count": "bigint",
    "tip_sum": TOTAL_TYPE,
    "rate": "bigint",
    "rated": "bigint",
}
_RECORD_MEASURES = {"delivery_count": "int", "rate": "int", "tip_sum": AMOUNT_TYPE}

# In both tables, a row invalidated by late data gets a tombstone with a null `delivery_count`.
COUNTED_RECORDS = Journal(
    Table(
        "shift_records",
        f"courier_id string, order_ts timestamp_ntz, delivery_id string, {to_ddl(_RECORD_MEASURES)}, day date",
        key=("courier_id", "order_ts", "delivery_id"),
        derived={"day": partial(day_of, "order_ts")},
        partition="day",
        gathered=True,
    )
)
SHIFTS = Journal(
    Table(
        "courier_shifts",
        f"""courier_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, {to_ddl(_ADDITIVE_MEASURES)},
        day date""",
        key=("courier_id", "first_ts"),
        derived={"day": partial(day_of, "first_ts")},
        partition="day",
        gathered=True,
    )
)


@dataclass(frozen=True)
class ShiftsStream(StreamJob):
    """Sessionize deliveries into shifts that end after more than `gap` of inactivity.

    A late record can merge two shifts, or split one by superseding a revision, and Spark's session
    windows cannot be split. Instead, the state store deduplicates records by delivery, and each
    batch recomputes the shifts of the courier-days it changes. A shift that crosses midnight is
    stored as one row per day and merged on read, so a batch only processes the affected days even
    if couriers are continuously active.
    """

    name = "shifts"
    inputs = (DELIVERIES,)
    journals = (COUNTED_RECORDS, SHIFTS)

    gap: timedelta = timedelta(hours=2)

    def upstream(self, streams: InputFrames) -> InputFrames:
        records = filter_accepted(
            validate_deliveries(DELIVERIES.sound(streams[DELIVERIES]))
        ).selectExpr(
            "delivery_id",
            *RECORD_PRECEDENCE,
            "recorded_courier_id as courier_id",
            "order_ts",
            "rate",
            "tip_sum",
        )
        days = collect_set(day_of("order_ts"))
        deduped_df = first_per_key(
            records, ["delivery_id"], RECORD_PRECEDENCE, days=days
        )
        return {CHANGED_KEYS: deduped_df.drop(*RECORD_PRECEDENCE)}

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        deduped_df = batch[CHANGED_KEYS]
        table = COUNTED_RECORDS.table
        delivery_ids, days = deduped_df.select("delivery_id"), collect_distinct_periods(
            deduped_df, "days"
        )
        previous_df = COUNTED_RECORDS.read(update, delivery_ids, days).dropna(
            subset="delivery_count"
        )
        current_df = deduped_df.dropna(subset="courier_id").withColumn(
            "delivery_count", lit(1)
        )
        changes = diff_snapshots(previous_df, current_df, table.key, _RECORD_MEASURES)
        changes = changes.select(
            *table.key, *[f"new.{name}" for name in _RECORD_MEASURES]
        )
        changes, days = materialize_and_list_periods(table.with_derived(changes), "day")
        COUNTED_RECORDS.upsert(update, changes)

        affected_courier_days = changes.select("courier_id", "day").distinct()
        measures = ["last_ts", *_ADDITIVE_MEASURES]
        records, stored_shifts = (
            journal.read(update, affected_courier_days, days).dropna(
                subset="delivery_count"
            )
            for journal in (COUNTED_RECORDS, SHIFTS)
        )
        enriched_df = table.with_derived(records).withColumn(
            "rated", isnotnull("rate").cast("int")
        )
        new_shifts = sessionize(
            enriched_df,
            ["courier_id", "day"],
            "order_ts",
            self.gap,
            list(_ADDITIVE_MEASURES),
        )
        shift_changes = diff_snapshots(
            stored_shifts, new_shifts, SHIFTS.table.key, measures
        )
        SHIFTS.upsert(
            update,
            shift_changes.select(*SHIFTS.table.key, *[f"new.{m}" for m in measures]),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        daily_shifts = SHIFTS.read(snapshot).dropna(subset="delivery_count")
        return merge_sessions(
            daily_shifts, ["courier_id"], self.gap, list(_ADDITIVE_MEASURES)
        ).selectExpr(
            "courier_id",
            "first_ts as shift_start",
            "last_ts as shift_end",
            "delivery_count",
            f"cast(tip_sum as {TOTAL_TYPE}) as tip_sum",
            "try_divide(rate, rated) as rate_avg",
        )

"""Alert on orders that stay open for too long."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dishledger.functions.times import timestamp_lit
from dishledger.model.dimensions import FINAL_STATUSES, OPEN
from dishledger.operators.joins import among, anti_join
from dishledger.operators.screening import first_matching_condition
from dishledger.operators.winners import get_max_timestamp
from dishledger.session import in_parallel
from dishledger.sources.staging import ORDERS
from dishledger.sources.warehouse import Snapshot, Table, Transaction
from dishledger.streaming.journal import Journal
from dishledger.streaming.runner import CHANGED_KEYS, InputFrames, StreamJob

_TIMELINE_SCHEMA = (
    "order_key string, opened_ts timestamp_ntz, finished_ts timestamp_ntz"
)

# Orders that are open but not yet overdue.
PENDING_ORDERS = Table("pending_orders", _TIMELINE_SCHEMA, key=("order_key",))
# An alert invalidated by late data gets a tombstone with a null `state`.
ALERTS = Journal(
    Table("order_alerts", f"{_TIMELINE_SCHEMA}, state string", key=("order_key",))
)


@dataclass(frozen=True)
class StuckOrdersStream(StreamJob):
    """Alert on orders that exceed the `patience` timeout, whether finished or still open.

    Spark's state store tracks every order and emits those updated by a batch. Deadlines are checked
    against the maximum event time seen in the stream, so a replay raises the same alerts.
    """

    name = "stuck_orders"
    inputs = (ORDERS,)
    journals = (ALERTS,)

    patience: timedelta = timedelta(hours=2)

    def upstream(self, streams: InputFrames) -> InputFrames:
        status = col("order_status")
        event_ts = col("ts")
        timelines = (
            ORDERS.sound(streams[ORDERS])
            .dropna(subset=["order_key", "ts"])
            .groupBy("order_key")
            .agg(
                F.min(when(status == OPEN, event_ts)).alias("opened_ts"),
                F.min(when(status.isin(*FINAL_STATUSES), event_ts)).alias(
                    "finished_ts"
                ),
                F.max(event_ts).alias("latest_ts"),
            )
        )
        return {CHANGED_KEYS: timelines}

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        changed_orders = batch[CHANGED_KEYS]
        update.advance_cursor(self.name, get_max_timestamp(changed_orders, "latest_ts"))
        changed_orders = changed_orders.drop("latest_ts")
        unchanged_pending_df = anti_join(
            update.read(PENDING_ORDERS), changed_orders, "order_key"
        )
        orders = unchanged_pending_df.select(*changed_orders.columns).union(
            changed_orders
        )
        orders = orders.withColumn("state", self._state(update.cursor_time(self.name)))

        on_time_df = orders.filter("state is null")
        stored_alerts = among(update.read(ALERTS.table), changed_orders, "order_key")
        alert_changes = orders.filter("state is not null").unionByName(
            among(on_time_df, stored_alerts, "order_key")
        )
        pending_df = on_time_df.filter("opened_ts is not null and finished_ts is null")
        in_parallel(
            update.spark,
            [
                lambda: ALERTS.upsert(update, alert_changes.hint("rebalance")),
                lambda: update.replace(PENDING_ORDERS, pending_df.hint("rebalance")),
            ],
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return ALERTS.read(snapshot).filter("state is not null")

    def _state(self, max_event_ts: datetime | None) -> Column:
        deadline = col("opened_ts") + self.patience
        finished_ts = col("finished_ts")
        return first_matching_condition(
            finished_late=finished_ts > deadline,
            still_open=finished_ts.isNull() & (timestamp_lit(max_event_ts) > deadline),
        )

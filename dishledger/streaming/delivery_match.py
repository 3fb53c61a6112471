"""Match closed orders with their deliveries, whichever side arrives first."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, sequence

from dishledger.functions.times import day_of, month_text
from dishledger.model.dimensions import closed
from dishledger.operators.joins import lookup
from dishledger.operators.merge import union_all
from dishledger.sources.staging import DELIVERIES, ORDERS
from dishledger.sources.warehouse import Snapshot, Table, Transaction
from dishledger.streaming.journal import Journal
from dishledger.streaming.runner import (
    CHANGED_KEYS,
    InputFrames,
    StreamJob,
    collect_distinct_periods,
)

_DELIVERY_KEY = ("order_key", "delivery_id", "order_ts")

DELIVERY_LOG = Journal(
    Table(
        "trips",
        "order_key string, delivery_id string, order_ts timestamp_ntz, day date",
        key=_DELIVERY_KEY,
        derived={"day": partial(day_of, "order_ts")},
        partition="day",
        gathered=True,
    ),
    lambda df: df.select(*_DELIVERY_KEY).distinct(),
)
MATCHES = Journal(
    Table(
        "order_matches",
        """order_key string, closed_ts timestamp_ntz, delivery_count bigint,
        first_order_ts timestamp_ntz, matched boolean, month string""",
        key=("order_key",),
        derived={"month": partial(month_text, "closed_ts")},
        partition="month",
    )
)


@dataclass(frozen=True)
class DeliveryMatchStream(StreamJob):
    """Counts, for each closed order, the deliveries ordered within `window` before it closed.

    Spark's stream-stream outer join emits an unmatched order only after the watermark passes and
    cannot retract it. This job stores the order immediately and rematches it when either side
    changes. The state store holds its close time, so only day partitions in the window are scanned.
    """

    name = "delivery_match"
    inputs = (ORDERS, DELIVERIES)
    journals = (DELIVERY_LOG, MATCHES)

    window: timedelta = timedelta(hours=24)

    def upstream(self, streams: InputFrames) -> InputFrames:
        closed_orders_df = (
            closed(ORDERS.sound(streams[ORDERS])).select("order_key", "ts").dropna()
        )
        records_df = DELIVERIES.sound(streams[DELIVERIES]).withColumnRenamed(
            "order_id", "order_key"
        )
        deliveries_df = records_df.select(*_DELIVERY_KEY).dropna()
        by_order = union_all(
            [closed_orders_df, deliveries_df.select("order_key")]
        ).groupBy("order_key")
        return {
            DELIVERIES: deliveries_df,
            CHANGED_KEYS: by_order.agg(F.min("ts").alias("closed_ts")),
        }

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        DELIVERY_LOG.upsert(update, batch[DELIVERIES])
        orders_df = batch[CHANGED_KEYS].dropna()
        days = sequence(day_of(col("closed_ts") - self.window), day_of("closed_ts"))
        deliveries_df = DELIVERY_LOG.read(
            update,
            orders_df.select("order_key"),
            collect_distinct_periods(orders_df, days),
        )
        MATCHES.upsert(update, self._match(orders_df, deliveries_df))

    def result(self, state: Snapshot) -> DataFrame:
        return MATCHES.read(state)

    def _match(self, orders_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        closed_ts = col("closed_ts")
        matches_df = (
            lookup(deliveries_df, orders_df, "order_key", how="inner")
            .filter(col("order_ts").between(closed_ts - self.window, closed_ts))
            .groupBy("order_key")
            .agg(
                count_distinct("delivery_id").alias("delivery_count"),
                F.min("order_ts").alias("first_order_ts"),
            )
        )
        counts_df = orders_df.join(matches_df, "order_key", "left").fillna(
            0, ["delivery_count"]
        )
        return counts_df.withColumn("matched", col("delivery_count") > 0)

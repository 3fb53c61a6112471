"""Fact tables for product sales (from loyalty events) and deliveries (from the courier service)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, struct, when

from dishledger.functions.money import line_total
from dishledger.functions.times import OPEN_END_TS, timestamp_lit
from dishledger.operators.joins import among, flag_key_exists, lookup, unknown_keys
from dishledger.operators.screening import filter_accepted, screen
from dishledger.operators.winners import first_per_key
from dishledger.scratch import pin

# The loyalty event type that contains an order's sale lines.
SALE_EVENT = "bonus_transaction"

LINE_KEY = ("event_id", "loaded_at", "line_no")
SALE_KEY = ("order_key", "restaurant_id", "product_id")
SALE_MEASURES = ("count", "price", "total_sum", "bonus_payment", "bonus_grant")

# Record columns retained in the delivery fact, in addition to the delivery id.
RECORD_COLUMNS = (
    "recorded_order_id",
    "recorded_courier_id",
    "order_ts",
    "delivery_ts",
    "rate",
    "tip_sum",
    "address",
)
# Ascending sort order for deduplicating a delivery's records; the first is kept.
RECORD_PRECEDENCE = ("loaded_at", "payload")


def sale_events(events: DataFrame) -> DataFrame:
    """Filter to sale events. Preview events look similar but are not booked as sales."""
    return events.filter(col("event_type") == SALE_EVENT)


def extract_sale_lines(events: DataFrame) -> DataFrame:
    """Explode sale events into one row per line, using the price recorded in the event."""
    return _with_line_total(
        sale_events(events)
        .select("*", posexplode("lines").alias("line_no", "line"))
        .select("*", "line.*")
        .drop("lines", "line", "event_type", "user_id")
    )


def deduplicate_sale_lines(
    lines: DataFrame, key: Sequence[str] = ("order_key", "product_id")
) -> DataFrame:
    """Keep the earliest timestamped line per `key`, with the timestamp of its latest duplicate.

    Duplicates are dropped, not summed.
    """
    timestamped = lines.filter("event_ts is not null")
    return first_per_key(
        timestamped, key, ["event_ts", *LINE_KEY], last_event_ts=F.max("event_ts")
    )


def screen_sale_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join lines to their order and to every restaurant listing their product, then validate them.

    Orders are joined last, leaving the rows partitioned for aggregation by order. The line total
    is computed after the joins to avoid shuffling it.
    """
    joined = lookup(lines, products.select("product_id", "restaurant_id"), "product_id")
    joined = lookup(
        joined, orders.select("order_key", "order_status", "ts"), "order_key"
    )
    return screen(
        _with_line_total(joined),
        no_time=isnull("event_ts"),
        unknown_order=isnull("ts"),
        unknown_product=isnull("restaurant_id"),
    )


def sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build the sales fact, with one row per order, product and restaurant that lists the product.

    Lines with the same order and product id match the same dimension rows, so they are deduplicated
    before any join. Duplicates within a task are dropped map-side and never shuffled.
    """
    valid_lines = filter_accepted(
        screen_sale_lines(deduplicate_sale_lines(lines), orders, products)
    )
    return valid_lines.select(*SALE_KEY, *SALE_MEASURES, "order_status", "ts")


def validate_deliveries(records: DataFrame) -> DataFrame:
    """Validate that each delivery record has an id and an order timestamp."""
    renamed = records.withColumnsRenamed(
        {"order_id": "recorded_order_id", "courier_id": "recorded_courier_id"}
    )
    return screen(renamed, no_key=isnull("delivery_id"), no_time=isnull("order_ts"))


def first_records(records: DataFrame) -> DataFrame:
    """Return the earliest staged record for each delivery, ignoring later revisions.

    The raw payload makes up most of a record's size but only breaks ties within a load, so it is
    shuffled only for deliveries with conflicting records in their first load. Their ids are
    materialized up front; otherwise Spark would shuffle every payload before finding how few match.
    """
    content = struct(*RECORD_COLUMNS).alias("content")
    load_age = timestamp_lit(OPEN_END_TS) - col("loaded_at")
    first_loads = records.groupBy("delivery_id").agg(
        F.min(struct("loaded_at", content))["content"].alias("least"),
        F.max(struct(load_age, content))["content"].alias("greatest"),
    )
    earliest = first_loads.selectExpr(
        "delivery_id", "least.*", "least != greatest as is_tied"
    )
    earliest = pin(earliest, dense=True)
    tied = among(
        records, pin(earliest.filter("is_tied").select("delivery_id")), "delivery_id"
    )
    tied = tied.select("delivery_id", *RECORD_PRECEDENCE, *RECORD_COLUMNS)
    resolved = first_per_key(tied, ["delivery_id"], RECORD_PRECEDENCE).drop(
        *RECORD_PRECEDENCE
    )
    return earliest.filter("not is_tied").drop("is_tied").union(resolved)


def deliveries(
    records: DataFrame,
    orders: DataFrame,
    couriers: DataFrame,
    source_records: DataFrame | None = None,
) -> DataFrame:
    """Join records to their order and courier. Unmatched foreign keys are left null.

    The records are joined to the small set of unknown courier ids instead of the full dimension.
    Those ids are taken from `source_records` if provided, which avoids computing `records` twice.
    """
    known_couriers = couriers.select(col("courier_id").alias("recorded_courier_id"))
    courier_refs = records if source_records is None else source_records
    unknown_couriers = unknown_keys(courier_refs, known_couriers, "recorded_courier_id")
    known_orders = orders.selectExpr(
        "order_key as recorded_order_id",
        "order_status",
        "ts",
        "user_id",
        "restaurant_id",
    )
    joined = flag_key_exists(
        records, unknown_couriers, "recorded_courier_id", "strange_courier"
    )
    joined = lookup(joined, known_orders, "recorded_order_id")
    foreign_keys = {
        "order_key": when(isnotnull("ts"), col("recorded_order_id")),
        "courier_id": when(~col("strange_courier"), col("recorded_courier_id")),
    }
    return joined.withColumns(foreign_keys).drop("strange_courier")


def _with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_sum", line_total(col("count"), col("price")))

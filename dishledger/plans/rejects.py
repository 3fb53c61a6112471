"""Record every order document and sale line that was not loaded, with its rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from dishledger.model import dimensions, facts
from dishledger.model.star import StarSchema
from dishledger.operators.joins import lookup
from dishledger.operators.screening import filter_accepted, filter_rejected
from dishledger.scratch import pin
from dishledger.sources.staging import EVENTS
from dishledger.sources.warehouse import Table, Warehouse

REJECTED_ORDERS = Table(
    "rejected_orders",
    """row_id bigint, order_key string, user_id string, restaurant_id string, ts timestamp_ntz,
    reason string, object_value string, update_ts timestamp_ntz, loaded_at timestamp_ntz""",
    key=("row_id",),
)

REJECTED_SALE_LINES = Table(
    "rejected_sale_lines",
    """event_id bigint, loaded_at timestamp_ntz, line_no int, order_key string, product_id string,
    total_sum decimal(24,2), reason string, event_ts timestamp_ntz, count int, price decimal(14,2),
    bonus_payment decimal(14,2), bonus_grant decimal(14,2)""",
    key=facts.LINE_KEY,
)


def store_rejected_orders(
    warehouse: Warehouse, star: StarSchema, raw_orders: DataFrame
) -> DataFrame:
    """Write invalid or superseded versions of finished orders, with their raw payloads."""
    loaded_orders = star.orders.select(
        "order_key", col("row_id").alias("winning_row_id")
    )
    reason = expr("coalesce(reason, if(row_id = winning_row_id, null, 'superseded'))")
    versions = dimensions.screen_orders(star.order_documents, *star.order_parents)
    rejected = filter_rejected(
        lookup(versions, loaded_orders, "order_key").withColumn("reason", reason)
    )
    payloads = raw_orders.select("row_id", "object_value")
    return warehouse.store(REJECTED_ORDERS, payloads.join(rejected, "row_id"))


def store_rejected_sale_lines(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Write the event lines excluded from the sales fact table, dropping exact duplicates."""
    # One restaurant per product id is enough to check whether a line has a match.
    any_restaurant = F.min("restaurant_id").alias("restaurant_id")
    products = star.products.groupBy("product_id").agg(any_restaurant)
    lines = facts.extract_sale_lines(star.sound(EVENTS))
    lines = pin(facts.screen_sale_lines(lines, star.orders, products))

    sort_key = struct("event_ts", *facts.LINE_KEY)
    duplicate_keys = (
        filter_accepted(lines)
        .groupBy("order_key", "product_id")
        .agg(F.min(sort_key).alias("winner"), count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    reason = coalesce("reason", when(sort_key != col("winner"), "repeated"))
    flagged = lookup(lines, duplicate_keys, "order_key", "product_id").withColumn(
        "reason", reason
    )
    return warehouse.store(REJECTED_SALE_LINES, filter_rejected(flagged).distinct())

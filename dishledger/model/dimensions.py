"""Transformations for the six dimension tables.

Each dimension has one function that validates well-formed staged rows and another that deduplicates
the accepted rows by key. Full rebuilds, incremental loads and streaming jobs share both.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, month, posexplode, year

from dishledger.functions.times import OPEN_END_TS, timestamp_lit
from dishledger.operators.joins import flag_key_exists, unknown_keys
from dishledger.operators.screening import screen
from dishledger.operators.winners import first_per_key, last_per_key
from dishledger.session import in_parallel

# Order statuses, exactly as they appear in the source order system.
OPEN = "OPEN"
CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
FINAL_STATUSES = (CLOSED, CANCELLED)


def closed(rows: DataFrame) -> DataFrame:
    """Filter orders, sales or deliveries to fulfilled orders; only these count toward payouts."""
    return rows.filter(col("order_status") == CLOSED)


def finished(versions: DataFrame) -> DataFrame:
    """Return the order documents that have a final status."""
    return versions.filter(col("order_status").isin(*FINAL_STATUSES)).drop("comment")


def screen_users(documents: DataFrame) -> DataFrame:
    """Validate that each user document has an envelope key and timestamp."""
    versions = documents.withColumnRenamed("object_id", "user_id")
    return screen(versions, no_key=isnull("user_id"), no_time=isnull("update_ts"))


def users(versions: DataFrame) -> DataFrame:
    """Return each user's latest version. Missing fields are not filled from older versions."""
    projected = versions.select(
        "user_id", "user_name", "user_login", "update_ts", "row_id"
    )
    return last_per_key(projected, ["user_id"], ["update_ts", "row_id"])


def screen_restaurants(documents: DataFrame) -> DataFrame:
    """Validate that each restaurant document has an envelope key and timestamp."""
    versions = (
        documents.drop("menu")
        .withColumnRenamed("object_id", "restaurant_id")
        .withColumn("active_from", col("update_ts"))
    )
    return screen(versions, no_key=isnull("restaurant_id"), no_time=isnull("update_ts"))


def restaurants(versions: DataFrame) -> DataFrame:
    """Return each restaurant with its latest name and its earliest version's `active_from`."""
    latest = last_per_key(
        versions.select(
            "restaurant_id", "restaurant_name", "active_from", "update_ts", "row_id"
        ),
        ["restaurant_id"],
        ["update_ts", "row_id"],
        active_from=F.min("active_from"),
    )
    return latest.withColumn("active_to", timestamp_lit(OPEN_END_TS))


def screen_order_times(documents: DataFrame) -> DataFrame:
    """Validate that each finished order has both an envelope and a payload timestamp."""
    return screen(finished(documents), no_time=isnull("ts") | isnull("update_ts"))


def timestamps(versions: DataFrame) -> DataFrame:
    """Return the distinct timestamps at which orders finished."""
    distinct_times = versions.select("ts").distinct()
    return distinct_times.withColumns({"year": year("ts"), "month": month("ts")})


def screen_couriers(records: DataFrame) -> DataFrame:
    """Validate that each courier record has an envelope key."""
    return screen(records, no_key=isnull("courier_id"))


def couriers(records: DataFrame) -> DataFrame:
    """Return each courier's most recently staged name, as the records have no event timestamp."""
    projected = records.select("courier_id", "courier_name", "loaded_at")
    return last_per_key(projected, ["courier_id"], ["loaded_at", "courier_name"])


def menu_entries(documents: DataFrame) -> DataFrame:
    """Explode menus into entries, using the payload's key and timestamp, not the envelope's."""
    return (
        documents.select("*", posexplode("menu").alias("place", "entry"))
        .select("*", "entry.product_id", "entry.product_name", "entry.product_price")
        .drop("menu", "entry", "object_id", "update_ts", "restaurant_name")
        .withColumnsRenamed({"document_id": "restaurant_id", "ts": "active_from"})
    )


def validate_menu_entries(
    entries: DataFrame, known_restaurants: DataFrame
) -> DataFrame:
    """Validate that each menu entry has a product id, a timestamp and a known restaurant."""
    return screen(
        flag_key_exists(entries, known_restaurants, "restaurant_id", "has_restaurant"),
        no_key=isnull("product_id"),
        no_time=isnull("active_from"),
        unknown_restaurant=~col("has_restaurant"),
    ).drop("has_restaurant")


def products(entries: DataFrame) -> DataFrame:
    """Return each product's latest menu entry. Products removed from the menu are retained."""
    key = ["restaurant_id", "product_id"]
    order_by = ["active_from", "row_id", "place"]
    projected = entries.select(*key, *order_by, "product_name", "product_price")
    return last_per_key(projected, key, order_by).withColumn(
        "active_to", timestamp_lit(OPEN_END_TS)
    )


def deduplicate_order_versions(documents: DataFrame) -> DataFrame:
    """Deduplicate finished order documents by content, keeping the smallest row id of each."""
    content_columns = [
        "order_key",
        "order_status",
        "ts",
        "user_id",
        "restaurant_id",
        "cost",
    ]
    versions = finished(documents)
    min_exprs = [
        F.min(name).alias(name) for name in versions.drop(*content_columns).columns
    ]
    return versions.groupBy(*content_columns).agg(*min_exprs)


def screen_orders(
    documents: DataFrame,
    known_users: DataFrame,
    known_restaurants: DataFrame,
    known_times: DataFrame,
    times_are_complete: bool = True,
) -> DataFrame:
    """Validate that each finished order has an id and a known timestamp, user and restaurant.

    If the time dimension was loaded from all of these documents, it already covers those with an
    envelope timestamp, so only the few others need a lookup. Similarly, the documents are joined
    to the small sets of unknown user and restaurant keys instead of the full dimensions.
    """
    versions = finished(documents)
    dimensions = {"restaurant_id": known_restaurants, "user_id": known_users}
    unmatched_key_dfs = in_parallel(
        documents.sparkSession,
        [
            partial(unknown_keys, versions, dimension, key)
            for key, dimension in dimensions.items()
        ],
    )
    skip_time_lookup = isnotnull("update_ts") & lit(times_are_complete)
    looked_up = flag_key_exists(
        versions.filter(~skip_time_lookup), known_times, "ts", "has_time"
    )
    versions = versions.filter(skip_time_lookup).withColumn("has_time", isnotnull("ts"))
    versions = versions.unionByName(looked_up)
    for key, unmatched_keys in zip(dimensions, unmatched_key_dfs):
        versions = flag_key_exists(versions, unmatched_keys, key, f"strange_{key}")
    return screen(
        versions,
        no_key=isnull("order_key"),
        no_time=~col("has_time"),
        unknown_user=isnull("user_id") | col("strange_user_id"),
        unknown_restaurant=isnull("restaurant_id") | col("strange_restaurant_id"),
    ).drop("has_time", "strange_user_id", "strange_restaurant_id")


def orders(versions: DataFrame) -> DataFrame:
    """Return each order's earliest finished version; later statuses never overwrite it."""
    projected = versions.select(
        "order_key", "ts", "row_id", "order_status", "user_id", "restaurant_id", "cost"
    )
    return first_per_key(projected, ["order_key"], ["ts", "row_id"])

"""Pre-load health checks for staging: backlog, late-arriving rows, schema drift and hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from dishledger.functions.json_text import parse_variant, json_type_name
from dishledger.functions.times import (
    is_after,
    timestamp_lit,
    month_start,
    seconds_between,
)
from dishledger.model.dimensions import finished
from dishledger.model.facts import sale_events
from dishledger.operators.merge import union_all
from dishledger.sources.staging import (
    DELIVERIES,
    EVENTS,
    ORDERS,
    RESTAURANTS,
    SOURCES,
    USERS,
    Source,
    Staging,
)

Cursors = Mapping[str, datetime | None]

_SECONDS_PER_DAY = 86_400
# Merge sketches in two stages, since one task cannot handle the sketches of all input splits.
_SKETCH_MERGE_TASKS = 512


@dataclass(frozen=True)
class _SourceConsumers:
    """The loads that read one source, each with the timestamp column its cursor tracks."""

    source: Source
    times: Mapping[str, str]
    relevant: Callable[[DataFrame], DataFrame] = lambda df: df

    def rows_where(
        self, staging: Staging, conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per load and staged row matching its condition, parsing only once."""
        df = self.relevant(staging.sound(self.source)).filter(
            reduce(or_, conditions.values())
        )
        candidates = [
            struct(
                lit(entity).alias("entity_name"),
                col(self.times[entity]).alias("time"),
                condition.alias("wanted"),
            )
            for entity, condition in conditions.items()
        ]
        return df.select("loaded_at", inline(array(*candidates))).filter("wanted")


_SOURCE_CONSUMERS = (
    _SourceConsumers(USERS, {"dm_users": "update_ts"}),
    _SourceConsumers(RESTAURANTS, {"dm_restaurants": "update_ts", "dm_products": "ts"}),
    _SourceConsumers(
        ORDERS, {"dm_timestamps": "update_ts", "dm_orders": "ts"}, finished
    ),
    _SourceConsumers(EVENTS, {"fct_product_sales": "event_ts"}, sale_events),
    _SourceConsumers(DELIVERIES, {"fct_deliveries": "order_ts"}),
)
CURSOR_ENTITIES = tuple(
    entity for consumers in _SOURCE_CONSUMERS for entity in consumers.times
)


def read_cursors(settings: DataFrame) -> Cursors:
    """Read the seven load cursors from a settings table with one row per entity."""
    cursors_df = settings.filter(col("entity_name").isin(*CURSOR_ENTITIES))
    return dict(cursors_df.select("entity_name", "update_ts").collect())


def summarize_backlog(staging: Staging, cursors: Cursors) -> DataFrame:
    """Return the count and timestamp range of valid rows after each load's cursor."""

    def select_pending_rows(consumers: _SourceConsumers) -> DataFrame:
        conditions = {
            name: is_after(ts, cursors.get(name))
            for name, ts in consumers.times.items()
        }
        return consumers.rows_where(staging, conditions).select("entity_name", "time")

    # Placeholder rows with a null timestamp keep loads with no backlog in the result.
    placeholders = staging.spark.range(1).select(
        explode(lit(list(CURSOR_ENTITIES))).alias("entity_name"),
        timestamp_lit(None).alias("time"),
    )
    return (
        union_all([placeholders, *map(select_pending_rows, _SOURCE_CONSUMERS)])
        .groupBy("entity_name", _lookup_entity_cursor(cursors).alias("cursor_ts"))
        .agg(
            count("time").alias("pending_rows"),
            F.min("time").alias("oldest_ts"),
            F.max("time").alias("newest_ts"),
            (count("time") > 0).alias("has_work"),
        )
    )


def count_late_rows(staging: Staging, cursors: Cursors) -> DataFrame:
    """Count late-arriving rows per load, grouped by how many days they are behind its cursor."""

    def select_late_rows(consumers: _SourceConsumers) -> DataFrame:
        conditions = {}
        for name, ts in consumers.times.items():
            cursor = timestamp_lit(cursors.get(name))
            conditions[name] = (col(ts) <= cursor) & (col("loaded_at") > cursor)
        return consumers.rows_where(staging, conditions)

    lag_seconds = seconds_between(col("time"), _lookup_entity_cursor(cursors))
    days_behind = floor(lag_seconds.cast("bigint") / _SECONDS_PER_DAY).cast("int")
    return (
        union_all(map(select_late_rows, _SOURCE_CONSUMERS))
        .groupBy("entity_name", days_behind.alias("days_behind"))
        .agg(
            count("*").alias("late_rows"),
            count_if(lag_seconds == 0).alias("at_cursor_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def envelope_mismatches(staging: Staging) -> DataFrame:
    """Find documents whose envelope and payload differ, so loads select them inconsistently."""

    def compare_envelope(source: Source, key_differs: Column) -> DataFrame:
        drift_micros = seconds_between(col("ts"), col("update_ts")) * 1_000_000
        return staging.sound(source).select(
            lit(source.name).alias("source_table"),
            "row_id",
            key_differs.alias("key_differs"),
            expr("update_ts is distinct from ts as time_differs"),
            col("update_ts").alias("envelope_ts"),
            col("ts").alias("payload_ts"),
            drift_micros.cast("bigint").alias("drift_micros"),
        )

    restaurants = compare_envelope(
        RESTAURANTS, expr("object_id is distinct from document_id")
    )
    return restaurants.union(compare_envelope(ORDERS, lit(False))).filter(
        "key_differs or time_differs"
    )


def profile_payload_fields(staging: Staging) -> DataFrame:
    """Count occurrences of each top-level JSON key and type per staging table and load month."""

    def explode_fields(source: Source) -> DataFrame:
        field_map = parse_variant(col(source.payload)).try_cast("map<string,variant>")
        return (
            staging.raw(source)
            .select("loaded_at", explode(field_map).alias("field", "value"))
            .select(
                lit(source.name).alias("source_table"),
                "loaded_at",
                "field",
                json_type_name(col("value")).alias("json_type"),
            )
        )

    load_month = month_start("loaded_at").alias("load_month")
    return (
        union_all(map(explode_fields, SOURCES))
        .groupBy("source_table", load_month, "field", "json_type")
        .agg(
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def find_hot_keys(staging: Staging, share: float = 0.01) -> DataFrame:
    """Find user, restaurant and courier keys with roughly `share` or more of the staged rows.

    Builds a fixed-size frequent-items sketch in one pass, so the keys are never shuffled. The error
    is below `share / 4`: every key at or above `share` is returned, and none below `share / 2`.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1, not {share}")
    threshold = 0.75 * share
    top_k = int(2 / share)
    max_tracked = 10 * top_k

    keys = union_all(
        [
            staging.raw(EVENTS).selectExpr("'user' as key_kind", "user_id as key"),
            staging.sound(ORDERS).selectExpr(
                "'restaurant' as key_kind", "restaurant_id as key"
            ),
            staging.sound(DELIVERIES).selectExpr(
                "'courier' as key_kind", "courier_id as key"
            ),
        ]
    ).dropna()
    sketches = keys.groupBy("key_kind", spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate(key, {max_tracked}) as sketch"),
        count("*").alias("counted"),
    )
    merged_sketches = sketches.groupBy("key_kind").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"),
        F.sum("counted").alias("total_rows"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (key_value, estimated_rows)"
    )
    estimates = merged_sketches.selectExpr("key_kind", top_k_expr, "total_rows")
    return estimates.filter(col("estimated_rows") >= threshold * col("total_rows"))


def _lookup_entity_cursor(cursors: Cursors) -> Column:
    entity = col("entity_name")
    cases = [
        when(entity == name, timestamp_lit(cursors.get(name)))
        for name in CURSOR_ENTITIES
    ]
    return coalesce(*cases)

"""Incrementally update dimensions and facts from batches that may arrive out of order.

The business rules come from `model`. Unlike in cursor-based loads, a row stays pending until its
parent arrives, and a late record with higher precedence supersedes the stored row.

The unit of work is the order. Spark's state store tracks the months in which each order has rows
and emits them for the orders that a batch affects. Those orders are recomputed from only these
month partitions of the stored tables, so older months add no cost to a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    when,
)

from dishledger.functions.money import TOTAL_TYPE
from dishledger.functions.times import month_text
from dishledger.model import dimensions, facts, marts, tables
from dishledger.operators.joins import among, flag_key_exists, lookup, anti_join
from dishledger.operators.merge import union_all
from dishledger.operators.screening import filter_accepted, filter_rejected, screen
from dishledger.operators.winners import first_per_key
from dishledger.scratch import cached, pin, materialize_and_list_periods
from dishledger.session import in_parallel
from dishledger.sources import staging
from dishledger.sources.staging import Source
from dishledger.sources.typed import read_valid_rows_for_months, typed_table
from dishledger.sources.warehouse import AUDIT_COLUMNS, Table, Transaction
from dishledger.sources.writes import write_rejects
from dishledger.streaming.journal import Journal
from dishledger.streaming.runner import CHANGED_KEYS, InputFrames


def _build_journal(
    table: Table, deduplicate: Callable[[DataFrame], DataFrame] | None = None
) -> Journal:
    return Journal(
        replace(table, name=f"live_{table.name}", versioned=False), deduplicate
    )


USERS = _build_journal(tables.DM_USERS, dimensions.users)
RESTAURANTS = _build_journal(tables.DM_RESTAURANTS, dimensions.restaurants)
TIMESTAMPS = _build_journal(tables.DM_TIMESTAMPS, dimensions.timestamps)
COURIERS = _build_journal(tables.DM_COURIERS, dimensions.couriers)
PRODUCTS = _build_journal(tables.DM_PRODUCTS, dimensions.products)
ORDERS = _build_journal(
    replace(
        tables.DM_ORDERS,
        columns=f"{tables.DM_ORDERS.columns}, month string",
        derived={**tables.DM_ORDERS.derived, "month": partial(month_text, "ts")},
        partition="month",
    ),
    dimensions.orders,
)
SALES = _build_journal(tables.FCT_PRODUCT_SALES)
# A record superseded by an earlier one gets a tombstone with a null `loaded_at`.
DELIVERIES = _build_journal(
    replace(
        tables.FCT_DELIVERIES,
        columns=f"""loaded_at timestamp_ntz, payload string, revenue {TOTAL_TYPE},
            {tables.FCT_DELIVERIES.columns}""",
        key=("delivery_id", "order_ts"),
        derived={
            **tables.FCT_DELIVERIES.derived,
            "month": partial(month_text, "order_ts"),
        },
    )
)
# Retain every version and event, because a late-arriving parent can still make it valid.
ORDER_LOG = Journal(typed_table(staging.ORDERS), lambda versions: versions)
EVENT_LOG = Journal(typed_table(staging.EVENTS), lambda events: events)
# Maps each product id, whether or not it is on a menu, to the months of the orders that contain it.
PRODUCT_MONTHS = Journal(
    Table(
        "product_months", "product_id string, month string", key=("product_id", "month")
    ),
    lambda df: df.select("product_id", "month").distinct(),
)

PENDING_MENU_ENTRIES = Table(
    "waiting_menu_entries",
    """restaurant_id string, product_id string, product_name string, product_price decimal(14,2),
    active_from timestamp_ntz, row_id bigint, place int""",
)
# Orders to recompute when the `awaited` id or timestamp arrives, with a row for each of their months.
_PENDING_SCHEMA = "awaited string, order_key string, month string"
PENDING_ORDER_DEPENDENCIES = Table("waiting_orders", _PENDING_SCHEMA)
PENDING_DELIVERY_DEPENDENCIES = Table("waiting_deliveries", _PENDING_SCHEMA)

# Maps each order reject reason to the column it refers to.
_ORDER_COLUMN_BY_REJECT_REASON = {
    "no_key": "order_key",
    "no_time": "ts",
    "unknown_user": "user_id",
    "unknown_restaurant": "restaurant_id",
}

# Maps each source to its dimension with no parent dependency, and to its validation function.
_INDEPENDENT_DIMENSIONS = {
    staging.USERS: (USERS, dimensions.screen_users),
    staging.RESTAURANTS: (RESTAURANTS, dimensions.screen_restaurants),
    staging.ORDERS: (TIMESTAMPS, dimensions.screen_order_times),
    staging.COURIERS: (COURIERS, dimensions.screen_couriers),
}


@dataclass(frozen=True)
class AffectedOrders:
    """The `orders` a batch recomputes, one row per order and month, and their distinct `months`."""

    orders: DataFrame
    months: set[str]


def add_changed_keys_stream(streams: InputFrames) -> InputFrames:
    """Add a stream of changed order and delivery keys, each with all the months it appears in."""

    def extract_key_months(
        df: DataFrame, source: Source, key_col: str, key_alias: str
    ) -> DataFrame:
        keyed_df = source.skim(df, key_col, *source.times).dropna(subset=key_col)
        months = array_compact(array(*map(month_text, source.times)))
        return keyed_df.select(
            col(key_col).alias(key_alias), explode(months).alias("month")
        )

    events = facts.sale_events(streams[staging.EVENTS])
    key_month_dfs = [
        extract_key_months(
            streams[staging.ORDERS], staging.ORDERS, "order_key", "order_key"
        ),
        extract_key_months(events, staging.EVENTS, "order_key", "order_key"),
    ]
    if (deliveries := streams.get(staging.DELIVERIES)) is not None:
        key_month_dfs.append(
            extract_key_months(deliveries, staging.DELIVERIES, "order_id", "order_key")
        )
        key_month_dfs.append(
            extract_key_months(
                deliveries, staging.DELIVERIES, "delivery_id", "delivery_id"
            )
        )
    combined_df = union_all(key_month_dfs)
    by_key = combined_df.groupBy(*combined_df.drop("month").columns)
    return {**streams, CHANGED_KEYS: by_key.agg(collect_set("month").alias("months"))}


def take_in(update: Transaction, batch: InputFrames, source: Source) -> DataFrame:
    """Parse a source's rows, quarantine malformed ones and upsert its independent dimension, if any.

    Return the valid rows.
    """
    update.append(typed_table(source), source.parse(batch[source]))
    valid_df = _read_new_valid_rows(update, source)
    if source in _INDEPENDENT_DIMENSIONS:
        journal, validate = _INDEPENDENT_DIMENSIONS[source]
        journal.upsert(update, filter_accepted(validate(valid_df)))
    return valid_df


def update_sales(update: Transaction, batch: InputFrames) -> AffectedOrders:
    """Ingest a batch and update products, orders and sales.

    All sales of an affected order are rewritten so they can be compared with the previous ones.
    """
    other_sources = batch.keys() - {staging.RESTAURANTS, staging.ORDERS, CHANGED_KEYS}
    new_product_orders, *_ = in_parallel(
        update.spark,
        [
            lambda: _update_products(
                update, take_in(update, batch, staging.RESTAURANTS)
            ),
            lambda: _reject_unresolvable_orders(
                update, take_in(update, batch, staging.ORDERS)
            ),
            *[partial(take_in, update, batch, source) for source in other_sources],
        ],
    )
    changed_orders = batch[CHANGED_KEYS].select(
        "order_key", explode("months").alias("month")
    )
    order_months = union_all(
        [new_product_orders, _find_unblocked_orders(update), changed_orders]
    ).select(*changed_orders.columns)
    affected = AffectedOrders(
        *materialize_and_list_periods(order_months.distinct(), "month")
    )

    versions = _read_affected_rows(update, staging.ORDERS, affected).dropna(
        subset=list(_ORDER_COLUMN_BY_REJECT_REASON.values())
    )
    validated_df = dimensions.screen_orders(
        dimensions.deduplicate_order_versions(versions),
        USERS.keys(update),
        RESTAURANTS.keys(update),
        TIMESTAMPS.keys(update, affected.months),
    )
    missing_parent_key = coalesce(
        *[
            when(col("reason") == reason, col(column).cast("string"))
            for reason, column in _ORDER_COLUMN_BY_REJECT_REASON.items()
        ]
    )
    pending_df = filter_rejected(validated_df).withColumn("awaited", missing_parent_key)
    sale_lines = facts.extract_sale_lines(
        _read_affected_rows(update, staging.EVENTS, affected)
    )

    def upsert_orders_and_sales() -> None:
        orders = ORDERS.upsert(update, filter_accepted(validated_df))
        SALES.upsert(update, facts.sales(sale_lines, orders, PRODUCTS.keys(update)))

    def upsert_product_months() -> None:
        lines_with_product = sale_lines.dropna(subset="product_id")
        PRODUCT_MONTHS.upsert(
            update,
            lookup(lines_with_product, affected.orders, "order_key", how="inner"),
        )

    with cached(validated_df):
        in_parallel(
            update.spark,
            [
                lambda: _replace_pending_dependencies(
                    update, PENDING_ORDER_DEPENDENCIES, affected, pending_df
                ),
                upsert_orders_and_sales,
                upsert_product_months,
            ],
        )
    return affected


def update_deliveries(
    update: Transaction, affected: AffectedOrders
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the affected orders' delivery facts and return the current and previous rows.

    Must run after `update_sales`.
    """
    valid_df = _read_new_valid_rows(update, staging.DELIVERIES)
    columns = ["delivery_id", *facts.RECORD_PRECEDENCE, *facts.RECORD_COLUMNS]
    incoming_df = filter_accepted(facts.validate_deliveries(valid_df)).select(*columns)
    order_ids = affected.orders.select(
        col("order_key").alias("recorded_order_id")
    ).distinct()
    order_deliveries = among(
        update.read(DELIVERIES.table, affected.months), order_ids, "recorded_order_id"
    )
    delivery_ids = order_deliveries.select("delivery_id").union(
        incoming_df.select("delivery_id")
    )
    stored_df = pin(
        DELIVERIES.read(update, delivery_ids, affected.months).dropna(
            subset="loaded_at"
        )
    )

    candidates = stored_df.select(*columns).union(incoming_df)
    deduped_df = first_per_key(candidates, ["delivery_id"], facts.RECORD_PRECEDENCE)
    # Skip stored records whose order is unaffected: they only took precedence over a new revision.
    to_rebuild_df = flag_key_exists(
        deduped_df, order_ids, "recorded_order_id", "is_affected"
    )
    to_rebuild_df = to_rebuild_df.filter("is_affected or recorded_order_id is null")
    delivery_facts = facts.deliveries(
        to_rebuild_df, update.read_new(ORDERS.table), COURIERS.keys(update), candidates
    )
    # Deliveries are already partitioned by `recorded_order_id`, so this join does not shuffle them.
    revenue = marts.order_revenue(update.read_new(SALES.table))
    revenue = revenue.withColumnRenamed("order_key", "recorded_order_id")
    current_df = pin(lookup(delivery_facts, revenue, "recorded_order_id"))

    previous_df = among(stored_df, current_df, "delivery_id")
    key_cols = DELIVERIES.table.key
    tombstones = anti_join(previous_df, current_df, *key_cols).select(*key_cols)
    missing_courier_df = current_df.filter("courier_id is null").selectExpr(
        "recorded_courier_id as awaited", "recorded_order_id as order_key"
    )
    in_parallel(
        update.spark,
        [
            lambda: DELIVERIES.upsert(update, union_all([current_df, tombstones])),
            lambda: _replace_pending_dependencies(
                update,
                PENDING_DELIVERY_DEPENDENCIES,
                affected,
                missing_courier_df.dropna(),
            ),
        ],
    )
    return current_df, previous_df


def _update_products(update: Transaction, restaurants: DataFrame) -> DataFrame:
    """Upsert products from the batch's menus and return earlier orders containing a new product."""
    pending_df = update.read(PENDING_MENU_ENTRIES).drop(*AUDIT_COLUMNS)
    entries = pending_df.union(
        dimensions.menu_entries(restaurants).select(*pending_df.columns)
    )
    validated_df = dimensions.validate_menu_entries(entries, RESTAURANTS.keys(update))
    is_retryable = (
        isnotnull("product_id") & isnotnull("active_from") & isnotnull("restaurant_id")
    )
    with cached(validated_df):
        upserted_products, *_ = in_parallel(
            update.spark,
            [
                lambda: PRODUCTS.upsert(update, filter_accepted(validated_df)),
                lambda: update.replace(
                    PENDING_MENU_ENTRIES,
                    filter_rejected(validated_df).filter(is_retryable),
                ),
                lambda: write_rejects(
                    update, tables.DM_PRODUCTS.name, validated_df.filter(~is_retryable)
                ),
            ],
        )

    new_products = anti_join(
        upserted_products, update.base.read(PRODUCTS.table), *PRODUCTS.table.key
    )
    product_months = among(
        update.base.read(PRODUCT_MONTHS.table), new_products, "product_id"
    )
    product_months, months = materialize_and_list_periods(
        PRODUCT_MONTHS.choose(product_months), "month"
    )
    stored_lines = facts.extract_sale_lines(
        read_valid_rows_for_months(update.base, staging.EVENTS, months)
    )
    new_product_lines = lookup(stored_lines, product_months, "product_id", how="inner")
    return new_product_lines.select("order_key", "month")


def _reject_unresolvable_orders(update: Transaction, versions: DataFrame) -> None:
    """Reject finished order versions with a null key or parent reference, which can never resolve."""
    null_checks = {
        reason: isnull(column)
        for reason, column in _ORDER_COLUMN_BY_REJECT_REASON.items()
    }
    rejected_df = filter_rejected(screen(dimensions.finished(versions), **null_checks))
    write_rejects(update, tables.DM_ORDERS.name, rejected_df)


def _read_affected_rows(
    update: Transaction, source: Source, affected: AffectedOrders
) -> DataFrame:
    """Return the batch's valid rows plus the previously stored ones for the affected orders."""
    stored_df = read_valid_rows_for_months(update.base, source, affected.months)
    return _read_new_valid_rows(update, source).unionByName(
        among(stored_df, affected.orders, "order_key")
    )


def _read_new_valid_rows(update: Transaction, source: Source) -> DataFrame:
    table = typed_table(source)
    return source.keep_sound(update.read_new(table)).drop(*table.derived)


def _find_unblocked_orders(update: Transaction) -> DataFrame:
    """Return the pending orders whose missing parent arrived in this batch."""
    new_parent_keys = union_all(
        update.read_new(journal.table).select(
            col(key_col).cast("string").alias("awaited")
        )
        for journal, _ in _INDEPENDENT_DIMENSIONS.values()
        for key_col in journal.table.key
    )
    pending_df = update.read(PENDING_ORDER_DEPENDENCIES).union(
        update.read(PENDING_DELIVERY_DEPENDENCIES)
    )
    return among(pending_df, new_parent_keys, "awaited")


def _replace_pending_dependencies(
    update: Transaction, table: Table, affected: AffectedOrders, pending_df: DataFrame
) -> None:
    """Replace the affected orders' pending dependencies with those in `pending_df`."""
    dependencies = pending_df.select("awaited", "order_key").distinct()
    unaffected_df = anti_join(update.read(table), affected.orders, "order_key")
    update.replace(
        table,
        union_all([unaffected_df, lookup(dependencies, affected.orders, "order_key")]),
    )

"""Incremental loads for the six dimensions, the two fact tables and the settlement report.

Each load selects rows with a timestamp strictly after its cursor, or all rows on its first run.
Late-arriving rows at or before the cursor are not loaded; they are rejected as `behind_cursor`
until a job in `plans.repairs` reprocesses them. `plans.layers` runs the loads in dependency order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from dishledger.functions.tariff import Tariff
from dishledger.functions.times import (
    day_of,
    is_after,
    timestamp_lit,
    format_month,
    utc_now,
)
from dishledger.model import dimensions, facts, marts
from dishledger.model.tables import (
    DM_COURIERS,
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_SETTLEMENT_REPORT,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_DELIVERIES,
    FCT_PRODUCT_SALES,
    SETTLEMENT_MEASURES,
)
from dishledger.operators.joins import among, lookup, prefilter_parents, anti_join
from dishledger.operators.merge import union_all, filter_new_rows
from dishledger.operators.screening import filter_accepted, filter_rejected, screen
from dishledger.operators.winners import get_max_timestamp
from dishledger.scratch import cached, pin, materialize_and_count
from dishledger.session import in_parallel
from dishledger.sources import staging
from dishledger.sources.staging import Source
from dishledger.sources.typed import sound_rows, typed_table
from dishledger.sources.warehouse import AUDIT_COLUMNS, Table, Transaction, WriteResult
from dishledger.sources.writes import merge_into, get_target_partitions, write_rejects

# Name of the cursor that records when the loads last ran to completion.
LAST_RUN = "last_run"

# Restaurant-days with late-arriving sales, whose order time the settlement cursor had passed.
UNSETTLED_DAYS = Table("unsettled_days", "restaurant_id string, settlement_date date")


@dataclass(frozen=True)
class Load(ABC):
    """A single run of the job that loads `table` from a staging `source` and its `parents`."""

    table: ClassVar[Table]
    source: ClassVar[Source | None] = None
    parents: ClassVar[tuple[Table, ...]] = ()

    update: Transaction
    cursor: datetime | None
    tariff: Tariff

    @abstractmethod
    def run(self) -> WriteResult:
        """Write the pending rows and return the new cursor as the result's `latest`."""

    def has_new_input(self) -> bool:
        """Return whether the source or a parent table has changed since the load last ran."""
        inputs = (
            [*self.parents, typed_table(self.source)] if self.source else self.parents
        )
        return max(map(self.update.last_written, inputs)) > self.update.seen(
            self.table.name
        )


class StagedLoad(Load):
    """A load that validates staged rows whose `selected_by` timestamp is after the cursor."""

    selected_by: ClassVar[str | None]
    # Accepted and rejected rows are written separately. Caching their shared input only pays off
    # when validation involves joins.
    screen_has_joins: ClassVar[bool] = False

    def candidates(self, documents: DataFrame) -> DataFrame:
        """Extract the table's candidate rows from valid documents."""
        return documents

    @abstractmethod
    def screen(self, rows: DataFrame) -> DataFrame:
        """Validate rows, adding a rejection reason to those that cannot be loaded."""

    @abstractmethod
    def store(self, rows: DataFrame) -> WriteResult:
        """Write the accepted rows."""

    def rejects(self, validated: DataFrame) -> DataFrame:
        """Return the rows to record as rejects."""
        return filter_rejected(validated)

    def unstored(self, rows: DataFrame) -> DataFrame:
        """Prefilter reprocessed rows, keeping at least those that can still change the table."""
        return rows

    def due(self, rows: DataFrame) -> DataFrame:
        """Return the rows after the cursor.

        A reload starts before the saved cursor, where most rows are already loaded. Unless there
        are new rows to check for rejects, loaded rows are filtered out by key ahead of the joins.
        """
        txn = self.update
        table_name = self.table.name
        ts_col = self.selected_by
        rows = rows.filter(is_after(ts_col, self.cursor))
        saved_cursor = txn.cursor_time(table_name)
        has_new_rows = txn.last_written(typed_table(self.source)) > txn.seen(table_name)
        if self.cursor == saved_cursor or has_new_rows or not self.parents:
            return rows
        backfill_rows = self.unstored(rows.filter(~is_after(ts_col, saved_cursor)))
        return rows.filter(is_after(ts_col, saved_cursor)).unionByName(backfill_rows)

    def run(self) -> WriteResult:
        """Write the accepted rows and any rejects not recorded by an earlier run."""
        name = self.table.name
        seen_version = self.update.seen(self.table.name)
        ts_col = self.selected_by
        documents = sound_rows(
            self.update, self.source, seen_version, self.cursor if ts_col else None
        )
        rows = self.candidates(documents)
        validated = self.screen(self.due(rows) if ts_col else rows)

        reject_dfs = [self.rejects(validated)]
        if ts_col:
            # A cursor that predates the first run was migrated along with the rows it covers,
            # so those rows are not late.
            is_late = col(ts_col) <= timestamp_lit(
                self.cursor if seen_version else None
            )
            reject_dfs.append(
                filter_rejected(
                    screen(rows, no_time=isnull(ts_col), behind_cursor=is_late)
                )
            )
        new_rejects = union_all(reject_dfs).filter(col("created_in") > seen_version)

        with cached(validated) if self.screen_has_joins else nullcontext():
            result, _ = in_parallel(
                self.update.spark,
                [
                    lambda: self.store(filter_accepted(validated).drop(*AUDIT_COLUMNS)),
                    lambda: write_rejects(self.update, name, new_rejects),
                ],
            )
        return result

    def stored_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that `rows` belong to."""
        partitions = (
            get_target_partitions(self.table, rows)
            if self.update.folders(self.table)
            else ()
        )
        return self.update.read(self.table, partitions)

    def with_new_key(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. If there are few, only keys are shuffled."""
        key = self.table.key
        new_keys = anti_join(
            rows.select(*key).distinct(), self.update.read(self.table), *key
        )
        return among(rows, pin(new_keys), *key)

    def absent(self, deduplicated: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the deduplicated `rows` whose key is not in the table yet (first write wins).

        The few keys that already exist are materialized first to avoid shuffling `deduplicated`.
        """
        if not self.update.folders(self.table):
            return deduplicated
        key = self.table.key
        existing_keys = prefilter_parents(
            self.update.read(self.table).select(*key), rows, *key
        )
        return anti_join(deduplicated, pin(among(existing_keys, rows, *key)), *key)

    def orders_for(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Return a superset of the existing orders that `rows` reference in `key_col`."""
        orders = self.update.read(DM_ORDERS)
        keys = rows.select(col(key_col).alias("order_key"))
        return prefilter_parents(orders, keys, "order_key") if self.cursor else orders


class UsersLoad(StagedLoad):
    """Upserts users, overwriting name and login even when the new value is null."""

    table = DM_USERS
    source = staging.USERS
    selected_by = "update_ts"

    def screen(self, rows: DataFrame) -> DataFrame:
        return dimensions.screen_users(rows)

    def store(self, rows: DataFrame) -> WriteResult:
        update_cols = ["user_name", "user_login", "update_ts", "row_id"]
        users = dimensions.users(rows)
        return merge_into(
            self.update, self.table, users, update_cols, latest="update_ts"
        )


class RestaurantsLoad(StagedLoad):
    """Upserts restaurants, overwriting the name but preserving the validity dates."""

    table = DM_RESTAURANTS
    source = staging.RESTAURANTS
    selected_by = "update_ts"

    def candidates(self, documents: DataFrame) -> DataFrame:
        return documents.drop("menu")

    def screen(self, rows: DataFrame) -> DataFrame:
        return dimensions.screen_restaurants(rows)

    def store(self, rows: DataFrame) -> WriteResult:
        update_cols = ["restaurant_name", "update_ts", "row_id"]
        restaurants = dimensions.restaurants(rows)
        return merge_into(
            self.update, self.table, restaurants, update_cols, latest="update_ts"
        )


class TimestampsLoad(StagedLoad):
    """Filters on the envelope timestamp, but sets the cursor to the latest inserted payload time."""

    table = DM_TIMESTAMPS
    source = staging.ORDERS
    selected_by = "update_ts"

    def has_new_input(self) -> bool:
        """Skip the load only on a restart: the cursor can move back and make old rows eligible."""
        is_new_run = self.update.seen(LAST_RUN) > self.update.seen(self.table.name)
        return is_new_run or super().has_new_input()

    def candidates(self, documents: DataFrame) -> DataFrame:
        return dimensions.finished(documents).drop(
            "order_key", "user_id", "restaurant_id", "cost"
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        return dimensions.screen_order_times(rows)

    def store(self, rows: DataFrame) -> WriteResult:
        new_timestamps = anti_join(
            dimensions.timestamps(rows), self.stored_beside(rows), "ts"
        )
        return self.update.append(self.table, new_timestamps, latest="ts")


class CouriersLoad(StagedLoad):
    """Diffs all staged couriers against the dimension. The cursor only records the run time."""

    table = DM_COURIERS
    source = staging.COURIERS
    selected_by = None

    def has_new_input(self) -> bool:
        return True

    def screen(self, rows: DataFrame) -> DataFrame:
        return dimensions.screen_couriers(rows)

    def store(self, rows: DataFrame) -> WriteResult:
        existing = self.update.read(self.table)
        changes = filter_new_rows(
            dimensions.couriers(rows), existing, ["courier_id", "courier_name"]
        )
        result = merge_into(
            self.update, self.table, changes, ["courier_name", "loaded_at"]
        )
        return replace(result, latest=utc_now())


class ProductsLoad(StagedLoad):
    """Upserts products, overwriting name, price and `active_from`. Never deletes a product."""

    table = DM_PRODUCTS
    source = staging.RESTAURANTS
    parents = (DM_RESTAURANTS,)
    selected_by = "active_from"
    screen_has_joins = True

    def candidates(self, documents: DataFrame) -> DataFrame:
        return dimensions.menu_entries(documents)

    def screen(self, rows: DataFrame) -> DataFrame:
        return dimensions.validate_menu_entries(rows, self.update.read(DM_RESTAURANTS))

    def store(self, rows: DataFrame) -> WriteResult:
        update_cols = [
            "product_name",
            "product_price",
            "active_from",
            "row_id",
            "place",
        ]
        products = dimensions.products(rows)
        return merge_into(
            self.update, self.table, products, update_cols, latest="active_from"
        )


class OrdersLoad(StagedLoad):
    """Appends new orders. Existing orders are never updated."""

    table = DM_ORDERS
    source = staging.ORDERS
    parents = (DM_USERS, DM_RESTAURANTS, DM_TIMESTAMPS)
    selected_by = "ts"
    screen_has_joins = True

    def candidates(self, documents: DataFrame) -> DataFrame:
        return dimensions.finished(documents)

    def unstored(self, rows: DataFrame) -> DataFrame:
        return self.with_new_key(rows)

    def screen(self, rows: DataFrame) -> DataFrame:
        txn = self.update
        first_month = format_month(self.cursor or datetime.min)
        return dimensions.screen_orders(
            rows,
            txn.read(DM_USERS),
            txn.read(DM_RESTAURANTS),
            txn.scan(DM_TIMESTAMPS, lambda _, month: month >= first_month),
            times_are_complete=txn.cursor_time(DM_TIMESTAMPS.name, "started_from")
            is None,
        )

    def rejects(self, validated: DataFrame) -> DataFrame:
        """Deduplicate rejected order versions. Accepted versions are deduplicated in `store`."""
        return dimensions.deduplicate_order_versions(filter_rejected(validated))

    def store(self, rows: DataFrame) -> WriteResult:
        existing = self.orders_for(rows, "order_key")
        new_orders = anti_join(dimensions.orders(rows), existing, "order_key")
        return self.update.append(self.table, new_orders, latest="ts")


class SalesLoad(StagedLoad):
    """Appends new sales.

    The cursor is the latest event time among lines for the products sold, including duplicates.
    """

    table = FCT_PRODUCT_SALES
    source = staging.EVENTS
    parents = (DM_ORDERS, DM_PRODUCTS)
    selected_by = "event_ts"
    screen_has_joins = True

    def candidates(self, documents: DataFrame) -> DataFrame:
        return facts.extract_sale_lines(documents)

    def unstored(self, rows: DataFrame) -> DataFrame:
        """Drop already loaded lines, unless the product is on several menus, as one may be new."""
        txn = self.update
        join_keys = ("order_key", "product_id")
        first_month = format_month(self.cursor)
        shared_products = (
            txn.read(DM_PRODUCTS).groupBy("product_id").count().filter("count > 1")
        )
        existing = txn.scan(self.table, lambda _, month: month >= first_month)
        existing = anti_join(existing, pin(shared_products), "product_id")
        return among(
            rows,
            pin(anti_join(rows.select(*join_keys).distinct(), existing, *join_keys)),
            *join_keys,
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        orders = self.orders_for(rows, "order_key")
        return facts.screen_sale_lines(rows, orders, self.update.read(DM_PRODUCTS))

    def rejects(self, validated: DataFrame) -> DataFrame:
        """Return lines with a missing parent, dropping source duplicates and join fan-out."""
        return filter_rejected(validated).drop("restaurant_id").distinct()

    def store(self, rows: DataFrame) -> WriteResult:
        txn = self.update
        table = self.table
        product_key = DM_PRODUCTS.key
        sales = facts.deduplicate_sale_lines(rows, table.key)
        if not txn.folders(table):
            return txn.append(table, sales, latest="last_event_ts")

        # Sales are partitioned by order month, so only those partitions can hold duplicate keys.
        # Few of their orders recur, so finding them first avoids another shuffle of the new sales.
        order_keys = pin(rows.select("order_key").distinct())
        existing_sales = among(self.stored_beside(rows), order_keys, "order_key")
        new_sales = anti_join(sales, pin(existing_sales.select(*table.key)), *table.key)
        result = txn.append(table, new_sales, latest="last_event_ts")

        # Only lines after the latest inserted one can advance the cursor further.
        later_lines = rows.filter(col("event_ts") > timestamp_lit(result.latest))
        latest_by_product, product_count = materialize_and_count(
            later_lines.groupBy(*product_key).agg(F.max("event_ts").alias("event_ts"))
        )
        if not product_count:
            return result
        matched = lookup(
            txn.read_new(table), latest_by_product, *product_key, how="inner"
        )
        return replace(
            result, latest=get_max_timestamp(matched, "event_ts") or result.latest
        )


class DeliveriesLoad(StagedLoad):
    """Appends new deliveries. The cursor is the latest accepted `order_ts`, inserted or not."""

    table = FCT_DELIVERIES
    source = staging.DELIVERIES
    parents = (DM_ORDERS, DM_COURIERS)
    selected_by = "order_ts"

    def unstored(self, rows: DataFrame) -> DataFrame:
        return self.with_new_key(rows)

    def screen(self, rows: DataFrame) -> DataFrame:
        return facts.validate_deliveries(rows)

    def store(self, rows: DataFrame) -> WriteResult:
        new_records = self.absent(facts.first_records(rows), rows)
        orders = self.orders_for(rows, "recorded_order_id")
        new_deliveries = facts.deliveries(
            new_records, orders, self.update.read(DM_COURIERS)
        )
        result = self.update.append(self.table, new_deliveries)
        return replace(result, latest=get_max_timestamp(rows, "order_ts"))


class SettlementLoad(Load):
    """Adds orders closed after the cursor to each restaurant's daily totals."""

    table = DM_SETTLEMENT_REPORT
    parents = (FCT_PRODUCT_SALES, DM_RESTAURANTS)

    def run(self) -> WriteResult:
        txn = self.update
        # The cursor already covers all sales processed by earlier runs, so read only new ones.
        sales = txn.read_since(FCT_PRODUCT_SALES, txn.seen(self.table.name))
        tasks = [lambda: self._add(sales.filter(is_after("ts", self.cursor)))]
        if txn.seen(self.table.name):
            late_sales = sales.filter(col("ts") <= timestamp_lit(self.cursor))
            tasks.append(
                lambda: txn.append(UNSETTLED_DAYS, get_settlement_days(late_sales))
            )
        return in_parallel(txn.spark, tasks)[0]

    def _add(self, sales: DataFrame) -> WriteResult:
        daily_totals = marts.settlement(
            marts.aggregate_settled_orders(sales), self.tariff
        )
        return merge_into(
            self.update,
            self.table,
            marts.with_restaurant_name(daily_totals, self.update.read(DM_RESTAURANTS)),
            overwrite=["last_order_ts"],
            add=list(SETTLEMENT_MEASURES),
            latest="last_order_ts",
        )


def get_settlement_days(sales: DataFrame) -> DataFrame:
    """Return the distinct (restaurant, settlement date) pairs for sales from closed orders."""
    days = dimensions.closed(sales).select(
        "restaurant_id", day_of("ts").alias("settlement_date")
    )
    return days.distinct()

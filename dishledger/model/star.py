"""A single interface to the star schema, used as the input to reports and models."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.tariff import STANDARD_TARIFF, Tariff
from dishledger.model import dimensions, facts, marts, tables
from dishledger.operators.screening import filter_accepted
from dishledger.scratch import pin
from dishledger.session import in_parallel
from dishledger.sources.staging import (
    COURIERS,
    DELIVERIES,
    EVENTS,
    ORDERS,
    RESTAURANTS,
    USERS,
    Source,
    Staging,
)
from dishledger.sources.typed import sound_rows
from dishledger.sources.warehouse import Snapshot

# Map each persisted `StarSchema` attribute to its warehouse table.
DIMENSIONS = {
    "users": tables.DM_USERS,
    "restaurants": tables.DM_RESTAURANTS,
    "timestamps": tables.DM_TIMESTAMPS,
    "couriers": tables.DM_COURIERS,
    "products": tables.DM_PRODUCTS,
    "orders": tables.DM_ORDERS,
}
FACTS = {"sales": tables.FCT_PRODUCT_SALES, "deliveries": tables.FCT_DELIVERIES}
MARTS = {"settlement": tables.DM_SETTLEMENT_REPORT, "ledger": tables.DM_COURIER_LEDGER}


class StarSchema:
    """Dimensions, facts and marts, built lazily as a single full load of all valid rows."""

    def __init__(
        self,
        spark: SparkSession,
        read_valid_rows: Callable[[Source], DataFrame],
        tariff: Tariff = STANDARD_TARIFF,
    ):
        self.spark = spark
        self.sound = read_valid_rows
        self.tariff = tariff

    @cached_property
    def restaurant_documents(self) -> DataFrame:
        """All valid restaurant versions, with their menus."""
        return self._shared(self.sound(RESTAURANTS))

    @cached_property
    def order_documents(self) -> DataFrame:
        """All valid order versions that have a final status."""
        return self._shared(dimensions.finished(self.sound(ORDERS)))

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension."""
        return dimensions.users(
            filter_accepted(dimensions.screen_users(self.sound(USERS)))
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        """The restaurant dimension, materialized for reuse by products, orders and name lookups."""
        versions = dimensions.screen_restaurants(self.restaurant_documents)
        return pin(dimensions.restaurants(filter_accepted(versions)))

    @cached_property
    def timestamps(self) -> DataFrame:
        """The time dimension."""
        return dimensions.timestamps(
            filter_accepted(dimensions.screen_order_times(self.order_documents))
        )

    @cached_property
    def couriers(self) -> DataFrame:
        """The courier dimension."""
        return dimensions.couriers(
            filter_accepted(dimensions.screen_couriers(self.sound(COURIERS)))
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        entries = dimensions.menu_entries(self.restaurant_documents)
        validated = dimensions.validate_menu_entries(entries, self.restaurants)
        return dimensions.products(filter_accepted(validated))

    @cached_property
    def order_parents(self) -> list[DataFrame]:
        """The user, restaurant and time dimensions that orders reference, built in parallel."""
        tasks = [lambda: self.users, lambda: self.restaurants, lambda: self.timestamps]
        return in_parallel(self.spark, tasks)

    @cached_property
    def orders(self) -> DataFrame:
        """The order dimension, materialized because most downstream tables join to it."""
        parents = self.order_parents
        versions = dimensions.screen_orders(self.order_documents, *parents)
        return pin(dimensions.orders(filter_accepted(versions)), dense=True)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact table."""
        return facts.sales(
            facts.extract_sale_lines(self.sound(EVENTS)), self.orders, self.products
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The delivery fact table."""
        records = facts.first_records(
            filter_accepted(facts.validate_deliveries(self.sound(DELIVERIES)))
        )
        return facts.deliveries(records, self.orders, self.couriers)

    @cached_property
    def paid_deliveries(self) -> DataFrame:
        """The deliveries used to build the courier ledger."""
        revenue = marts.order_revenue(dimensions.closed(self.sales))
        return marts.paid_deliveries(self.deliveries, revenue)

    @cached_property
    def settlement(self) -> DataFrame:
        """The restaurant settlement, without names."""
        return marts.settlement(marts.aggregate_settled_orders(self.sales), self.tariff)

    @cached_property
    def ledger(self) -> DataFrame:
        """The courier ledger, without names."""
        return marts.ledger(self.paid_deliveries, self.tariff)

    @cached_property
    def named_settlement(self) -> DataFrame:
        """The settlement with each restaurant's current name."""
        return marts.with_restaurant_name(self.settlement, self.restaurants)

    @cached_property
    def named_ledger(self) -> DataFrame:
        """The ledger with each courier's current name."""
        return marts.with_courier_name(self.ledger, self.couriers)

    def _shared(self, documents: DataFrame) -> DataFrame:
        """Hook for subclasses to materialize documents that feed more than one table."""
        return documents


class StagedStarSchema(StarSchema):
    """A star schema computed directly from raw staging data, without a warehouse."""

    def __init__(self, staging: Staging, tariff: Tariff = STANDARD_TARIFF):
        super().__init__(staging.spark, staging.sound, tariff)

    def _shared(self, documents: DataFrame) -> DataFrame:
        return pin(documents)


class RebuiltStarSchema(StarSchema):
    """A star schema rebuilt from all rows ingested into a warehouse, including late arrivals."""

    def __init__(self, snapshot: Snapshot, tariff: Tariff = STANDARD_TARIFF):
        super().__init__(snapshot.spark, partial(sound_rows, snapshot), tariff)


class StoredStarSchema(RebuiltStarSchema):
    """A star schema that reads stored dimensions and facts and derives the marts from them."""

    def __init__(self, snapshot: Snapshot, tariff: Tariff = STANDARD_TARIFF):
        super().__init__(snapshot, tariff)
        for attr_name, table in (DIMENSIONS | FACTS).items():
            setattr(self, attr_name, snapshot.read(table))


def create_views(snapshot: Snapshot) -> None:
    """Register the stored dimensions, facts and marts as temp views under their table names."""
    for table in (DIMENSIONS | FACTS | MARTS).values():
        snapshot.read(table).createOrReplaceTempView(table.name)

"""Migrate a warehouse from a legacy system and resume loading from its cursors."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dishledger.functions.times import timestamp_lit
from dishledger.model import facts, marts
from dishledger.model.star import DIMENSIONS, FACTS, StarSchema
from dishledger.model.tables import (
    DM_COURIERS,
    DM_RESTAURANTS,
    DM_SETTLEMENT_REPORT,
    FCT_PRODUCT_SALES,
)
from dishledger.operators.screening import filter_accepted
from dishledger.plans.ingest import read_legacy_feed_cursor
from dishledger.plans.intake import take_in
from dishledger.plans.layers import DAILY_TABLES
from dishledger.session import in_parallel
from dishledger.sources.staging import DELIVERIES, EVENTS, SOURCES, Source, Staging
from dishledger.sources.typed import sound_rows
from dishledger.sources.warehouse import AUDIT_COLUMNS, Snapshot, Warehouse

_MEMBER_LAYERS = (
    ("users", "restaurants", "timestamps", "couriers"),
    ("products", "orders"),
    ("sales", "deliveries"),
)


class MigrationStar(StarSchema):
    """Star schema built from the warehouse rows staged before the cutover time, `handed_over`."""

    def __init__(self, snapshot: Snapshot, handed_over: datetime):
        is_before_cutover = col("loaded_at") < timestamp_lit(handed_over)

        def read_valid_rows(source: Source) -> DataFrame:
            return (
                sound_rows(snapshot, source)
                .filter(is_before_cutover)
                .drop(*AUDIT_COLUMNS)
            )

        super().__init__(snapshot.spark, read_valid_rows)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales facts, deduplicated after the joins to avoid a shuffle, as in a regular load."""
        lines = facts.extract_sale_lines(self.sound(EVENTS))
        matched = filter_accepted(
            facts.screen_sale_lines(lines, self.orders, self.products)
        )
        return facts.deduplicate_sale_lines(matched, facts.SALE_KEY)


def build_migration_star(
    warehouse: Warehouse, staging: Staging, handed_over: datetime
) -> StarSchema:
    """Ingest staging and return the star schema to migrate. The next load reuses the parsed rows."""
    tasks = [partial(take_in, warehouse, staging, source) for source in SOURCES]
    in_parallel(warehouse.spark, tasks)
    return MigrationStar(warehouse.snapshot(), handed_over)


def read_legacy_cursors(settings: DataFrame) -> Mapping[str, datetime]:
    """Read the load cursors from a settings table with one row per entity.

    The courier cursor is skipped because it only records a run time.
    """
    table_names = [table.name for table in DAILY_TABLES if table is not DM_COURIERS]
    rows = settings.filter(col("entity_name").isin(table_names)).select(
        "entity_name", "update_ts"
    )
    return dict(rows.dropna().collect())


def migrate_tables(warehouse: Warehouse, star: StarSchema, settings: DataFrame) -> None:
    """Write the legacy dimensions and facts, and the settlement report up to its legacy cursor.

    Each table is built from its persisted parents to avoid recomputing them. Does nothing if the
    warehouse already contains any of these tables.
    """
    if any(map(warehouse.folders, DAILY_TABLES)):
        return
    settlement_cursor = read_legacy_cursors(settings).get(DM_SETTLEMENT_REPORT.name)
    star, tables = copy(star), DIMENSIONS | FACTS
    with warehouse.update() as txn:
        for layer in _MEMBER_LAYERS:
            tasks = [
                partial(txn.replace, tables[name], getattr(star, name))
                for name in layer
            ]
            in_parallel(warehouse.spark, tasks)
            for name in layer:
                setattr(star, name, txn.read(tables[name]))
        settled_sales = txn.read(FCT_PRODUCT_SALES).filter(
            col("ts") <= timestamp_lit(settlement_cursor)
        )
        daily_totals = marts.settlement(
            marts.aggregate_settled_orders(settled_sales), star.tariff
        )
        report = marts.with_restaurant_name(daily_totals, txn.read(DM_RESTAURANTS))
        txn.replace(DM_SETTLEMENT_REPORT, report)


def migrate_cursors(warehouse: Warehouse, settings: DataFrame) -> list[str]:
    """Copy the legacy load and delivery feed cursors and return the migrated entity names.

    Existing cursors are never overwritten, so this is idempotent. Rows at or before a migrated
    cursor are treated as loaded by the legacy system and are not rejected as late.
    """
    legacy_cursors = {
        name: {"update_ts": ts} for name, ts in read_legacy_cursors(settings).items()
    }
    legacy_cursors[DELIVERIES.name] = read_legacy_feed_cursor(settings)
    with warehouse.update() as txn:
        migrated = [
            name
            for name, cursor in legacy_cursors.items()
            if cursor and not txn.cursor(name)
        ]
        for name in migrated:
            txn.save_cursor(name, **legacy_cursors[name])
    return sorted(migrated)

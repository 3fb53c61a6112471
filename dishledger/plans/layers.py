"""Run the loads layer by layer, committing each table atomically with its cursor."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial

from dishledger.functions.tariff import STANDARD_TARIFF, Tariff
from dishledger.plans import loads
from dishledger.plans.ingest import FETCHED_TABLES
from dishledger.plans.intake import take_in
from dishledger.plans.loads import Load
from dishledger.session import background, in_parallel
from dishledger.sources.staging import Source, Staging
from dishledger.sources.warehouse import Table, Warehouse, WriteResult

log = logging.getLogger(__name__)

_LAYERS = (
    (loads.UsersLoad, loads.RestaurantsLoad, loads.TimestampsLoad, loads.CouriersLoad),
    (loads.ProductsLoad, loads.OrdersLoad),
    (loads.SalesLoad, loads.DeliveriesLoad),
    (loads.SettlementLoad,),
)
_LOADS = {load_cls.table: load_cls for layer in _LAYERS for load_cls in layer}
DAILY_TABLES = tuple(_LOADS)


def run_loads(
    warehouse: Warehouse,
    staging: Staging,
    targets: Iterable[Table] = DAILY_TABLES,
    tariff: Tariff = STANDARD_TARIFF,
    stage_feeds: Callable[[], object] = lambda: None,
) -> dict[str, int]:
    """Load `targets` and their dependencies, and return the changed row count for each table.

    `stage_feeds` runs before the first layer. Tables within a layer load in parallel. If a step
    fails, no later layer starts, and a restart skips the completed tables. Each source is parsed in
    the background as soon as it is available.
    """
    spark = warehouse.spark
    required_loads = _resolve_dependencies(targets)
    row_counts = {}
    sources = {load_cls.source for load_cls in required_loads} - {None}

    def parse_source(source: Source) -> None:
        if source in FETCHED_TABLES:
            feeds_future.result()
        take_in(warehouse, staging, source)

    def load_table(load_cls: type[Load]) -> None:
        if load_cls.source:
            parse_futures[load_cls.source].result()
        row_counts[load_cls.table.name] = _run_load(warehouse, load_cls, tariff).rows

    with background(spark) as submit:
        feeds_future = submit(stage_feeds)
        parse_futures = {
            source: submit(partial(parse_source, source)) for source in sources
        }
        feeds_future.result()
        for layer in _LAYERS:
            in_parallel(
                spark,
                [
                    partial(load_table, load_cls)
                    for load_cls in layer
                    if load_cls in required_loads
                ],
            )
    with warehouse.update() as txn:
        txn.save_cursor(loads.LAST_RUN, seen=txn.version)
    return row_counts


def reload_since(warehouse: Warehouse, since: datetime | timedelta) -> None:
    """Reload dimensions and facts as if no cursor had advanced past `since`.

    This picks up late-arriving rows after that time and rows whose parents have since arrived. A
    timedelta is a lookback from each table's own cursor: the earliest cursor any of its loads has
    started from since the last reload, or the current cursor if there is none.
    """

    def reload_table(load_cls: type[Load]) -> None:
        table_name = load_cls.table.name
        with warehouse.update() as txn:
            start = cursor = txn.cursor_time(table_name)
            if cursor and isinstance(since, timedelta):
                start = (
                    min(cursor, txn.cursor_time(table_name, "look_back_from") or cursor)
                    - since
                )
            elif cursor:
                start = min(cursor, since)
            result = load_cls(txn, start, STANDARD_TARIFF).run()
            txn.save_cursor(
                table_name, seen=txn.version, started_from=start, look_back_from=None
            )
            txn.advance_cursor(table_name, result.latest)
        log.info("%s: %d rows reloaded", table_name, result.rows)

    for layer in _LAYERS:
        in_parallel(
            warehouse.spark,
            [partial(reload_table, load_cls) for load_cls in layer if load_cls.source],
        )


def _resolve_dependencies(targets: Iterable[Table]) -> set[type[Load]]:
    target_loads = {_LOADS[table] for table in targets}
    return target_loads.union(
        *(_resolve_dependencies(load_cls.parents) for load_cls in target_loads)
    )


def _run_load(
    warehouse: Warehouse, load_cls: type[Load], tariff: Tariff
) -> WriteResult:
    table_name = load_cls.table.name
    result = WriteResult()
    with warehouse.update() as txn:
        cursor = txn.cursor_time(table_name)
        load = load_cls(txn, cursor, tariff)
        if load.has_new_input():
            result = load.run()
            start_times = filter(
                None, [cursor, txn.cursor_time(table_name, "look_back_from")]
            )
            txn.save_cursor(
                table_name,
                seen=txn.version,
                update_ts=result.latest or cursor,
                started_from=cursor,
                look_back_from=min(start_times, default=None),
            )
    log.info(
        "%s: %s",
        table_name,
        f"{result.rows} rows written" if result.rows else "unchanged",
    )
    return result

"""Incrementally maintain the user dimension, settlement and ledger from staging streams.

Each micro-batch retracts the previous contributions of affected orders and deliveries and adds their
current ones. The result matches a full load regardless of how the input is split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from dishledger.functions.money import TOTAL_TYPE
from dishledger.functions.tariff import STANDARD_TARIFF, Tariff
from dishledger.model import marts
from dishledger.model.tables import (
    DM_COURIER_LEDGER,
    DM_SETTLEMENT_REPORT,
    LEDGER_MEASURES,
    SETTLEMENT_MEASURES,
)
from dishledger.operators.tallies import AggregateSpec
from dishledger.sources.staging import EVENTS, ORDERS, RESTAURANTS, SOURCES, USERS
from dishledger.sources.warehouse import Snapshot, Table, Transaction, to_ddl
from dishledger.streaming import star
from dishledger.streaming.journal import Journal
from dishledger.streaming.runner import InputFrames, StreamJob
from dishledger.streaming.totals import LiveAggregate

_SALES_JOURNALS = (
    star.USERS,
    star.RESTAURANTS,
    star.TIMESTAMPS,
    star.PRODUCTS,
    star.ORDERS,
    star.ORDER_LOG,
    star.EVENT_LOG,
    star.PRODUCT_MONTHS,
    star.SALES,
)
_DELIVERY_JOURNALS = (star.COURIERS, star.DELIVERIES)


def _build_live_aggregate(
    mart: Table, column_types: dict[str, str], spec: AggregateSpec
) -> LiveAggregate:
    columns = to_ddl(column_types | spec.measures | {mart.partition: "string"})
    return LiveAggregate(
        spec, Journal(replace(mart, name=f"live_{mart.name}", columns=columns))
    )


_ORDER_AMOUNTS = {
    "total_sum": "orders_total_sum",
    "bonus_payment_sum": "orders_bonus_payment_sum",
    "bonus_granted_sum": "orders_bonus_granted_sum",
}
_DAILY_AGGREGATE = AggregateSpec(
    DM_SETTLEMENT_REPORT.key,
    "orders_count",
    dict.fromkeys(_ORDER_AMOUNTS.values(), TOTAL_TYPE),
)
LIVE_SETTLEMENT = _build_live_aggregate(
    DM_SETTLEMENT_REPORT,
    {"restaurant_id": "string", "settlement_date": "date", **SETTLEMENT_MEASURES},
    _DAILY_AGGREGATE,
)

_DELIVERY_AMOUNTS = {
    "revenue": "orders_total_sum",
    "tip_sum": "courier_tips_sum",
    "rate": "rate_sum",
}
_MONTHLY_AGGREGATE = AggregateSpec(
    DM_COURIER_LEDGER.key,
    "orders_count",
    {
        "orders_total_sum": TOTAL_TYPE,
        "courier_tips_sum": TOTAL_TYPE,
        "rate_sum": "bigint",
    },
)
LIVE_LEDGER = _build_live_aggregate(
    DM_COURIER_LEDGER,
    {"courier_id": "string", "settlement_year": "int", "settlement_month": "int"}
    | LEDGER_MEASURES,
    _MONTHLY_AGGREGATE,
)


class UsersStream(StreamJob):
    """Maintains the latest version of each user, ignoring older versions that arrive late."""

    name = "users"
    inputs = (USERS,)
    journals = (star.USERS,)

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        star.take_in(update, batch, USERS)

    def result(self, state: Snapshot) -> DataFrame:
        return star.USERS.read(state).select(
            "user_id", "user_name", "user_login", "update_ts"
        )


@dataclass(frozen=True)
class SettlementStream(StreamJob):
    """Maintains the daily restaurant settlement incrementally."""

    name = "settlement"
    inputs = (USERS, RESTAURANTS, ORDERS, EVENTS)
    journals = (*_SALES_JOURNALS, LIVE_SETTLEMENT.journal)

    tariff: Tariff = STANDARD_TARIFF

    def upstream(self, streams: InputFrames) -> InputFrames:
        return star.add_changed_keys_stream(streams)

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        affected = star.update_sales(update, batch)
        current_df = update.read_new(star.SALES.table)
        previous_df = star.SALES.read(
            update.base, affected.orders.select("order_key"), affected.months
        )
        LIVE_SETTLEMENT.adjust(
            update,
            added=marts.aggregate_settled_orders(current_df).withColumnsRenamed(
                _ORDER_AMOUNTS
            ),
            withdrawn=marts.aggregate_settled_orders(previous_df).withColumnsRenamed(
                _ORDER_AMOUNTS
            ),
            derive=lambda totals_df: marts.with_restaurant_payout(
                totals_df, self.tariff
            ),
        )

    def result(self, state: Snapshot) -> DataFrame:
        return LIVE_SETTLEMENT.read(state).select(
            *_DAILY_AGGREGATE.key, *SETTLEMENT_MEASURES
        )


@dataclass(frozen=True)
class LedgerStream(StreamJob):
    """Maintains month-to-date courier pay, recomputing the pay tier as ratings arrive."""

    name = "ledger"
    inputs = SOURCES
    journals = (*_SALES_JOURNALS, *_DELIVERY_JOURNALS, LIVE_LEDGER.journal)

    tariff: Tariff = STANDARD_TARIFF

    def upstream(self, streams: InputFrames) -> InputFrames:
        return star.add_changed_keys_stream(streams)

    def apply(self, update: Transaction, batch: InputFrames) -> None:
        current_df, previous_df = star.update_deliveries(
            update, star.update_sales(update, batch)
        )
        LIVE_LEDGER.adjust(
            update,
            added=marts.filter_payable_deliveries(current_df).withColumnsRenamed(
                _DELIVERY_AMOUNTS
            ),
            withdrawn=marts.filter_payable_deliveries(previous_df).withColumnsRenamed(
                _DELIVERY_AMOUNTS
            ),
            derive=self._with_pay,
        )

    def result(self, state: Snapshot) -> DataFrame:
        return LIVE_LEDGER.read(state).select(*_MONTHLY_AGGREGATE.key, *LEDGER_MEASURES)

    def _with_pay(self, totals_df: DataFrame) -> DataFrame:
        rated_df = totals_df.withColumn(
            "rate_avg", try_divide("rate_sum", "rate_sum_terms")
        )
        return marts.with_courier_pay(rated_df, self.tariff)

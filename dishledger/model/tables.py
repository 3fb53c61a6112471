"""Table definitions for the stored dimensions, facts and marts.

`id` is a row's surrogate key and `*_ref` is a foreign key to a parent's `id`. Parent business keys
are denormalized onto each row, and facts also hold their order's status and timestamp, which are
immutable once stored. The marts therefore need no join to the large dimensions, and each monthly
fact partition can be read independently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit

from dishledger.functions.keys import surrogate_id
from dishledger.functions.times import month_text
from dishledger.sources.warehouse import Table, to_ddl


def _order_month() -> Column:
    return coalesce(month_text("ts"), lit("unknown"))


def _ledger_month() -> Column:
    return format_string("%04d-%02d", "settlement_year", "settlement_month")


DM_USERS = Table(
    "dm_users",
    """id string, user_id string, user_name string, user_login string, update_ts timestamp_ntz,
    row_id bigint""",
    key=("user_id",),
    derived={"id": partial(surrogate_id, "user_id")},
    versioned=True,
)

DM_RESTAURANTS = Table(
    "dm_restaurants",
    """id string, restaurant_id string, restaurant_name string, active_from timestamp_ntz,
    active_to timestamp_ntz, update_ts timestamp_ntz, row_id bigint""",
    key=("restaurant_id",),
    derived={"id": partial(surrogate_id, "restaurant_id")},
    versioned=True,
)

DM_TIMESTAMPS = Table(
    "dm_timestamps",
    "id string, ts timestamp_ntz, year int, month int, period string",
    key=("ts",),
    derived={"id": partial(surrogate_id, "ts"), "period": partial(month_text, "ts")},
    partition="period",
)

DM_COURIERS = Table(
    "dm_couriers",
    "id string, courier_id string, courier_name string, loaded_at timestamp_ntz",
    key=("courier_id",),
    derived={"id": partial(surrogate_id, "courier_id")},
    versioned=True,
)

DM_PRODUCTS = Table(
    "dm_products",
    """id string, restaurant_ref string, restaurant_id string, product_id string,
    product_name string, product_price decimal(14,2), active_from timestamp_ntz,
    active_to timestamp_ntz, row_id bigint, place int""",
    key=("restaurant_id", "product_id"),
    derived={
        "id": partial(surrogate_id, "restaurant_id", "product_id"),
        "restaurant_ref": partial(surrogate_id, "restaurant_id"),
    },
    versioned=True,
)

DM_ORDERS = Table(
    "dm_orders",
    """id string, user_ref string, restaurant_ref string, timestamp_ref string, order_key string,
    order_status string, user_id string, restaurant_id string, ts timestamp_ntz,
    cost decimal(14,2), row_id bigint""",
    key=("order_key",),
    derived={
        "id": partial(surrogate_id, "order_key"),
        "user_ref": partial(surrogate_id, "user_id"),
        "restaurant_ref": partial(surrogate_id, "restaurant_id"),
        "timestamp_ref": partial(surrogate_id, "ts"),
    },
)

FCT_PRODUCT_SALES = Table(
    "fct_product_sales",
    """order_ref string, product_ref string, order_key string, restaurant_id string,
    product_id string, count int, price decimal(14,2), total_sum decimal(24,2),
    bonus_payment decimal(14,2), bonus_grant decimal(14,2), order_status string, ts timestamp_ntz,
    month string""",
    key=("order_key", "restaurant_id", "product_id"),
    derived={
        "order_ref": partial(surrogate_id, "order_key"),
        "product_ref": partial(surrogate_id, "restaurant_id", "product_id"),
        "month": _order_month,
    },
    partition="month",
)

FCT_DELIVERIES = Table(
    "fct_deliveries",
    """order_ref string, courier_ref string, delivery_id string, order_key string,
    courier_id string, rate int, tip_sum decimal(14,2), recorded_order_id string,
    recorded_courier_id string, order_ts timestamp_ntz, delivery_ts timestamp_ntz, address string,
    order_status string, ts timestamp_ntz, user_id string, restaurant_id string, month string""",
    key=("delivery_id",),
    derived={
        "order_ref": partial(surrogate_id, "order_key"),
        "courier_ref": partial(surrogate_id, "courier_id"),
        "month": _order_month,
    },
    partition="month",
)

SETTLEMENT_MEASURES = {
    "orders_count": "bigint",
    "orders_total_sum": "decimal(24,2)",
    "orders_bonus_payment_sum": "decimal(24,2)",
    "orders_bonus_granted_sum": "decimal(24,2)",
    "order_processing_fee": "decimal(28,4)",
    "restaurant_reward_sum": "decimal(28,4)",
}

LEDGER_MEASURES = {
    "orders_count": "bigint",
    "orders_total_sum": "decimal(24,2)",
    "rate_avg": "double",
    "order_processing_fee": "decimal(28,4)",
    "courier_order_sum": "decimal(28,4)",
    "courier_tips_sum": "decimal(24,2)",
    "courier_reward_sum": "decimal(28,4)",
}

DM_SETTLEMENT_REPORT = Table(
    "dm_settlement_report",
    f"""restaurant_id string, restaurant_name string, settlement_date date,
    {to_ddl(SETTLEMENT_MEASURES)}, last_order_ts timestamp_ntz, month string""",
    key=("restaurant_id", "settlement_date"),
    derived={"month": partial(month_text, "settlement_date")},
    partition="month",
)

DM_COURIER_LEDGER = Table(
    "dm_courier_ledger",
    f"""courier_id string, courier_name string, settlement_year int, settlement_month int,
    {to_ddl(LEDGER_MEASURES)}, month string""",
    key=("courier_id", "settlement_year", "settlement_month"),
    derived={"month": _ledger_month},
    partition="month",
)

"""Menu price history with validity periods, which the product dimension loses on overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct

from dishledger.functions.times import OPEN_END_TS, timestamp_lit
from dishledger.model.dimensions import menu_entries
from dishledger.operators.joins import among
from dishledger.operators.ordered import running_max, with_next, with_preceding
from dishledger.sources.warehouse import Table

_PRODUCT_KEY = ["restaurant_id", "product_id"]

PRICE_HISTORY = Table(
    "product_price_history",
    """restaurant_id string, product_id string, active_from timestamp_ntz, active_to timestamp_ntz,
    product_price decimal(14,2), is_current boolean""",
    key=(*_PRODUCT_KEY, "active_from"),
)


def detect_price_changes(documents: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return one row each time a product is added to a menu, removed from it or repriced.

    Each entry is exploded into its own menu version and the next one, so a version's current and
    previous entries can be compared in one aggregation. Documents without a menu are ignored.
    """
    menus = documents.filter("menu is not null and ts is not null")
    versions = (
        menus.groupBy(col("document_id").alias("restaurant_id"), "ts")
        .agg(F.max("row_id").alias("row_id"))
        .transform(among, restaurants, "restaurant_id")
        .transform(with_next, ["restaurant_id"], "ts", "next_ts")
    )
    entries = menu_entries(menus.join(versions.select("row_id", "next_ts"), "row_id"))
    exploded = entries.filter("product_id is not null").selectExpr(
        *_PRODUCT_KEY,
        "place",
        "product_price",
        "posexplode(array_compact(array(active_from, next_ts))) as (age, changed_at)",
    )
    compared = exploded.groupBy(*_PRODUCT_KEY, "changed_at").agg(
        expr("any(age = 0) as is_listed"),
        expr("any(age = 1) as was_listed"),
        expr("max_by(product_price, if(age = 0, place, null)) as product_price"),
        expr("max_by(product_price, if(age = 1, place, null)) as old_price"),
    )
    changed = compared.filter(
        "is_listed != was_listed or product_price is distinct from old_price"
    )
    return changed.select(*_PRODUCT_KEY, "changed_at", "is_listed", "product_price")


def build_price_periods(changes: DataFrame) -> DataFrame:
    """Build the validity period [`active_from`, `active_to`) of each product price."""
    periods = with_next(changes, _PRODUCT_KEY, "changed_at", "ended_at").filter(
        "is_listed"
    )
    return periods.select(
        *_PRODUCT_KEY,
        col("changed_at").alias("active_from"),
        coalesce("ended_at", timestamp_lit(OPEN_END_TS)).alias("active_to"),
        "product_price",
        isnull("ended_at").alias("is_current"),
    )


def with_menu_price(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `on_menu` and the `menu_price` in effect at each sale's `ts`.

    This as-of join unions periods and sales into one timeline per product and matches each sale to
    the latest preceding period. Unlike a range join, it never pairs a sale with the other periods.
    """
    period = struct("active_from", "active_to", "product_price").alias("period")
    period_starts = periods.select(
        *_PRODUCT_KEY, col("active_from").alias("ts"), period
    )
    timeline = sales.unionByName(period_starts, allowMissingColumns=True)
    # Period rows have a null `order_key`, so they sort before sales with the same timestamp.
    matched = with_preceding(
        timeline, _PRODUCT_KEY, ["ts", "order_key"], begun=running_max("period")
    )
    return matched.filter("period is null").selectExpr(
        *sales.columns,
        "coalesce(ts < begun.active_to, false) as on_menu",
        "if(ts < begun.active_to, begun.product_price, null) as menu_price",
    )

"""File exports for consumers outside the warehouse.

Reruns never delete files that may be in use, so an export directory also contains superseded files.
Consumers should read the latest manifest in `_files`, which lists the current files, one per line.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    from_json,
    parse_json,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dishledger import files
from dishledger.functions.money import PAYOUT_TYPE, array_sum
from dishledger.functions.times import day_of, month_text
from dishledger.model.marts import with_restaurant_name
from dishledger.model.star import StarSchema
from dishledger.model.tables import SETTLEMENT_MEASURES
from dishledger.operators.joins import lookup
from dishledger.operators.ordered import with_row_index
from dishledger.sources.warehouse import (
    AUDIT_COLUMNS,
    Snapshot,
    Table,
    Warehouse,
    to_ddl,
)

FLAT_SALES = Table(
    "flat_sales",
    """order_key string, restaurant_id string, product_id string, sale_date date, ts timestamp_ntz,
    order_status string, user_id string, user_name string, restaurant_name string,
    product_name string, count int, price decimal(14,2), total_sum decimal(24,2), month string""",
    derived={"month": partial(month_text, "sale_date")},
    partition="month",
)

_STATEMENT_SCHEMA = f"""restaurant_id string, restaurant_name string, statement_month string,
    days array<struct<settlement_date date, {to_ddl(SETTLEMENT_MEASURES)}>>"""
STATEMENTS = Table(
    "statements",
    f"{_STATEMENT_SCHEMA}, month string",
    derived={"month": partial(col, "statement_month")},
    partition="month",
    format="json",
)

ROSTER_PAGES = Table(
    "roster_pages",
    "city_id bigint, page_offset bigint, records array<variant>",
    format="json",
)


def get_manifest_path(snapshot: Snapshot, table: Table) -> str:
    """Return the path of an exported table's latest manifest."""
    manifest_dir = f"{snapshot.root}/{table.name}/_files"
    manifests = [
        name
        for name in files.list_names(snapshot.spark, manifest_dir)
        if name.endswith(".txt")
    ]
    return f"{manifest_dir}/{manifests[-1]}"


def publish_manifest(snapshot: Snapshot, table: Table) -> None:
    """Write a manifest of the current data files so external readers see each row exactly once."""
    manifest = "".join(
        f"{unquote(path)}\n" for path in sorted(snapshot.read(table).inputFiles())
    )
    path = f"{snapshot.root}/{table.name}/_files/{snapshot.version:010d}.txt"
    files.create_text_file(snapshot.spark, path, manifest)


def export_flat_sales(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Export sales denormalized with dimension names, overwriting only the affected months."""
    sales_df = lookup(
        star.sales, star.orders.select("order_key", "user_id"), "order_key"
    )
    sales_df = lookup(sales_df, star.users.select("user_id", "user_name"), "user_id")
    products_df = star.products.select("restaurant_id", "product_id", "product_name")
    enriched_products_df = with_restaurant_name(products_df, star.restaurants)
    sales_df = lookup(sales_df, enriched_products_df, "restaurant_id", "product_id")
    with warehouse.update() as txn:
        txn.replace_partitions(
            FLAT_SALES,
            sales_df.withColumn("sale_date", day_of("ts")).drop(*AUDIT_COLUMNS),
        )
    publish_manifest(warehouse, FLAT_SALES)
    return warehouse.read(FLAT_SALES).drop("month", *AUDIT_COLUMNS)


def export_statements(warehouse: Warehouse, star: StarSchema) -> None:
    """Export one JSON document per restaurant and month, overwriting only the affected months."""
    day_struct = struct("settlement_date", *SETTLEMENT_MEASURES)
    statements_df = star.settlement.groupBy(
        "restaurant_id", month_text("settlement_date").alias("statement_month")
    ).agg(sort_array(collect_list(day_struct)).alias("days"))
    with warehouse.update() as txn:
        txn.replace_partitions(
            STATEMENTS, with_restaurant_name(statements_df, star.restaurants)
        )
    publish_manifest(warehouse, STATEMENTS)


def read_statements(snapshot: Snapshot) -> DataFrame:
    """Return each exported statement's raw JSON and the totals computed from it."""
    lines_df = snapshot.spark.read.option("recursiveFileLookup", True).text(
        snapshot.folders(STATEMENTS)
    )
    statements_df = lines_df.select(
        from_json("value", _STATEMENT_SCHEMA, {"mode": "FAILFAST"}).alias("statement"),
        col("value").alias("document"),
    ).selectExpr(
        "statement.*",
        "array_compact(statement.days.restaurant_reward_sum) as rewards",
        "document",
    )
    return statements_df.select(
        "restaurant_id",
        "statement_month",
        "restaurant_name",
        size("days").alias("day_count"),
        element_at("days.settlement_date", 1).alias("first_date"),
        element_at("days.settlement_date", -1).alias("last_date"),
        (size("days") - size("rewards")).alias("null_reward_days"),
        when(size("rewards") > 0, array_sum("rewards", PAYOUT_TYPE)).alias(
            "reward_sum"
        ),
        "document",
    )


def export_roster_pages(
    warehouse: Warehouse, roster_df: DataFrame, page_size: int = 20
) -> DataFrame:
    """Export each city's couriers as offset-based pages, one per line, for replaying the feed.

    Each city ends with an empty page. Returns the record count and id range of every stored page.
    """
    if page_size < 1:
        raise ValueError(f"A page holds at least one record, not {page_size}")
    indexed_df = with_row_index(
        roster_df.select("city_id", "courier_id", "object_value"),
        group=["city_id"],
        order=["courier_id"],
        name="number",
    ).withColumn("page_offset", col("number") - col("number") % page_size)
    sorted_records = sort_array(collect_list(struct("number", "object_value")))[
        "object_value"
    ]
    data_pages_df = indexed_df.groupBy("city_id", "page_offset").agg(
        sorted_records.alias("records")
    )
    empty_pages_df = indexed_df.groupBy("city_id").agg(
        (F.max("page_offset") + page_size).alias("page_offset"),
        array().alias("records"),
    )
    pages_df = data_pages_df.unionByName(empty_pages_df).withColumn(
        "records", transform("records", parse_json)
    )
    stored_df = warehouse.store(ROSTER_PAGES, pages_df)
    publish_manifest(warehouse, ROSTER_PAGES)
    return stored_df.selectExpr(
        "city_id",
        "page_offset",
        "size(records) as record_count",
        "variant_get(try_element_at(records, 1), '$._id', 'string') as first_id",
        "variant_get(try_element_at(records, -1), '$._id', 'string') as last_id",
    )

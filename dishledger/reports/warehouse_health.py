"""Warehouse integrity checks and rejected row counts.

Parquet does not enforce unique or foreign key constraints. The loads maintain both, and this module
verifies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when, xxhash64

from dishledger.model import tables
from dishledger.model.star import DIMENSIONS, FACTS, MARTS
from dishledger.operators.joins import flag_key_exists
from dishledger.operators.merge import union_all
from dishledger.scratch import pin
from dishledger.sources.typed import read_quarantine
from dishledger.sources.warehouse import Snapshot, Table
from dishledger.sources.writes import get_rejects_table

_FOREIGN_KEYS = {
    "user_ref": tables.DM_USERS,
    "restaurant_ref": tables.DM_RESTAURANTS,
    "timestamp_ref": tables.DM_TIMESTAMPS,
    "courier_ref": tables.DM_COURIERS,
    "product_ref": tables.DM_PRODUCTS,
    "order_ref": tables.DM_ORDERS,
}


def integrity(snapshot: Snapshot) -> DataFrame:
    """Return the number of checked and violating rows for each table and integrity rule.

    The `unique_key` rule requires a unique key with no null columns. Each `*_ref` rule requires
    every non-null surrogate key in that column to reference an existing parent row.
    """

    def count_violations(
        table: Table, rule: str, counts: DataFrame, violation: str
    ) -> DataFrame:
        return counts.selectExpr(
            f"'{table.name}' as entity_name",
            f"'{rule}' as rule",
            "coalesce(sum(count), 0) as checked_rows",
            f"coalesce(sum(count) filter (where {violation}), 0) as violating_rows",
        )

    checks = []
    for table in (DIMENSIONS | FACTS | MARTS).values():
        df = snapshot.read(table)
        invalid_key = " or ".join(
            ["count > 1", *(f"key.{name} is null" for name in table.key)]
        )
        violation = f"key is not null and ({invalid_key})"
        checks.append(
            count_violations(
                table, "unique_key", _count_rows_per_key(table, df), violation
            )
        )
        for column in filter(_FOREIGN_KEYS.get, df.columns):
            fk_counts = df.filter(isnotnull(column)).groupBy(column).count()
            parent_ids = snapshot.read(_FOREIGN_KEYS[column]).select("id").distinct()
            joined = fk_counts.join(parent_ids, col(column) == col("id"), "left")
            checks.append(count_violations(table, column, joined, "id is null"))
    return union_all(checks)


def count_rejected_rows(snapshot: Snapshot) -> DataFrame:
    """Count quarantined rows per staging table and rejected rows per load, grouped by reason."""
    quarantined = read_quarantine(snapshot).selectExpr(
        "source_table as entity_name", "reason"
    )
    load_rejects = [
        snapshot.read(get_rejects_table(table.name)).selectExpr(
            f"'{table.name}' as entity_name", "reason"
        )
        for table in (DIMENSIONS | FACTS).values()
    ]
    all_rejects = union_all([quarantined, *load_rejects])
    return all_rejects.groupBy("entity_name", "reason").agg(
        count("*").alias("row_count")
    )


def _count_rows_per_key(table: Table, df: DataFrame) -> DataFrame:
    """Count rows per `key`. Keys known to be unique and non-null may be grouped under a null key.

    Fact tables are large and have wide keys, so only keys with duplicate hashes are compared in
    full.
    """
    key = struct(*table.key)
    if table not in FACTS.values():
        return df.groupBy(*table.key).count().select(key.alias("key"), "count")
    hashed = df.withColumn("hash", xxhash64(*table.key))
    duplicate_hashes = pin(hashed.groupBy("hash").count().filter("count > 1"))
    needs_check = expr(
        " or ".join(["is_shared", *(f"{name} is null" for name in table.key)])
    )
    flagged = flag_key_exists(hashed, duplicate_hashes, "hash", "is_shared")
    return flagged.groupBy(when(needs_check, key).alias("key")).count()

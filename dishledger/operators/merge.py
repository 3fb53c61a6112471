"""Compare and merge stored and incoming rows. Each side must have at most one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def outer_join_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on `key`, packing their rows into the structs `old` and `new`.

    A missing side is a null struct, which differs from an existing row whose values are null.
    """
    packed_old = old.select(*key, struct("*").alias("old"))
    packed_new = new.select(*key, struct("*").alias("new"))
    return packed_old.join(packed_new, list(key), "full")


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_cols: Iterable[str]
) -> DataFrame:
    """Return the rows of `outer_join_snapshots` that were inserted, deleted or updated.

    Updates are detected by a null-safe comparison of `compare_cols`.
    """
    conditions = ["old is null", "new is null"]
    conditions += [
        f"old.`{name}` is distinct from new.`{name}`" for name in compare_cols
    ]
    return outer_join_snapshots(old, new, key).filter(" or ".join(conditions))


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that match no stored row on `columns`, using null-safe equality."""
    seen = stored.select(struct(*columns).alias("_seen"))
    return incoming.join(seen, struct(*columns) == col("_seen"), "left_anti")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    overwrite: Sequence[str] = (),
    add: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones; nothing is deleted.

    For matched keys, the `overwrite` columns take the incoming value, even if null. The `add`
    columns become the sum of both values, or null if either is null. All other columns keep their
    stored values. The result has the columns of `incoming`.
    """

    def build_merge_expr(name: str) -> str:
        old, new = f"old.`{name}`", f"new.`{name}`"
        updated = new if name in overwrite else f"{old} + {new}" if name in add else old
        value = f"case when old is null then {new} when new is null then {old} else {updated} end"
        return f"{value} as `{name}`"

    merge_exprs = [
        build_merge_expr(name) for name in incoming.columns if name not in key
    ]
    joined = outer_join_snapshots(stored.select(*incoming.columns), incoming, key)
    return joined.selectExpr(*key, *merge_exprs)

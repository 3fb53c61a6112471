"""Deduplicate rows by key.

Using an aggregate rather than a window lets each task reduce its duplicates before the shuffle, so
a key with millions of versions does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, sorted ascending by `order` with nulls first.

    Ties are broken by the remaining columns, so input order never matters. `aggregates` are
    computed over all rows of the key and added as columns, replacing any with the same name.
    """
    return _select_row_per_key(rows, key, order, F.min, aggregates)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key by `order`. See `first_per_key` for details."""
    return _select_row_per_key(rows, key, order, F.max, aggregates)


def get_max_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in `column`, or None if it has no non-null values."""
    return rows.agg(F.max(column)).first()[0]


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in {*key, *order, *aggregates}
    ]
    selected_row = agg_func(struct(*order, *other_cols)).alias("_winner")
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(selected_row, *agg_exprs)
        .select(*key, "_winner.*", *aggregates)
    )

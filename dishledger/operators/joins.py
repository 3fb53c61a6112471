"""Joins against parent tables. No broadcast hints are used: Spark decides from measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from dishledger.scratch import pin

# Minimum ratio of parent rows to input rows at which prefiltering before a join is worthwhile.
_PARENTS_PER_ROW = 4


def lookup(
    rows: DataFrame, parents: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to `parents`, which is not.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Parents that were just aggregated by the key would skip their shuffle and prevent that.
    `greatest(k, k)` leaves the key unchanged but hides the existing partitioning from the planner.
    """
    unpartitioned = parents.withColumns({name: greatest(name, name) for name in key})
    return rows.join(unpartitioned, list(key), how)


def flag_key_exists(
    rows: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's key exists in `parents`, which must be unique by key."""
    joined = lookup(rows, parents.select(key, lit(True).alias(flag_col)), key)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def among(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key exists in `other` (left semi join)."""
    return lookup(rows, other.select(*key), *key, how="left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return lookup(rows, other.select(*key), *key, how="left_anti")


def prefilter_parents(parents: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """Filter `parents` to the keys in `rows` if `rows` is relatively small; otherwise keep all.

    For a small input, such as one day against the full history, the keys are materialized first.
    Spark then knows their size and can drop unreferenced parents during the scan.
    """
    if rows.count() * _PARENTS_PER_ROW > parents.count():
        return parents
    return among(parents, pin(rows.select(*key).distinct()), *key)


def unknown_keys(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct keys of `rows` missing from `parents`, shuffling only the keys."""
    return pin(anti_join(rows.select(key).distinct(), parents, key))

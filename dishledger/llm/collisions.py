"""Find keys shared by multiple owners in a single shuffle, avoiding skew from hot keys.

Nearly all keys have one owner, but a few have very many. The task that generates the keys flags
collisions within each batch using `flag_local_collisions`. Only the smallest owner of a key in
each batch then needs comparing across batches; the other rows are already resolved and are salted
by owner.

A row's partition therefore depends on its batch. A retried task must see the same batches, so the
flagged rows, or the rows they are derived from, must be materialised or sorted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

COLLISION_COLUMNS = "key long, preceded boolean, followed boolean"


def flag_local_collisions(keys: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """Return `COLLISION_COLUMNS`: each key, and whether a smaller or a larger owner shares it."""
    codes, unique_keys = pd.factorize(keys)
    min_owners = np.full(len(unique_keys), np.iinfo(np.int64).max)
    max_owners = np.full(len(unique_keys), np.iinfo(np.int64).min)
    np.minimum.at(min_owners, codes, owners)
    np.maximum.at(max_owners, codes, owners)
    return [keys.view(np.int64), min_owners[codes] < owners, max_owners[codes] > owners]


def filter_collisions(df: DataFrame, owner_col: str) -> DataFrame:
    """Keep rows whose key has another owner in any batch. (key, owner) pairs must be unique."""
    has_other_owner = count("*").over(_collision_window(owner_col)) > 1
    flagged_df = df.withColumn("followed", col("followed") | has_other_owner)
    return flagged_df.where("preceded or followed").drop("preceded", "followed")


def filter_later_occurrences(df: DataFrame, owner_col: str) -> DataFrame:
    """Keep rows whose key has a smaller owner in any batch."""
    has_smaller_owner = F.min(owner_col).over(_collision_window(owner_col)) < col(
        owner_col
    )
    flagged_df = df.withColumn("preceded", col("preceded") | has_smaller_owner)
    return flagged_df.where("preceded").drop("preceded", "followed")


def _collision_window(owner_col: str) -> WindowSpec:
    return Window.partitionBy("key", when(col("preceded"), F.hash(owner_col)))

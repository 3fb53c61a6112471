"""Exact frequent itemset mining, with a separate support threshold for each shop."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    posexplode,
    sort_array,
)

from dishledger.operators.joins import among, lookup
from dishledger.operators.merge import union_all
from dishledger.scratch import pin, materialize_and_count


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, min_support: Decimal
) -> DataFrame:
    """Find each shop's frequent itemsets of two or more items.

    An itemset must occur in at least `min_baskets` baskets and in at least a `min_support` fraction
    of the shop's baskets. `items` has distinct rows of `shop`, `basket` and `item`. The result has
    `shop`, the sorted `items`, their support count `baskets`, and the shop's total `all_baskets`.

    Each iteration extends only frequent itemsets, by one frequent item, so the cost of a large
    basket is bounded by the frequent itemsets it contains. Duplicate baskets are merged into one
    weighted row, and candidates are grouped by itemset rather than by shop alone.
    """
    threshold = greatest(lit(min_baskets), lit(min_support) * col("all_baskets"))
    is_frequent = col("baskets") >= threshold
    items = pin(items)
    shop_totals = items.groupBy("shop").agg(
        count_distinct("basket").alias("all_baskets")
    )
    item_counts = items.groupBy("shop", "item").agg(count("*").alias("baskets"))
    item_counts = lookup(item_counts, shop_totals, "shop", how="inner").filter(
        is_frequent
    )

    # Each row represents `weight` baskets containing the itemset `items`. `later` holds their
    # remaining items that sort after it.
    projected_baskets = _extend_itemsets(
        lookup(items, item_counts, "shop", "item", how="inner")
        .groupBy("shop", "all_baskets", "basket")
        .agg(sort_array(collect_list("item")).alias("later"))
        .selectExpr("shop", "all_baskets", "array() as items", "later", "1L as weight")
    )
    levels, found = [], True
    while found:
        extended = _extend_itemsets(
            pin(_merge_duplicate_baskets(projected_baskets.filter("size(later) > 0")))
        )
        candidates = extended.groupBy("shop", "items", "all_baskets").agg(
            F.sum("weight").alias("baskets")
        )
        level, found = materialize_and_count(candidates.filter(is_frequent))
        levels.append(level)
        projected_baskets = among(extended, level, "shop", "items")
    return union_all(levels)


def _merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    grouped = baskets.groupBy("shop", "all_baskets", "items", "later")
    return grouped.agg(F.sum("weight").alias("weight"))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Return one row per item in `later`, with that item appended to the itemset."""
    return baskets.select("*", posexplode("later").alias("place", "item")).selectExpr(
        "shop",
        "all_baskets",
        "concat(items, array(item)) as items",
        "slice(later, place + 2, size(later)) as later",
        "weight",
    )

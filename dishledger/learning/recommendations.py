"""Recommend dishes, assuming users return to a few restaurants and order popular items there."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from dishledger.functions.times import timestamp_lit
from dishledger.model.dimensions import closed
from dishledger.model.star import StarSchema
from dishledger.operators.joins import lookup
from dishledger.operators.ordered import with_row_index
from dishledger.scratch import pin
from dishledger.session import in_parallel

# Smoothing prior: pseudo-orders added per user, following the platform-wide order distribution.
_PRIOR_ORDERS = 3.0
_RANK_BLOCK_SIZE = 10_000
_PAGE = 20


def recommend(star: StarSchema, cutoff_date: date, count: int = 10) -> DataFrame:
    """Return the top `count` products for each user, excluding those already purchased.

    A product's score is the user's order count at its restaurant, times the share of that
    restaurant's orders that contain it. A restaurant's products therefore rank the same for all
    users, and a user who has purchased k of them needs only the top k + `count` as candidates. The
    same applies to the global popularity ranking, which covers restaurants a user has not tried.
    """
    sales = pin(
        closed(star.sales)
        .filter(col("ts") < timestamp_lit(cutoff_date))
        .join(star.orders.select("order_key", "user_id"), "order_key")
        .select("user_id", "order_key", "restaurant_id", "product_id")
    )
    purchases = sales.select("user_id", "product_id").distinct()
    # Spark pushes the row number limit down into each task before the shuffle.
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        _candidates(sales, purchases, count)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= count)
        .select("user_id", "list_rank", "product_id", "score")
    )


def _candidates(sales: DataFrame, purchases: DataFrame, count: int) -> DataFrame:
    """Score the top products from each user's restaurants and from the global ranking."""
    user_restaurant_stats = sales.groupBy("user_id", "restaurant_id").agg(
        count_distinct("order_key").alias("visits"),
        count_distinct("product_id").alias("known"),
    )
    dish_counts = sales.groupBy("restaurant_id", "product_id").agg(
        F.count("*").alias("orders")
    )
    product_counts = dish_counts.groupBy("product_id").agg(
        F.max("orders").alias("orders")
    )
    by_popularity = [desc("orders"), "product_id"]
    visits, dish_ranks, global_ranks = in_parallel(
        sales.sparkSession,
        [
            lambda: pin(user_restaurant_stats),
            lambda: with_row_index(
                dish_counts, ["restaurant_id"], by_popularity, "place"
            ),
            lambda: with_row_index(product_counts, [], by_popularity, "place"),
        ],
    )
    prior = (
        _PRIOR_ORDERS * col("orders") / (visits.agg(F.sum("visits")).first()[0] or 1)
    )
    affinity = col("visits") * col("orders") / col("all_visits")

    visit_totals = visits.groupBy("restaurant_id").agg(
        F.sum("visits").alias("all_visits")
    )
    personalized = _join_top_dishes(visits, dish_ranks, visit_totals, count)
    users = purchases.groupBy("user_id").agg(F.count("*").alias("known"))
    # The join key is skewed: every user needs the top ranks, and rank n has at most 1/n of the
    # rows. Salting in that proportion keeps each key within the average shuffle partition size.
    num_partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(num_partitions / (col("place") + 1))
    user_ranks = _explode_top_ranks(users, count).withColumn(
        "salt", pmod(xxhash64("user_id"), num_salts)
    )
    global_ranks = global_ranks.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    popular = lookup(user_ranks, global_ranks, "place", "salt", how="inner")
    return personalized.select(
        "user_id", "product_id", (affinity + prior).alias("score")
    ).union(popular.select("user_id", "product_id", prior.alias("score")))


def _join_top_dishes(
    visits: DataFrame, dish_ranks: DataFrame, visit_totals: DataFrame, count: int
) -> DataFrame:
    """Join each user-restaurant row to the restaurant's top `known` + `count` dishes.

    Rankings are joined in pages, so each row is shuffled about once rather than once per dish.
    """
    dishes = collect_list(struct("place", "product_id", "orders")).alias("dishes")
    pages = dish_ranks.groupBy("restaurant_id", expr(f"place div {_PAGE} as page")).agg(
        dishes
    )
    last_page = expr(f"(known + {count} - 1) div {_PAGE}")
    user_pages = visits.withColumn("page", explode(sequence(lit(0), last_page)))
    pages = lookup(pages, visit_totals, "restaurant_id")
    joined = lookup(user_pages, pages, "restaurant_id", "page", how="inner")
    return joined.select("*", inline("dishes")).filter(
        col("place") < col("known") + count
    )


def _explode_top_ranks(df: DataFrame, count: int) -> DataFrame:
    """Explode each row into one row for each of the top `known` + `count` ranks.

    Ranks are generated in blocks that are rebalanced to avoid skew, because the guest account has
    purchased much of the catalog.
    """
    max_rank = col("known") + count - 1
    blocks = df.withColumn(
        "block", explode(sequence(lit(0), max_rank, lit(_RANK_BLOCK_SIZE)))
    )
    ranks = sequence("block", least(col("block") + _RANK_BLOCK_SIZE - 1, max_rank))
    return blocks.hint("rebalance").withColumn("place", explode(ranks)).drop("block")

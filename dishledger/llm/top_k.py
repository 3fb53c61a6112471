"""Exact top-k vector search using one KD-tree per corpus shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dishledger.llm import kd_tree
from dishledger.llm.batches import prepare_executors
from dishledger.llm.kd_tree import InnerProduct, Metric
from dishledger.scratch import pin, materialize_and_count

_WAVE_GROWTH = 8
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    metric: Metric = InnerProduct,
    exclude_self: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 4096,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top `k` corpus matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Ties go to the smaller id, and `exclude_self`
    skips the row with the query's own id. Integer vectors get exact integer scores, clamped to the
    int64 range; other vectors are scored in double precision.

    Each task searches one shard of about `shard_rows` vectors for a block of about `block_rows`
    queries. Each query probes the shards in waves of increasing size. Its k-th score becomes the
    threshold for the next wave, which prunes bounding boxes and avoids shuffling worse candidates.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep their lexicographically smallest vector. Shorter vectors are zero-padded. If there are
    fewer than `k` candidates, all are returned, so an empty input returns no rows.
    """
    spark = corpus.sparkSession
    prepare_executors(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    corpus_vectors, n_vectors = materialize_and_count(
        _clean_vectors(corpus, numeric_type)
    )
    query_vectors, n_queries = materialize_and_count(
        _clean_vectors(queries, numeric_type).toDF("query_id", "embedding")
    )
    n_shards = max(
        math.ceil(n_vectors / shard_rows), spark.sparkContext.defaultParallelism
    )
    search = _ShardSearch(
        k, metric, exclude_self, leaf_size, integers=numeric_type == "long"
    )

    candidate_schema = f"query_id long, vec_id long, score {numeric_type}"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_matches = spark.createDataFrame([], f"{candidate_schema}, rank int").limit(0)
    for shard_offsets in _iter_shard_waves(n_shards):
        n_blocks = n_queries * len(shard_offsets) // (n_shards * block_rows) + 1
        thresholds = top_matches.filter(col("rank") == k).selectExpr(
            "query_id", "vec_id as floor_id", "score as floor"
        )
        probes = (
            query_vectors.join(thresholds, "query_id", "left")
            .withColumn("step", _explode_range(shard_offsets))
            .withColumn(
                "shard", (_hash_bucket("query_id", n_shards) + col("step")) % n_shards
            )
            .withColumn("block", _hash_bucket(xxhash64("query_id"), n_blocks))
        )
        replicas = corpus_vectors.withColumn("shard", _hash_bucket("vec_id", n_shards))
        replicas = replicas.withColumn("block", _explode_range(range(n_blocks)))
        cogrouped = probes.groupBy("shard", "block").cogroup(
            replicas.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda block, shard: search(block, shard), candidate_schema
        )
        ranked = (
            top_matches.drop("rank")
            .union(candidates)
            .withColumn("rank", row_number().over(rank_window))
        )
        top_matches = pin(ranked.filter(col("rank") <= k))
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    ).dropna()
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        vectors.filter(is_finite)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    """Yield each wave's offsets from a query's starting shard: 0, then 1 to 7, 8 to 63, etc."""
    start, stop = 0, 1
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start, stop = stop, stop * _WAVE_GROWTH


def _hash_bucket(key: Column | str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


@dataclass(frozen=True)
class _ShardSearch:
    """Search one shard for the rows that beat the current threshold of each query in a block."""

    k: int
    metric: Metric
    exclude_self: bool
    leaf_size: int
    integers: bool

    def __call__(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        queries, points = self._matrices(block["embedding"], shard["embedding"])
        thresholds = (
            block["floor"].fill_null(0).to_numpy().astype(points.dtype)[:, None]
        )
        thresholds[block["floor"].is_null().to_numpy()] = -np.inf
        threshold_ids = block["floor_id"].fill_null(_INT64_INFO.min).to_numpy()[:, None]

        scores = thresholds.repeat(self.k, axis=1)
        ids = threshold_ids.repeat(self.k, axis=1)
        if len(queries) and len(points):
            tree = kd_tree.build_kd_tree(
                shard["vec_id"].to_numpy(), points, self.leaf_size
            )
            excluded_ids = query_ids if self.exclude_self else None
            kd_tree.search(tree, self.metric, queries, excluded_ids, scores, ids)

        is_candidate = (scores != thresholds) | (ids != threshold_ids)
        scores = scores[is_candidate]
        if self.integers:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        matched_query_ids = query_ids[np.nonzero(is_candidate)[0]]
        return pa.table(
            {
                "query_id": matched_query_ids,
                "vec_id": ids[is_candidate],
                "score": scores,
            }
        )

    def _matrices(self, *columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
        list_arrays = [column.combine_chunks() for column in columns]
        lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
        values = [vectors.flatten().to_numpy() for vectors in list_arrays]
        n_dims = max(array.max(initial=1) for array in lengths)
        max_abs = max(
            np.abs(array.astype(np.float64)).max(initial=0) for array in values
        )
        # Doubles represent integers exactly up to 2 ** 53; extended precision covers all 64 bits.
        needs_longdouble = self.integers and 4 * n_dims * max_abs**2 >= 2**53
        for column_lengths, column_values in zip(lengths, values):
            matrix = np.zeros(
                (len(column_lengths), n_dims),
                np.longdouble if needs_longdouble else np.float64,
            )
            matrix[np.arange(n_dims) < column_lengths[:, None]] = column_values
            yield matrix

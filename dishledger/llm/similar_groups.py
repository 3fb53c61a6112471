"""Find connected components of near-duplicate texts without enumerating all pairs in a bucket.

1. Texts with identical shingle sets are deduplicated into one node.
2. Nodes are bucketed by LSH banding. The most central node of a bucket is its pivot, and the other
   members are compared only with the pivot. This resolves a near-duplicate group of any size in
   linear time. A node's class is the most central pivot it is similar to, or the node itself.
3. A pivot group consists of all nodes compared with one pivot. If it spans several classes, its
   members may be similar to each other but not to the pivot. They are compared in tiles of bounded
   size, each of which returns a spanning forest, so no candidate pair is missed.
4. The remaining edges between classes are resolved with connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dishledger.llm.batches import map_batches, offsets, get_texts
from dishledger.llm.collisions import (
    COLLISION_COLUMNS,
    filter_collisions,
    flag_local_collisions,
)
from dishledger.llm.jaccard import Jaccard
from dishledger.llm.sketches import LshBanding, sketch_sets
from dishledger.llm.steps import shuffle_hash_join, settle
from dishledger.llm.words import Words, distinct_by_row
from dishledger.operators.components import connected_components
from dishledger.operators.joins import lookup
from dishledger.operators.merge import union_all

SKETCH_COLUMNS = "n_shingles long, fingerprint binary, keys array<long>"

# Shorter texts count as this many characters, which also bounds the number of rows per tile.
_MIN_WEIGHT = 1024


@dataclass(frozen=True)
class Candidates:
    """LSH candidate pairs. Verifying them requires only the texts of the `compared` nodes."""

    measure: Jaccard
    sketches: DataFrame
    circles: DataFrame

    @classmethod
    def among(
        cls, texts: DataFrame, measure: Jaccard, banding: LshBanding
    ) -> Candidates:
        """Generate candidates from `id` and `text` columns. Ids must be sortable and non-null."""

        def sketch_batch(batch: pa.RecordBatch) -> list:
            return [batch["id"], *sketch_texts(get_texts(batch), measure, banding)]

        schema = f"id {_id_type(texts)}, {SKETCH_COLUMNS}"
        return cls.from_sketches(
            map_batches(texts.select("id", "text"), sketch_batch, schema), measure
        )

    @classmethod
    def from_sketches(
        cls,
        sketches: DataFrame,
        measure: Jaccard,
        key_subset_exprs: Sequence[str] = ("keys",),
    ) -> Candidates:
        """Generate candidates from rows that already have an `id` and the `SKETCH_COLUMNS`.

        `key_subset_exprs` are SQL expressions that split `keys` into subsets, which are processed
        one at a time to limit disk usage.
        """
        sketches = settle(sketches)
        buckets = [
            _find_shared_buckets(sketches.withColumn("keys", F.expr(expr)))
            for expr in key_subset_exprs
        ]
        return cls(measure, sketches, settle(_assign_pivots(union_all(buckets))))

    @property
    def compared(self) -> DataFrame:
        """The distinct ids, as `node`, of texts that appear in a candidate pair."""
        return self.circles.select(
            explode(array("node", "pivot")).alias("node")
        ).distinct()

    def groups(self, texts: DataFrame, slice_chars: int = 1 << 19) -> DataFrame:
        """Return each sketched `id` with `n_shingles` and `component`, its smallest connected id.

        A tile holds two slices of about `slice_chars` characters. The slice size does not affect
        the result.
        """
        id_type = _id_type(self.sketches)
        nodes = texts.selectExpr("id as node", "text")
        candidate_texts = settle(
            shuffle_hash_join(nodes, self.compared, "node", "left_semi")
        )
        comparisons = settle(
            _compare_with_pivots(self.circles, candidate_texts, self.measure, id_type)
        )
        members = settle(_with_pivot_classes(comparisons))
        cross_class_edges = map_batches(
            _build_comparison_tiles(members, candidate_texts, slice_chars),
            partial(_find_cross_class_edges, measure=self.measure),
            f"class {id_type}, other_class {id_type}",
        )
        edges = (
            members.filter("similar")
            .select("class", "pivot_class")
            .union(cross_class_edges)
        )
        components = _assign_components(members, connected_components(edges))

        fingerprint_components = lookup(
            _deduplicate_sketches(self.sketches), components, "node"
        ).select("fingerprint", coalesce("component", "node").alias("component"))
        return lookup(self.sketches, fingerprint_components, "fingerprint").select(
            "id", "n_shingles", coalesce("component", "id").alias("component")
        )


def sketch_texts(texts: Sequence[str], measure: Jaccard, banding: LshBanding) -> list:
    """Compute the `SKETCH_COLUMNS`: the size, digest and bucket keys of each text's shingle set."""
    shingles = Words.of(texts, measure.spelling).shingles(
        measure.width, short_texts=True
    )
    hashes, row_indices = distinct_by_row(shingles.hashes, shingles.row)
    sizes = np.bincount(row_indices, minlength=len(texts))
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets(sizes))
    ]
    keys = banding.keys(sketch_sets(hashes, row_indices, len(texts), banding.size))
    key_lists = pa.FixedSizeListArray.from_arrays(
        keys.view(np.int64).ravel(), banding.bands
    )
    return [sizes, fingerprints, key_lists]


def _id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest id as `node`."""
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    return by_fingerprint.agg(F.min("id").alias("node"), first("keys").alias("keys"))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the (`node`, `key`) pairs whose bucket key is shared with another node."""
    nodes = (
        _deduplicate_sketches(sketches)
        .sortWithinPartitions("fingerprint")
        .drop("fingerprint")
    )
    band_keys = map_batches(
        nodes, _explode_band_keys, f"node {_id_type(sketches)}, {COLLISION_COLUMNS}"
    )
    return settle(filter_collisions(band_keys, "node"))


def _explode_band_keys(batch: pa.RecordBatch) -> list:
    row_indices = batch["keys"].value_parent_indices().to_numpy()
    return [
        batch["node"].take(row_indices),
        *flag_local_collisions(batch["keys"].flatten().to_numpy(), row_indices),
    ]


def _assign_pivots(buckets: DataFrame) -> DataFrame:
    """Pair each `node` with the `pivot` of each of its buckets and that pivot's centrality (`pull`).

    Centrality is the total size of a node's buckets. An original scores higher than its copies.
    """
    with_sizes = lookup(buckets, buckets.groupBy("key").count(), "key")
    with_centrality = with_sizes.withColumn(
        "pull", F.sum("count").over(Window.partitionBy("node"))
    )
    pivots = with_centrality.groupBy("key").agg(
        F.max(struct("pull", "node")).alias("top")
    )
    return (
        lookup(buckets, pivots, "key")
        .selectExpr("node", "top.node as pivot", "top.pull")
        .filter("node != pivot")
        .distinct()
    )


def _compare_with_pivots(
    pivot_pairs: DataFrame, candidate_texts: DataFrame, measure: Jaccard, id_type: str
) -> DataFrame:
    def compare_batch(batch: pa.RecordBatch) -> list:
        get_shingles = lru_cache(maxsize=4)(measure.shingles)
        is_similar = [
            measure.similar(
                get_shingles(text.as_py()), get_shingles(pivot_text.as_py())
            )
            for text, pivot_text in zip(batch["text"], batch["pivot_text"])
        ]
        return [*batch.select(["node", "pivot", "pull", "weight"]).columns, is_similar]

    pairs = lookup(pivot_pairs, candidate_texts, "node", how="inner")
    pairs = lookup(
        pairs, candidate_texts.toDF("pivot", "pivot_text"), "pivot", how="inner"
    )
    return map_batches(
        pairs.withColumn("weight", greatest(length("text"), lit(_MIN_WEIGHT))),
        compare_batch,
        f"node {id_type}, pivot {id_type}, pull long, weight int, similar boolean",
    )


def _with_pivot_classes(comparisons: DataFrame) -> DataFrame:
    """Add the class of each node and pivot: its most central similar pivot, or itself if none."""
    classes = (
        comparisons.filter("similar")
        .groupBy("node")
        .agg(F.max(struct("pull", "pivot"))["pivot"].alias("class"))
    )
    with_classes = lookup(
        lookup(comparisons, classes, "node"),
        classes.toDF("pivot", "pivot_class"),
        "pivot",
    )
    return with_classes.withColumns(
        {
            "class": coalesce("class", "node"),
            "pivot_class": coalesce("pivot_class", "pivot"),
        }
    )


def _build_comparison_tiles(
    members: DataFrame, candidate_texts: DataFrame, slice_chars: int
) -> DataFrame:
    """Build one `members` row for each pair of slices in a pivot group that could add an edge.

    Outliers (nodes outside the pivot's class) fill the first slices, which are paired with all
    other slices. Slices of the pivot's own class do not need to be compared with each other.
    """
    is_outlier = col("class") != col("pivot_class")

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / slice_chars)

    multi_class_groups = (
        members.groupBy("pivot")
        .agg(
            (F.min("class") != F.max("class")).alias("open"),
            count_slices(is_outlier).alias("strange"),
            count_slices(~is_outlier).alias("settled"),
        )
        .filter("open")
    )
    num_outlier_slices = col("strange")
    num_slices = col("strange") + col("settled")
    slice_id = when(is_outlier, pmod(xxhash64("node"), num_outlier_slices)).otherwise(
        num_outlier_slices + pmod(xxhash64("node"), "settled")
    )
    partner_slice_ids = sequence(
        lit(0), when(is_outlier, num_slices).otherwise(num_outlier_slices) - 1
    )
    unresolved_members = lookup(members, multi_class_groups, "pivot", how="inner")
    return (
        lookup(unresolved_members, candidate_texts, "node", how="inner")
        .withColumn("slice", slice_id)
        .withColumn("partner", explode(partner_slice_ids))
        .filter((col("slice") != col("partner")) | (num_slices == 1))
        .groupBy("pivot", least("slice", "partner"), greatest("slice", "partner"))
        .agg(sort_array(collect_list(struct("class", "text"))).alias("members"))
        .select("members")
    )


def _find_cross_class_edges(batch: pa.RecordBatch, measure: Jaccard) -> list:
    src_classes, dst_classes = [], []
    for tile in batch["members"]:
        classes, texts = (column.to_pylist() for column in tile.values.flatten())
        group_ids = np.cumsum(
            [False, *(left != right for left, right in pairwise(classes))]
        )
        for src, dst in measure.bridges(texts, group_ids):
            src_classes.append(classes[src])
            dst_classes.append(classes[dst])
    return [src_classes, dst_classes]


def _assign_components(members: DataFrame, merged_classes: DataFrame) -> DataFrame:
    """Label each compared `node` with the smallest node id in its `component`."""
    nodes = members.selectExpr(
        "stack(2, node, class, pivot, pivot_class) as (node, class)"
    )
    joined = lookup(nodes.distinct(), merged_classes.toDF("class", "root"), "class")
    node_roots = settle(joined.select("node", coalesce("root", "class").alias("root")))
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup(node_roots, component_ids, "root").drop("root")

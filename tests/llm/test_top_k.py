"""Test exact top-k vector search against brute-force scoring of all pairs."""

from itertools import zip_longest
from math import inf, nan
from random import Random

import numpy as np
import pytest

from dishledger.llm import kd_tree
from dishledger.llm.kd_tree import Euclidean, InnerProduct
from dishledger.llm.top_k import top_k
from tests.comparing import rows
from tests.llm.corpus import table

INTEGERS, FLOATS = (
    f"vec_id long, embedding array<{element_type}>"
    for element_type in ("long", "float")
)
METRIC_TERMS = {
    InnerProduct: lambda a, b: a * b,
    Euclidean: lambda a, b: -((a - b) ** 2),
}


def reference_search(queries, corpus, k, metric=InnerProduct):
    neighbors = []
    for query_id, query in queries:
        scored = [
            (
                -sum(
                    METRIC_TERMS[metric](*pair)
                    for pair in zip_longest(query, vector, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("metric", METRIC_TERMS)
def test_ranks_ties_and_duplicates_exactly_across_shards_and_search_rounds(
    spark, metric
):
    rng = Random(1)
    vectors = [[rng.randint(-3, 3) for _ in range(3)] for _ in range(300)]
    vectors += [[2, 2, 2]] * 150 + [[0, 0, 0], [], [5], [1, 1, 1, 9]]
    rng.shuffle(vectors)
    corpus = list(enumerate(vectors, start=-7))
    queries = [*corpus[::9], (999, [0, 0, 0])]
    input_dfs = table(spark, queries, INTEGERS), table(
        spark, corpus + corpus[:9], INTEGERS
    )
    neighbors_df = top_k(
        *input_dfs, 7, metric=metric, shard_rows=40, block_rows=16, leaf_size=4
    )
    assert rows(neighbors_df) == reference_search(queries, corpus, 7, metric)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [nan, 1.0]),
        (6, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, [(1, [1.0, 0.5]), (2, [-2.0, 1.0]), *invalid_rows], FLOATS
    )
    assert rows(top_k(vectors_df, vectors_df, 5)) == [(1, 1, 2, -1.5), (2, 1, 1, -1.5)]
    assert rows(top_k(vectors_df, vectors_df, 1, exclude_self=False)) == [
        (1, 1, 1, 1.25),
        (2, 1, 2, 5),
    ]


def test_scores_beyond_double_precision_stay_exact(spark):
    corpus = [(vec_id, [2**30, vec_id]) for vec_id in range(1, 30)]
    vectors_df = table(spark, corpus, INTEGERS)
    assert rows(top_k(vectors_df, vectors_df, 2)) == reference_search(corpus, corpus, 2)


def test_empty_queries_or_corpus_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1])], INTEGERS)
    empty_df = table(spark, [], INTEGERS)
    assert (
        rows(top_k(vectors_df, empty_df, 3))
        == rows(top_k(empty_df, vectors_df, 3))
        == []
    )


@pytest.mark.parametrize(("floor", "most_leaves"), [(-inf, 8), (1.0, 0)])
def test_prunes_leaves_using_bounds_and_score_threshold_from_other_shards(
    floor, most_leaves
):
    visited_leaves = []

    class EuclideanSpy(Euclidean):
        @staticmethod
        def scores(queries, points):
            visited_leaves.append(points)
            return Euclidean.scores(queries, points)

    points = np.random.default_rng(1).random((4096, 2))
    tree = kd_tree.build_kd_tree(np.arange(4096), points, leaf_size=16)
    kd_tree.search(
        tree,
        EuclideanSpy,
        points[:1],
        None,
        np.full((1, 5), floor),
        np.zeros((1, 5), int),
    )
    assert len(visited_leaves) <= most_leaves

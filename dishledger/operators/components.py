"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from dishledger.operators.joins import lookup
from dishledger.scratch import pin, materialize_and_count


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its nodes.

    `raw_edges` has two columns. Each iteration maps every node to a representative, the node with
    the lowest hash among itself and its neighbours, and relabels the edges accordingly. The graph
    shrinks by a constant factor whatever its shape, so even a long chain takes O(log n) iterations.
    """
    edges, edge_count = _distinct_edges(raw_edges)
    mappings = []
    while edge_count:
        mapping = pin(_choose_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabeled = lookup(edges, mapping.toDF("one", "host_of_one"), "one")
        relabeled = lookup(relabeled, mapping.toDF("other", "host_of_other"), "other")
        edges, edge_count = _distinct_edges(
            relabeled.select("host_of_one", "host_of_other")
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        propagated = lookup(mapping, labels.toDF("host", "component"), "host")
        labels = propagated.select(
            "node", coalesce("component", "host").alias("component")
        )
    return labels


def _distinct_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = raw_edges.toDF("a", "b").filter("a != b")
    edges = endpoints.selectExpr("least(a, b) as one", "greatest(a, b) as other")
    return materialize_and_count(edges.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("host"))
        for endpoint in ("one", "other")
    ]
    candidates = edges.select(
        explode(array("one", "other")).alias("node"),
        least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["host"].alias("host"))

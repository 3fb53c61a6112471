"""Tests for the generic operators against brute-force reference results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import count

from dishledger.functions.keys import surrogate_id
from dishledger.operators.components import connected_components
from dishledger.operators.itemsets import find_frequent_itemsets
from dishledger.operators.merge import diff_snapshots, filter_new_rows, upsert
from dishledger.operators.ordered import (
    running_max,
    running_sum,
    with_next,
    with_row_index,
    with_preceding,
)
from dishledger.operators.sessions import sessionize
from dishledger.operators.tallies import AggregateSpec
from dishledger.operators.winners import first_per_key, last_per_key
from tests.comparing import rows, settings


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_deduplication_keeps_one_whole_row_per_key(spark):
    data = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", None, "y"),
        ("b", 1, "z"),
        ("b", 1, "z"),
    ]
    df = spark.createDataFrame(data, "key string, version int, value string")
    assert rows(last_per_key(df, ["key"], ["version"])) == [
        ("a", 2, None),
        ("b", 1, "z"),
    ]
    first = first_per_key(df, ["key"], ["version"], copies=count("*"))
    assert rows(first) == [("a", None, "y", 3), ("b", 1, "z", 2)]


def test_upsert_overwrites_adds_or_keeps_each_column(spark):
    schema = "key int, name string, amount int, since int"
    existing = spark.createDataFrame(
        [(1, "a", 1, 1), (2, "b", 2, 2), (3, "c", None, None)], schema
    )
    incoming = spark.createDataFrame(
        [(2, None, 20, 9), (3, "C", 30, 9), (4, "d", None, 9)], schema
    )
    assert rows(
        upsert(existing, incoming, ["key"], overwrite=["name"], add=["amount"])
    ) == [
        (1, "a", 1, 1),
        (2, None, 22, 2),
        (3, "C", None, None),
        (4, "d", None, 9),
    ]


def test_comparisons_are_null_safe(spark):
    old = spark.createDataFrame(
        [(1, None), (2, None), (3, None)], "key int, name string"
    )
    new = spark.createDataFrame([(1, None), (2, ""), (4, None)], "key int, name string")
    assert rows(diff_snapshots(old, new, ["key"], ["name"]), "key") == [
        (2,),
        (3,),
        (4,),
    ]
    assert rows(filter_new_rows(new, old, ["key", "name"])) == [(2, ""), (4, None)]


def test_surrogate_ids_distinguish_composite_keys(spark):
    keys = [("ab", "c"), ("a", "bc"), ("abc", ""), ("1:a", "b"), ("a", None)]
    df = spark.createDataFrame(keys, ["x", "y"])
    ids = [value for (value,) in rows(df, surrogate_id("x", "y"))]
    assert ids[0] is None and len(set(ids)) == len(keys)


def test_running_aggregates_span_partitions(spark, many_slices):
    rng = Random(1)
    groups = ["hot"] * 12 + [None, None, "a", "z"]
    values = [None, None, -3, 1, 8, 20]
    data = [(rng.choice(groups), n, rng.choice(values)) for n in range(400)]
    df = spark.createDataFrame(data, "key string, n int, value int")
    actual = with_preceding(
        df, ["key"], ["n"], total=running_sum("value"), peak=running_max("value")
    )

    expected = []
    for key, n, _ in data:
        preceding = [
            value
            for other_key, _, value in data[:n]
            if other_key == key and value is not None
        ]
        expected.append(
            (n, sum(preceding) if preceding else None, max(preceding, default=None))
        )
    assert rows(actual, "n", "total", "peak") == expected


def test_row_index_and_next_value_span_partitions(spark, many_slices):
    df = spark.range(0, 600, 3)
    indexed_df = with_row_index(df, [], ["id"], "position")
    assert rows(indexed_df) == [(3 * n, n) for n in range(200)]
    lead_df = with_next(df, [], "id", "next")
    assert rows(lead_df) == [(n, n + 3 if n < 597 else None) for n in range(0, 600, 3)]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(100, 160)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = []
    for endpoints in ({src, dst} for src, dst in edges if src != dst):
        overlapping = [group for group in expected if group & endpoints]
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]

    actual = defaultdict(list)
    for node, component in rows(connected_components(spark.createDataFrame(edges))):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_frequent_itemsets_apply_min_support_per_shop(spark):
    rng, data, expected = Random(3), [], []
    for shop, size in {"large": 200, "small": 25, "tiny": 2}.items():
        baskets = [sorted(rng.sample("abcdef", rng.randint(1, 5))) for _ in range(size)]
        data += [(shop, n, item) for n, basket in enumerate(baskets) for item in basket]
        support_counts = Counter(
            items
            for basket in baskets
            for k in range(2, 6)
            for items in combinations(basket, k)
        )
        frequent = {
            items: n for items, n in support_counts.items() if n >= 3 and 10 * n >= size
        }
        expected += [(shop, list(items), size, n) for items, n in frequent.items()]
    data += [("large", 0, f"rare{n}") for n in range(300)]

    df = spark.createDataFrame(data, ["shop", "basket", "item"])
    actual = find_frequent_itemsets(df, 3, Decimal("0.1"))
    assert rows(actual, "shop", "items", "all_baskets", "baskets") == sorted(expected)
    assert max(len(items) for _, items, _, _ in expected) >= 4


def test_sessions_split_only_when_gap_is_exceeded(spark):
    rng, gap = Random(4), timedelta(hours=2)
    intervals = [
        timedelta(0),
        timedelta(minutes=50),
        gap,
        gap + timedelta(microseconds=1),
        9 * gap,
    ]
    times = [datetime(1969, 12, 29)]
    expected = [[times[0], times[0], 1]]
    for interval in rng.choices(intervals, k=200):
        times.append(times[-1] + interval)
        if interval > gap:
            expected.append([times[-1], times[-1], 0])
        expected[-1][1:] = times[-1], expected[-1][2] + 1

    data = [("c", time, 1) for time in times]
    df = spark.createDataFrame(data, "c string, t timestamp_ntz, n int")
    actual = sessionize(df, ["c"], "t", gap, ["n"])
    assert rows(actual, "first_ts", "last_ts", "n") == list(map(tuple, expected))


def test_aggregate_distinguishes_zero_from_null_after_retraction(spark):
    spec = AggregateSpec(("key",), "n", {"amount": "bigint"})

    def make_df(*data):
        return spark.createDataFrame(list(data), "key string, amount int")

    added = make_df(("gone", 1), ("null", 5), ("null", None), ("zero", 5), ("zero", 0))
    totals = spec.change(added, make_df())
    delta = spec.change(
        make_df(("new", 2)), make_df(("gone", 1), ("null", 5), ("zero", 5))
    )
    assert rows(spec.apply(totals, delta), "key", "n", "amount") == [
        ("gone", 0, None),
        ("new", 1, 2),
        ("null", 1, None),
        ("zero", 1, 0),
    ]

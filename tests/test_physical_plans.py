"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from dishledger.learning.recommendations import recommend
from dishledger.model import dimensions, facts, marts
from dishledger.operators.joins import lookup
from dishledger.operators.screening import filter_accepted
from dishledger.queries.common import build_star
from dishledger.reports.restaurants import top_products
from dishledger.scratch import pin
from dishledger.sources.staging import DELIVERIES, EVENTS, Staging
from tests.comparing import rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def plan_of(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def star(spark, messy_dir):
    return build_star(spark, messy_dir)


def test_filters_are_pushed_down_without_repeating_json_parsing(spark, messy_dir):
    events = Staging.in_folder(spark, messy_dir).before("2024-05-01").sound(EVENTS)
    lines = (
        facts.extract_sale_lines(events)
        .filter("order_key = 'o1' and price > 5")
        .select("total_sum")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(lines)
    assert (
        "EqualTo(event_type,bonus_transaction)" in plan and "LessThan(loaded_at" in plan
    )
    assert "user_id" not in plan
    # Every row is parsed once; only rows that fail are parsed a second time.
    assert plan.count("from_json(") == 2


def test_skew_join_applies_when_lookup_side_is_aggregated(spark):
    numbers = spark.range(0, 60_000, 1, 8)
    skewed_df = numbers.selectExpr("if(id % 3 = 0, 0, id) as key", "md5(string(id))")
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITION_CONF):
        joined = lookup(skewed_df, lookup_df, "key")
        assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize("mart", ["named_settlement", "named_ledger"])
def test_marts_need_no_broadcast_window_or_python_udf(spark, star, mart):
    versions = dimensions.screen_orders(star.order_documents, *star.order_parents)
    dfs = [
        getattr(star, mart).select("*"),
        dimensions.orders(filter_accepted(versions)),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        plans = "".join(map(plan_of, dfs))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Window|Python", plans)


def test_sales_are_aggregated_without_shuffle_after_join(spark, star):
    by_order = marts.aggregate_settled_orders(star.sales)
    with settings(spark, NO_BROADCAST_CONF):
        above_join = plan_of(by_order).split("Join")[0]
    assert "Aggregate" in above_join and "Exchange" not in above_join


def test_sale_lines_are_partially_deduplicated_before_first_shuffle(spark, star):
    with settings(spark, NO_BROADCAST_CONF):
        above_explode = plan_of(star.sales.select("*")).split("posexplode(lines")[0]
    assert "partial_min" in above_explode.rsplit("Exchange", 1)[1]


def test_rank_limit_is_applied_before_shuffle(star):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of(top_products(star)))


def test_only_orders_with_null_update_ts_are_shuffled_by_ts(spark, star):
    versions = dimensions.deduplicate_order_versions(star.order_documents)
    parents = map(pin, star.order_parents)
    orders = dimensions.orders(
        filter_accepted(dimensions.screen_orders(versions, *parents))
    )
    with settings(spark, NO_BROADCAST_CONF):
        above_union, below_union = plan_of(orders).split("Union")
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", above_union)
    assert shuffle_keys == ["order_key", "user_id", "restaurant_id"]
    assert re.search(
        r"hashpartitioning\(ts#\d+, \d+\).*\n.*\n.*Filter isnull\(update_ts",
        below_union,
    )


def test_delivery_payloads_are_sorted_only_to_break_ties(spark, star):
    records = pin(filter_accepted(facts.validate_deliveries(star.sound(DELIVERIES))))
    untied_plan, tied_plan = plan_of(facts.first_records(records)).split("FileScan", 1)
    assert "payload" not in untied_plan and "LeftSemi" in tied_plan


def test_top_popularity_ranks_are_salted(spark, star):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(recommend(star, date(2024, 7, 1)))
    assert re.search(r"hashpartitioning\(place#\w+, salt#", plan)


def test_delivery_deduplication_compares_records_only_once(star):
    records = pin(filter_accepted(facts.validate_deliveries(star.sound(DELIVERIES))))
    above_semi_join, below_semi_join = plan_of(facts.first_records(records)).split(
        "LeftSemi"
    )
    assert above_semi_join.count("Exchange hashpartitioning") == 1
    assert (
        "Exchange hashpartitioning" not in below_semi_join
        and "Aggregate" not in below_semi_join
    )


def test_visits_are_shuffled_once_per_menu_page(spark, star, monkeypatch):
    with settings(spark, NO_BROADCAST_CONF):
        recommendations = recommend(star, date(2024, 7, 1), count=3)
        plan = plan_of(recommendations)
    assert re.search(r"hashpartitioning\(restaurant_id#\w+, page#", plan)
    assert not re.search(r"hashpartitioning\(restaurant_id#\w+, place#", plan)
    monkeypatch.setattr("dishledger.learning.recommendations._PAGE", 1)
    assert rows(recommend(star, date(2024, 7, 1), count=3)) == rows(recommendations)


def test_deliveries_are_not_shuffled_by_courier_with_large_courier_dimension(
    spark, star
):
    records = facts.first_records(
        filter_accepted(facts.validate_deliveries(star.sound(DELIVERIES)))
    )
    extra_couriers = spark.range(20_000).selectExpr("md5(string(id)) as courier_id")
    couriers = pin(star.couriers.select("courier_id").union(extra_couriers))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined = facts.deliveries(records, star.orders, couriers)
        assert "hashpartitioning(recorded_courier_id" not in plan_of(joined)
    known_ids = {key for (key,) in rows(star.couriers, "courier_id")}
    actual = rows(joined, "recorded_courier_id", "courier_id")
    assert actual == [(key, key if key in known_ids else None) for key, _ in actual]
    assert {key in known_ids for key, _ in actual} == {True, False}


def test_sale_line_total_is_not_shuffled(spark, star):
    lines = facts.extract_sale_lines(star.sound(EVENTS))
    validated = facts.screen_sale_lines(lines, star.orders, star.products)
    with settings(spark, NO_BROADCAST_CONF):
        above_join, below_join = plan_of(validated).split("Join", 1)
    assert "total_sum" in above_join and "total_sum" not in below_join

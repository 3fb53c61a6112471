"""Tests for join input pruning, shuffles and how job output is written."""

from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from dishledger.model import dimensions, facts, tables
from dishledger.plans.layers import reload_since, run_loads
from dishledger.reports.warehouse_health import _count_rows_per_key, integrity
from dishledger.sources.staging import ORDERS
from dishledger.sources.warehouse import Table, Transaction, Warehouse
from dishledger.sources.writes import get_rejects_table
from dishledger.streaming import star
from dishledger.streaming.payouts import LedgerStream, SettlementStream
from tests import builders as make
from tests.comparing import rows, settings
from tests.llm.corpus import get_physical_plan

DAYS = [f"2024-04-{day:02} 12:00:00" for day in range(1, 10)]
NEXT_DAY = "2024-04-10 12:00:00"


def make_purchase_rows(key, time, product="p1", **kwargs):
    return [
        make.order(key, time, **kwargs),
        make.make_event(key, time, make.make_sale_line(product, 100), **kwargs),
        make.make_delivery(f"d-{key}", time, key, **kwargs),
    ]


@pytest.fixture(scope="module")
def staging(stage):
    return stage(
        make.user("u1"),
        make.courier("c1"),
        make.restaurant("r1", {"p1": 100, "p2": 100}),
        make.restaurant("r2", {"p2": 100}, time=NEXT_DAY),
        *[row for time in DAYS for row in make_purchase_rows(time, time)],
        *make_purchase_rows("relisted", DAYS[2], "p2"),
        *make_purchase_rows("late", DAYS[3], loaded=NEXT_DAY),
        *make_purchase_rows("new", NEXT_DAY),
    )


@pytest.fixture(scope="module")
def history(spark, staging, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("history"))
    run_loads(warehouse, staging.before(NEXT_DAY))
    return warehouse.root


@pytest.fixture
def loaded(spark, history, tmp_path):
    return Warehouse(spark, copytree(history, tmp_path / "copy"))


def test_reload_joins_only_insert_candidates(loaded, staging, calls_of):
    run_loads(loaded, staging)
    order_calls = calls_of(dimensions, "screen_orders")
    line_calls = calls_of(facts, "screen_sale_lines")
    record_calls = calls_of(facts, "first_records")
    reload_since(loaded, make.parse_ts(make.EARLY_TS))

    assert rows(order_calls[0][0], "order_key") == [("late",)]
    assert rows(line_calls[0][0], "order_key") == [("late",), ("relisted",)]
    assert rows(record_calls[0][0], "delivery_id") == [("d-late",)]
    sales = loaded.read(tables.FCT_PRODUCT_SALES)
    expected = [(key, "r1") for key in (*DAYS, "late", "new", "relisted")] + [
        ("relisted", "r2")
    ]
    assert rows(sales, "order_key", "restaurant_id") == expected
    for table in (tables.DM_ORDERS, tables.FCT_PRODUCT_SALES, tables.FCT_DELIVERIES):
        assert loaded.cursor_time(table.name) == make.parse_ts(NEXT_DAY)


def test_new_sales_are_deduplicated_only_against_matching_orders(
    loaded, stage, calls_of
):
    fact = tables.FCT_PRODUCT_SALES
    duplicate_ts = "2024-04-11"
    unrelated_ts = "2024-04-12"
    staging = stage(
        make.make_event(
            DAYS[0],
            NEXT_DAY,
            make.make_sale_line("p1", 7),
            make.make_sale_line("p2", 8),
        ),
        make.make_event("relisted", duplicate_ts, make.make_sale_line("p2", 9)),
        make.make_event(DAYS[1], unrelated_ts, make.make_sale_line("p1", 9)),
    )
    version_before = loaded.version
    append_calls = calls_of(Transaction, "append")
    run_loads(loaded, staging, [fact])

    (sales,) = [df for _, table, df, *_ in append_calls if table is fact]
    assert not [path for path in sales.inputFiles() if f"/{fact.name}/" in path]
    assert rows(loaded.read_since(fact, version_before), "order_key", "price") == [
        (DAYS[0], 8)
    ]
    assert loaded.cursor_time(fact.name) == make.parse_ts(duplicate_ts)


def test_new_deliveries_join_only_referenced_orders(loaded, staging, calls_of):
    delivery_calls = calls_of(facts, "deliveries")
    run_loads(loaded, staging, [tables.FCT_DELIVERIES])
    ((_, orders, _),) = delivery_calls
    assert rows(orders, "order_key") == [("new",)]
    stored = rows(loaded.read(tables.FCT_DELIVERIES), "order_key")
    assert stored == [(key,) for key in (*DAYS, "new", "relisted")]


def test_uniqueness_check_compares_full_fact_keys_only_for_candidates(
    loaded, monkeypatch
):
    fact = tables.FCT_PRODUCT_SALES
    sales = loaded.read(fact)
    duplicate_df = sales.filter("order_key = 'relisted'")
    loaded.store(
        fact,
        sales.union(duplicate_df).union(
            duplicate_df.withColumn("product_id", lit(None))
        ),
    )
    counts = dict(_count_rows_per_key(fact, loaded.read(fact)).collect())
    assert counts == {None: 9, ("relisted", "r1", "p2"): 2, ("relisted", "r1", None): 1}

    # Hash collisions must not be reported as uniqueness violations.
    monkeypatch.setattr(F, "xxhash64", lambda first_col, *_: length(first_col))
    violations = integrity(loaded).filter("violating_rows > 0")
    assert rows(violations) == [(fact.name, "unique_key", 12, 3)]


def test_order_validation_joins_only_unknown_ids(loaded, stage):
    staging = stage(
        make.order("o1", NEXT_DAY),
        make.order("o2", NEXT_DAY, by="nobody"),
        make.order("o3", NEXT_DAY, by=None),
        make.order("o4", NEXT_DAY, of="nowhere"),
        make.order("o5", NEXT_DAY, of=None),
    )
    parent_dfs = map(
        loaded.read, (tables.DM_USERS, tables.DM_RESTAURANTS, tables.DM_TIMESTAMPS)
    )
    validated_df = dimensions.screen_orders(staging.sound(ORDERS), *parent_dfs)
    assert not [path for path in validated_df.inputFiles() if "/dm_users/" in path]
    reasons = [reason for _, reason in rows(validated_df, "order_key", "reason")]
    assert reasons == [None, *["unknown_user"] * 2, *["unknown_restaurant"] * 2]


def test_new_sales_join_only_referenced_orders(loaded, staging, calls_of):
    validation_calls = calls_of(facts, "screen_sale_lines")
    run_loads(loaded, staging, [tables.FCT_PRODUCT_SALES])
    ((_, orders, _),) = validation_calls
    assert rows(orders, "order_key") == [("new",)]
    stored = rows(loaded.read(tables.FCT_PRODUCT_SALES), "order_key")
    assert stored == [(key,) for key in (*DAYS, "new", "relisted")]


def test_ids_compress_to_about_half_their_raw_size(spark, warehouse):
    ids = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) as id")
    warehouse.store(Table("ids", "id string"), ids)
    size = sum(path.stat().st_size for path in Path(warehouse.root).rglob("*.parquet"))
    assert size < 0.65 * 32 * 20_000


def run_single_batch(job, warehouse, staging):
    job.process(
        warehouse, job.upstream({table: staging.raw(table) for table in job.inputs}), 0
    )
    return job.result(warehouse)


def test_streamed_deliveries_join_revenue_without_extra_shuffle(
    spark, warehouse, staging, calls_of
):
    pin_calls = calls_of(star, "pin")
    ledger = run_single_batch(LedgerStream(), warehouse, staging)
    (joined_df,) = [df for (df,) in pin_calls if "is_affected" in df.columns]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_between_last_joins = get_physical_plan(joined_df.select("*")).split(
            "Join"
        )[1]
    assert "Exchange" not in plan_between_last_joins
    assert rows(ledger, "orders_count", "orders_total_sum") == [(12, 1300)]


def test_micro_batch_deduplicates_orders_once(warehouse, staging, calls_of):
    dedup_calls = calls_of(dimensions, "first_per_key")
    settlement = run_single_batch(SettlementStream(), warehouse, staging)
    assert [key for _, key, _ in dedup_calls] == [["order_key"]]
    assert rows(settlement.agg(F.sum("orders_total_sum"))) == [(1300,)]


def test_orders_are_validated_before_shuffle_and_deduplicated(
    warehouse, stage, calls_of
):
    staging = stage(
        make.user("u1"),
        make.restaurant("r1", {}),
        *[
            make.order(key, NEXT_DAY, by=user, envelope=envelope_time)
            for key, user in [("good", "u1"), ("orphan", "nobody")]
            for envelope_time in (None, NEXT_DAY, NEXT_DAY)
        ],
    )
    validation_calls = calls_of(dimensions, "screen_orders")
    run_loads(warehouse, staging, [tables.DM_ORDERS])

    assert "Exchange" not in get_physical_plan(validation_calls[0][0])
    (first_row_id,) = min(rows(staging.raw(ORDERS), "row_id"))
    assert rows(warehouse.read(tables.DM_ORDERS), "order_key", "row_id") == [
        ("good", first_row_id)
    ]
    assert rows(warehouse.read(get_rejects_table("dm_orders")), "reason") == [
        ("unknown_user",)
    ]

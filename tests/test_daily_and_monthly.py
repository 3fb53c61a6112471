"""End-to-end load tests on two days of orders, with hand-calculated expected payouts."""

from datetime import date
from decimal import Decimal
from shutil import copytree

import pytest

from dishledger.model import marts, tables
from dishledger.model.star import StoredStarSchema
from dishledger.plans import daily, drills
from dishledger.plans.layers import run_loads
from dishledger.reports.audits import reconcile
from dishledger.sources.warehouse import Warehouse
from tests import builders as make
from tests.builders import parse_ts, make_sale_line
from tests.comparing import rows

APRIL_1 = date(2024, 4, 1)
APRIL_2 = date(2024, 4, 2)
APRIL_3 = date(2024, 4, 3)
NOON = "2024-04-01 12:00:00"

# Product, price, quantity, bonus paid, bonus granted.
TWO_ORDER_ITEMS = [("p1", 100, 2, 20, 9), ("p2", 50, 1, 0, 3)]
# Order, status, user, restaurant, day and hour, line items, courier, rating, tip.
ORDERS = [
    ("o1", "CLOSED", "u1", "r1", "01 10", TWO_ORDER_ITEMS, "c1", 5, 10),
    ("o2", "CANCELLED", "u2", "r1", "01 11", [("p1", 100, 1, 0, 5)], "c1", 1, 0),
    ("o3", "OPEN", "u1", "r2", "01 11", [("p3", 1000, 1, 0, 0)], "c2", 2, 0),
    ("o4", "CLOSED", "u2", "r1", "01 18", [("p2", 50, 4, 10, 8)], "c1", 4, 30),
    ("o5", "CLOSED", "u9", "r2", "02 08", [("p3", 1000, 1, 0, 50)], "c2", 3, 7),
    ("o6", "CLOSED", "u1", "r2", "02 09", [("p3", 1000, 3, 100, 145)], "c2", 5, 100),
]
EXPECTED_SETTLEMENT = [
    ("r1", "Alpha", APRIL_1, 2, 450, 30, 20, Decimal("112.5"), Decimal("307.5")),
    ("r2", "Beta", APRIL_2, 1, 3000, 100, 145, 750, 2150),
]
EXPECTED_LEDGER = [
    ("c1", "Kim", 2024, 4, 2, 450, 4.5, Decimal("112.5"), 175, 40, 213),
    ("c2", "Lee", 2024, 4, 1, 3000, 5.0, 750, 300, 100, 395),
]


@pytest.fixture(scope="module")
def staging(stage):
    staged = [make.user("u1", "Иван"), make.user("u2")]
    staged += [make.courier("c1"), make.courier("c2", "Lee")]
    staged += [make.restaurant("r1", {"p1": 100, "p2": 50})]
    staged += [make.restaurant("r2", {"p3": 1000}, "Beta")]
    for key, status, user, restaurant, day_hour, items, courier, rating, tip in ORDERS:
        time = f"2024-04-{day_hour}:00:00"
        staged.append(make.order(key, time, status, user, restaurant))
        staged.append(
            make.make_event(key, time, *[make_sale_line(*item) for item in items])
        )
        staged.append(make.make_delivery(f"for-{key}", time, key, courier, rating, tip))
    return stage(*staged)


@pytest.fixture(scope="module")
def history(spark, staging, tmp_path_factory):
    """Return a directory with two warehouses: loaded up to noon, and loaded through both days."""
    base_dir = tmp_path_factory.mktemp("history")
    run_loads(Warehouse(spark, base_dir / "noon"), staging.before(NOON))
    daily.load_day(
        Warehouse(spark, copytree(base_dir / "noon", base_dir / "end")),
        staging,
        APRIL_3,
    )
    return base_dir


@pytest.fixture
def at_noon(spark, history, tmp_path):
    return Warehouse(spark, copytree(history / "noon", tmp_path / "noon"))


@pytest.fixture
def loaded(spark, history, tmp_path):
    return Warehouse(spark, copytree(history / "end", tmp_path / "end"))


def settlement(warehouse):
    return rows(warehouse.read(tables.DM_SETTLEMENT_REPORT), *marts.SETTLEMENT_COLUMNS)


def test_incremental_load_updates_first_day_settlement(loaded):
    assert settlement(loaded) == EXPECTED_SETTLEMENT
    counts = dict(rows(daily.summary(loaded), "entity_name", "row_count"))
    table_names = ["dm_timestamps", "dm_orders", "fct_product_sales", "fct_deliveries"]
    assert [counts[name] for name in table_names] == [5, 4, 5, 6]


def test_foreign_keys_reference_parent_surrogate_keys(loaded):
    foreign_keys = [
        (tables.DM_PRODUCTS, "restaurant_ref", tables.DM_RESTAURANTS),
        (tables.DM_ORDERS, "user_ref", tables.DM_USERS),
        (tables.DM_ORDERS, "restaurant_ref", tables.DM_RESTAURANTS),
        (tables.DM_ORDERS, "timestamp_ref", tables.DM_TIMESTAMPS),
        (tables.FCT_PRODUCT_SALES, "order_ref", tables.DM_ORDERS),
        (tables.FCT_PRODUCT_SALES, "product_ref", tables.DM_PRODUCTS),
        (tables.FCT_DELIVERIES, "courier_ref", tables.DM_COURIERS),
    ]
    for child, column, parent in foreign_keys:
        referenced_keys = set(rows(loaded.read(child), column, *parent.key))
        assert referenced_keys and referenced_keys <= set(
            rows(loaded.read(parent), "id", *parent.key)
        )
    orphans = loaded.read(tables.FCT_DELIVERIES).filter("order_ref is null")
    assert rows(orphans, "delivery_id") == [("for-o3",), ("for-o5",)]


def test_load_is_idempotent_except_for_run_time(loaded, staging):
    before = rows(daily.summary(loaded))
    last_run = loaded.cursor_time("dm_couriers")
    changed = daily.run_daily_refresh(loaded, staging, APRIL_3)
    assert len(changed) == 9 and not any(changed.values())
    assert rows(daily.summary(loaded)) == before
    assert loaded.cursor_time("dm_couriers") > last_run


def test_crash_before_cursor_commit_hides_rows_and_stops_downstream_loads(
    spark, at_noon, staging
):
    sales = tables.FCT_PRODUCT_SALES
    with pytest.raises(drills.SimulatedCrash):
        run_loads(drills.FaultInjectingWarehouse(spark, at_noon.root, sales), staging)
    reopened = Warehouse(spark, at_noon.root)
    assert any(f"/{sales.name}/" in folder for folder in reopened.unused_folders())
    assert reopened.read(tables.DM_ORDERS).count() == 4
    assert (reopened.read(sales).count(), reopened.cursor_time(sales.name)) == (
        3,
        parse_ts("2024-04-01 11:00"),
    )
    assert settlement(reopened) == settlement(at_noon)

    restarted = drills.load_with_simulated_crashes(
        reopened.root, staging, [tables.DM_SETTLEMENT_REPORT]
    )
    assert settlement(restarted) == EXPECTED_SETTLEMENT


@pytest.mark.parametrize("catch_up", [daily.catch_up, daily.catch_up_loads])
def test_catch_up_skips_completed_dates(at_noon, staging, catch_up):
    daily.load_day(at_noon, staging.before(APRIL_2), APRIL_2)
    assert catch_up(at_noon, staging, APRIL_2, APRIL_3) == [APRIL_3]
    assert catch_up(at_noon, staging, APRIL_2, APRIL_3) == []
    assert settlement(at_noon) == EXPECTED_SETTLEMENT


def test_inconsistent_marts_fail_reconciliation(at_noon, loaded):
    star = StoredStarSchema(loaded)
    stale_settlement = at_noon.read(tables.DM_SETTLEMENT_REPORT)
    facts = marts.aggregate_settled_orders(star.sales), star.deliveries
    assert rows(reconcile(star.settlement, star.ledger, *facts), "ledger_revenue") == [
        (3450,)
    ]
    with pytest.raises(Exception, match="2024-04 does not reconcile"):
        reconcile(stale_settlement, star.ledger, *facts).count()

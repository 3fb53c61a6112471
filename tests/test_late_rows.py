"""Tests for handling and recovery of late-arriving or malformed rows in cursor-based loads."""

import json
from datetime import date
from shutil import copytree

import pytest

from dishledger.model import tables
from dishledger.plans.layers import run_loads
from dishledger.reports.warehouse_health import integrity, count_rejected_rows
from dishledger.sources.typed import read_quarantine
from dishledger.sources.warehouse import Warehouse
from dishledger.sources.writes import get_rejects_table
from tests import builders as make
from tests.builders import make_sale_line
from tests.comparing import rows

NINE = "2024-04-01 09:00:00"
TEN = "2024-04-01 10:00:00"
LATER = "2024-04-05 10:00:00"


@pytest.fixture(scope="module")
def staging(stage):
    return stage(
        make.user("u1"),
        make.user("u1", None, TEN, LATER),
        # Deliberately malformed JSON payload.
        make.with_overrides(make.user("u2"), object_value='{"name": "cut'),
        make.restaurant("r1", {"p1": 100, "p2": 50}),
        make.restaurant("r1", {"p1": 120}, "Renamed", LATER),
        make.courier("c1"),
        make.courier("c2", loaded=LATER),
        make.order("on-time", TEN),
        make.make_event("on-time", TEN, make_sale_line("p1", 100)),
        make.make_delivery("d1", TEN, "on-time", "c1"),
        make.order("at-cursor", TEN, loaded=LATER),
        make.make_event("at-cursor", TEN, make_sale_line("p1", 4000), loaded=LATER),
        make.make_delivery("d2", NINE, "at-cursor", "c2"),
        make.order("never-finished", NINE, "OPEN", loaded=LATER),
        make.order("orphan", LATER, by="nobody"),
    )


@pytest.fixture(scope="module")
def history(spark, staging, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("late"))
    for staging_snapshot in (staging.before(LATER), staging, staging):
        run_loads(warehouse, staging_snapshot)
    return warehouse.root


@pytest.fixture
def loaded(spark, history, tmp_path):
    return Warehouse(spark, copytree(history, tmp_path / "copy"))


def get_integrity_violations(warehouse):
    return rows(
        integrity(warehouse).filter("violating_rows > 0"), "entity_name", "rule"
    )


def test_upserts_overwrite_only_expected_rows_and_columns(loaded):
    early = make.parse_ts(make.EARLY_TS)
    later = make.parse_ts(LATER)
    assert rows(loaded.read(tables.DM_USERS), "user_id", "user_name") == [("u1", None)]
    restaurants = loaded.read(tables.DM_RESTAURANTS)
    assert rows(restaurants, "restaurant_name", "active_from") == [("Renamed", early)]
    products = rows(
        loaded.read(tables.DM_PRODUCTS), "product_id", "product_price", "active_from"
    )
    assert products == [("p1", 120, later), ("p2", 50, early)]


def test_rejected_and_quarantined_rows_are_recorded_once_with_reason(loaded):
    rejects = rows(loaded.read(get_rejects_table("dm_orders")), "reason", "record")
    reasons = [(reason, json.loads(record)["order_key"]) for reason, record in rejects]
    assert reasons == [("behind_cursor", "at-cursor"), ("unknown_user", "orphan")]
    assert rows(read_quarantine(loaded), "source_table", "payload", "reason") == [
        ("ordersystem_users", '{"name": "cut', "not_json")
    ]
    assert rows(count_rejected_rows(loaded)) == [
        ("dm_orders", "behind_cursor", 1),
        ("dm_orders", "unknown_user", 1),
        ("dm_timestamps", "behind_cursor", 1),
        ("fct_product_sales", "behind_cursor", 1),
        ("ordersystem_users", "not_json", 1),
    ]

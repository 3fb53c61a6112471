"""Tests for ingesting the delivery and courier feeds into staging."""

import json
from datetime import date, datetime

import pytest

from dishledger.model.tables import FCT_DELIVERIES
from dishledger.plans import daily, ingest
from dishledger.reports.feeds import paginate_deliveries
from dishledger.reports.warehouse_health import count_rejected_rows
from dishledger.sources.pages import Feed
from dishledger.sources.staging import (
    COURIER_PAGES,
    COURIERS,
    DELIVERIES,
    DELIVERY_PAGES,
    SETTINGS,
)
from dishledger.sources.typed import read_quarantine
from tests import builders as make
from tests.builders import trip
from tests.comparing import rows

JULY_1 = date(2024, 7, 1)
JULY_2 = date(2024, 7, 2)
EVENING_TRIP = trip("d1", "2024-07-01 23:59:59.5", address="Ёлка 🏠", note=None)
SAME_SECOND_TRIP = trip("d2", "2024-07-01 23:59:59.7", rate=4.5)
MIDNIGHT_TRIP = trip("d3", "2024-07-02 00:00:00.25")
PAGES = [EVENING_TRIP, trip(None, None)], [
    EVENING_TRIP,
    SAME_SECOND_TRIP,
    MIDNIGHT_TRIP,
]
FIRST_PULL = make.pull(DELIVERY_PAGES, 1, *PAGES)
INCOMPLETE_PULL = make.make_response(
    DELIVERY_PAGES, 2, 0, [trip("d4", "2024-07-03 10:00:00")]
)


@pytest.fixture
def feed(stage):
    return lambda *responses: Feed(stage(*responses).raw(responses[0][0]))


def make_named_records(*ids):
    return [{"_id": key, "name": f"name of {key}"} for key in ids]


def test_rerun_overwrites_only_its_day_partition(warehouse, feed):
    table = ingest.STG_DELIVERY_DAYS
    ingest.stage_delivery_days(warehouse, feed(*FIRST_PULL, INCOMPLETE_PULL))
    staged = rows(warehouse.read(table), "delivery_id", "load_day", "object_value")
    assert [row[:2] for row in staged] == [
        ("d1", JULY_1),
        ("d2", JULY_1),
        ("d3", JULY_2),
    ]
    assert json.loads(staged[0][2]) == EVENING_TRIP and "Ёлка 🏠" in staged[0][2]
    failed_pulls = warehouse.read(ingest.get_failed_pulls_table(DELIVERIES))
    assert rows(failed_pulls, "pull_id", "resume_page_no") == [(2, 1)]

    second_day_partition = warehouse.folders(table)[1]
    updated_pull = make.pull(
        DELIVERY_PAGES, 3, [{**EVENING_TRIP, "rate": 1}, {**MIDNIGHT_TRIP, "rate": 1}]
    )
    result = ingest.stage_delivery_days(
        warehouse, feed(*FIRST_PULL, *updated_pull), JULY_1, JULY_1
    )
    ratings = rows(DELIVERIES.with_fields(warehouse.read(table)), "delivery_id", "rate")
    assert (result.rows, ratings) == (1, [("d1", 1), ("d2", None), ("d3", 5)])
    assert second_day_partition in warehouse.folders(table)
    invalid_df = warehouse.read(ingest.get_invalid_records_table(DELIVERIES))
    assert rows(invalid_df, "reason") == [("no_key",)]
    assert warehouse.cursor(DELIVERIES.name) == {
        "last_order_ts": "2024-07-02 00:00:00.250000",
        "next_load_ts": "2024-07-02 00:00:01",
    }


def test_resuming_from_saved_cursor_stages_no_duplicates(warehouse, feed, stage):
    deliveries = feed(*FIRST_PULL)
    existing_df = stage(make.make_delivery("d1", "2024-07-01 23:59:59.5")).raw(
        DELIVERIES
    )
    start = datetime(2024, 7, 2)
    assert (
        ingest.stage_next_deliveries(warehouse, deliveries, start, existing_df).rows
        == 2
    )
    before = warehouse.snapshot()
    assert ingest.stage_next_deliveries(warehouse, deliveries).rows == 0
    assert warehouse.folders(ingest.STG_DELIVERIES) == before.folders(
        ingest.STG_DELIVERIES
    )
    assert warehouse.cursor(DELIVERIES.name) == before.cursor(DELIVERIES.name)


def test_late_record_in_last_loaded_second_is_staged_once(warehouse, feed):
    ingest.stage_next_deliveries(warehouse, feed(*FIRST_PULL))
    late_pull = make.pull(
        DELIVERY_PAGES, 2, [MIDNIGHT_TRIP, trip("d5", "2024-07-02 00:00:00")]
    )
    cursor = warehouse.cursor(DELIVERIES.name)
    deliveries = feed(*FIRST_PULL, *late_pull)
    assert [
        ingest.stage_next_deliveries(warehouse, deliveries).rows for _ in range(2)
    ] == [1, 0]
    assert warehouse.cursor(DELIVERIES.name) == cursor


@pytest.mark.parametrize(
    "text", [None, "{}", "text", '{"next_load_ts": "2024-02-30 00:00:00"}']
)
def test_invalid_cursor_is_treated_as_missing(stage, text):
    settings = stage(make.make_setting("deliveries", settings=text)).raw(SETTINGS)
    assert ingest.read_legacy_feed_cursor(settings) == {}


def test_single_city_pull_preserves_deliveries_from_other_cities(warehouse, feed):
    for city, record in enumerate([EVENING_TRIP, SAME_SECOND_TRIP]):
        city_feed = feed(*make.pull(DELIVERY_PAGES, city, [record], city=city))
        ingest.stage_delivery_days(warehouse, city_feed, JULY_1, JULY_1)
    assert rows(warehouse.read(ingest.STG_DELIVERY_DAYS), "delivery_id") == [
        ("d1",),
        ("d2",),
    ]


def test_offset_pagination_resumes_and_misses_ids_inserted_before_offset(
    warehouse, feed
):
    first_pull = make.pull(COURIER_PAGES, 1, make_named_records("b", "c"))
    second_pull = make.pull(
        COURIER_PAGES, 2, make_named_records("a", "b"), make_named_records("c", "d")
    )
    logs = (first_pull, first_pull + second_pull, first_pull + second_pull)
    results = [ingest.stage_couriers_from_offset(warehouse, feed(*log)) for log in logs]
    assert [result.rows for result in results] == [2, 2, 0]
    staged = rows(warehouse.read(ingest.STG_COURIERS), "list_position", "courier_id")
    assert staged == [(0, "b"), (1, "c"), (2, "c"), (3, "d")]
    assert rows(warehouse.read(ingest.COURIER_OFFSETS), "city_id", "saved_offset") == [
        (1, 4)
    ]


def test_roster_falls_back_to_last_complete_pull(warehouse, feed):
    timeout = make.make_response(COURIER_PAGES, 2, 0, None, status=None)
    couriers = feed(
        *make.pull(COURIER_PAGES, 1, make_named_records("a", None)), timeout
    )
    assert [
        ingest.stage_courier_roster(warehouse, couriers).rows for _ in range(2)
    ] == [1, 0]
    failed_pulls = warehouse.read(ingest.get_failed_pulls_table(COURIERS))
    assert rows(failed_pulls, "city_id", "pull_id", "is_newest") == [(1, 2, True)]
    assert warehouse.read(ingest.get_invalid_records_table(COURIERS)).count() == 1


def test_fetched_rows_are_loaded_or_quarantined_exactly_once(warehouse, stage):
    staging = stage(*FIRST_PULL, *make.pull(COURIER_PAGES, 1, make_named_records("c1")))
    for _ in range(2):
        daily.run_daily_refresh(warehouse, staging, JULY_1)
    fact_df = warehouse.read(FCT_DELIVERIES)
    assert rows(fact_df, "delivery_id", "courier_id") == [("d1", "c1"), ("d3", "c1")]
    assert rows(read_quarantine(warehouse), "source_table", "reason") == [
        ("deliveries", "bad_field")
    ]


@pytest.mark.parametrize(
    "start", ["yesterday", 5, None, "2024-07-01 00:00:00+02:00", "2024-08-01"]
)
def test_pagination_rejects_invalid_time_range(spark, start):
    with pytest.raises(ValueError):
        paginate_deliveries(spark.range(0), start, JULY_2)

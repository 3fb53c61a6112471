"""Tests for fetching from the courier service. The transport is mocked, so no server is needed."""

import json
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from dishledger.sources.pages import Feed, read_records
from dishledger.sources.service import CourierService, CourierServiceSource, http_get
from dishledger.sources.staging import COURIER_PAGES, COURIERS, DELIVERY_PAGES
from dishledger.sources.warehouse import Table, Transaction
from dishledger.streaming.feed import FeedIngestStream
from tests.builders import trip
from tests.comparing import rows

# The URL and API key are dummy test values.
URL = "https://couriers.invalid/v1"
HEADERS = {"X-API-KEY": "made-up-key"}

DAY = datetime(2024, 7, 1)
# More than a page of deliveries share one timestamp. The last delivery is at the next midnight.
TIMESTAMPS = [DAY + timedelta(minutes=7 * n) for n in range(90)] + [
    DAY.replace(hour=12)
] * 120
TRIPS = [
    trip(f"d{n:03}", str(time))
    for n, time in enumerate([*TIMESTAMPS, DAY + timedelta(days=1)])
]
ROSTER = [{"_id": f"c{n:03}", "name": "Kim"} for n in range(130)]


def connect_fake_service(
    spark, headers=HEADERS, failures=0, heeds_offset=True, couriers=ROSTER, city_id=0
):
    """Connect to a fake service that fails each request `failures` times before succeeding."""
    deliveries = TRIPS
    accepted_headers = HEADERS
    attempts = {}

    def fake_transport(url, sent_headers):
        attempts[url] = attempts.get(url, 0) + 1
        if sent_headers != accepted_headers:
            return 401, ""
        if attempts[url] <= failures:
            return (503, "[]") if attempts[url] == 1 else (200, '[{"cut')
        query = dict(parse_qsl(urlsplit(url).query))
        records = couriers
        if urlsplit(url).path == "/v1/deliveries":
            records = [
                record
                for record in deliveries
                if query["from"] <= record["order_ts"] <= query["to"]
            ]
        offset = int(query.get("offset", 0)) if heeds_offset else 0
        return 200, json.dumps(records[offset : offset + int(query["limit"])])

    class FakeServiceSource(CourierServiceSource):
        transport = staticmethod(fake_transport)

        @classmethod
        def name(cls):
            return f"service_of_city_{city_id}"

    options = {
        "slice_minutes": 720,
        "stripes": 3,
        "pause_seconds": 0,
        "city_id": city_id,
    }
    return CourierService(spark, URL, headers, FakeServiceSource, **options)


def test_listing_is_read_from_offset_across_partitions(spark):
    responses = connect_fake_service(spark).listing("couriers", offset=45)
    assert responses.rdd.getNumPartitions() == 3
    records = read_records(Feed(responses).pages, COURIERS)
    assert rows(records, "document_id") == [(record["_id"],) for record in ROSTER[45:]]


@pytest.mark.parametrize(
    ("trouble", "message"),
    [
        ({"headers": {}}, "failed: status 401"),
        ({"failures": 9}, "failed: JSONDecodeError"),
        ({"heeds_offset": False}, "no progress"),
    ],
)
def test_persistent_error_fails_the_job(spark, trouble, message):
    with pytest.raises(Exception, match=message):
        connect_fake_service(spark, **trouble).listing("couriers").collect()


def test_default_transport_sends_headers_and_returns_status(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_header("X-api-key") != HEADERS["X-API-KEY"]:
            raise HTTPError(request.full_url, 403, "Forbidden", {}, None)
        return nullcontext(SimpleNamespace(status=200, read='["Юля"]'.encode))

    monkeypatch.setattr("dishledger.sources.service.urlopen", fake_urlopen)
    assert http_get(URL, HEADERS) == (200, '["Юля"]')
    assert http_get(URL, {}) == (403, "")


def test_credentials_are_not_exposed_in_query_plan(spark):
    plan = (
        connect_fake_service(spark).listing("couriers")._jdf.queryExecution().toString()
    )
    assert HEADERS["X-API-KEY"] not in plan


def test_stream_resumes_from_checkpoint(spark, warehouse):
    job = FeedIngestStream()
    service = connect_fake_service(spark)
    for hours, expected in ((6, 52), (24, len(TRIPS))):
        stream = service.follow_deliveries(DAY, DAY + timedelta(hours=hours))
        assert job.drain(warehouse, {job.inputs[0]: stream}).count() == expected


@pytest.fixture
def cities(spark):
    """Return three city services sharing a source class, each with one courier and one delivery."""
    records_by_host = {f"city{n}.invalid": (TRIPS[n + 1], ROSTER[n]) for n in range(3)}

    def fake_transport(url, _):
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(urlsplit(url).query))
        delivery, courier = records_by_host[parsed_url.netloc]
        if parsed_url.path == "/couriers":
            return 200, json.dumps([courier][int(query["offset"]) :])
        in_range = query["from"] <= delivery["order_ts"] <= query["to"]
        return 200, json.dumps([delivery] if in_range else [])

    class SharedSource(CourierServiceSource):
        transport = staticmethod(fake_transport)

    options = {"slice_minutes": 1440, "stripes": 1}
    return [
        CourierService(
            spark, f"https://{host}", HEADERS, SharedSource, city_id=city_id, **options
        )
        for city_id, host in enumerate(records_by_host)
    ]


@pytest.fixture
def fetch_plans(monkeypatch):
    """Return a list that captures the query plan of every write to a response log."""
    plans, original_append = [], Transaction.append

    def spy_append(transaction, table, df, *args, **kwargs):
        if table.name in (DELIVERY_PAGES.name, COURIER_PAGES.name):
            plans.append(df._jdf.queryExecution().toString())
        return original_append(transaction, table, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "append", spy_append)
    return plans

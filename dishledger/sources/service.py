"""Spark data source for the courier service's REST API. Requests run on the executors.

It produces a response log with one row per page, in the schema that `sources.pages` expects.

    GET <url>/deliveries?sort_field=date&sort_direction=asc&from=..&to=..&limit=..
    GET <url>/couriers?sort_field=_id&sort_direction=asc&limit=..&offset=..

This module imports nothing from the library and is pickled by value, so the library does not need
to be installed on the executors.
"""

from __future__ import annotations

import json
import sys
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from http.client import HTTPException
from itertools import count, groupby, islice
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and headers, and returns the HTTP status and response body.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]

# The service's page sizes and sort fields.
PAGE_SIZES = {"deliveries": 50, "couriers": 20}
SORT_FIELDS = {"deliveries": "date", "couriers": "_id"}

_RETRIED_STATUSES = (408, 429, 500, 502, 503, 504)
_TIMEOUT_SECONDS = 60
_MAX_IDENTICAL_PAGES = 10
_EPOCH = datetime(1970, 1, 1)


class ServiceError(RuntimeError):
    """Raised when a request is rejected, retries are exhausted or pagination stalls."""


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int, str]:
    """Send a GET request and return the status and body. This is the default transport."""
    try:
        with urlopen(
            Request(url, headers=dict(headers)), timeout=_TIMEOUT_SECONDS
        ) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, ""


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _format_timestamp(ts: datetime) -> str:
    return ts.isoformat(sep=" ", timespec="seconds")


@dataclass(frozen=True)
class _Endpoint:
    """The API endpoint for one feed in one city."""

    transport: Transport
    options: Mapping[str, str]

    @property
    def page_size(self) -> int:
        return int(self.options.get("limit", PAGE_SIZES[self.options["feed"]]))

    def fetch(self, page_params: Mapping[str, object]) -> tuple[str, list]:
        """Fetch a page's body and records, retrying transient errors with exponential backoff."""
        feed = self.options["feed"]
        query = {
            "sort_field": SORT_FIELDS[feed],
            "sort_direction": "asc",
            "limit": self.page_size,
        }
        query |= page_params
        url = f"{self.options['url'].rstrip('/')}/{feed}?{urlencode(query, quote_via=quote)}"
        headers = json.loads(self.options.get("secret_headers", "{}"))
        for attempt in range(1 + int(self.options.get("retries", 3))):
            time.sleep(float(self.options.get("pause_seconds", 1)) * (2**attempt - 1))
            try:
                status, body = self.transport(url, headers)
                records = json.loads(body) if status == 200 else None
            except (OSError, HTTPException, ValueError) as error:
                last_error = repr(error)
                continue
            if isinstance(records, list):
                return body, records
            last_error = "the body is no array" if status == 200 else f"status {status}"
            if status != 200 and status not in _RETRIED_STATUSES:
                break
        raise ServiceError(f"GET {url} failed: {last_error}")

    def log_row(
        self, pull_id: int, page_no: int, body: str, *time_range: datetime | None
    ) -> tuple:
        city_id = int(self.options.get("city_id", 0))
        return pull_id, city_id, page_no, *time_range, _utc_now(), 200, body


@dataclass
class _TimeSlice(InputPartition):
    """A partition covering one pull of the deliveries ordered within a time range."""

    start: datetime
    end: datetime

    def pages(self, endpoint: _Endpoint) -> Iterator[tuple]:
        """Paginate by timestamp, starting each page at the last second seen so no record is lost.

        Staging deduplicates the overlap. An offset is sent only when one second fills a whole page.
        """
        pull_id = _make_pull_id(endpoint, self.start)
        cursor, offset = self.start, 0
        for page_no in count():
            params = {
                "from": _format_timestamp(cursor),
                "to": _format_timestamp(self.end),
            }
            body, records = endpoint.fetch(
                params | {"offset": offset} if offset else params
            )
            yield endpoint.log_row(pull_id, page_no, body, cursor, self.end)
            if not records:
                return
            if (latest_ts := max(map(_parse_order_ts, records))) > cursor:
                cursor, offset = latest_ts, 0
            elif len(records) < endpoint.page_size:
                cursor, offset = cursor + timedelta(seconds=1), 0
            else:
                offset += len(records)


@dataclass
class _PageStripe(InputPartition):
    """A partition covering every `step`-th page of an offset-paginated pull of unknown length."""

    started: datetime
    first_page: int
    step: int

    def pages(self, endpoint: _Endpoint) -> Iterator[tuple]:
        """Paginate by offset until an empty page is returned."""
        base_offset = int(endpoint.options.get("offset", 0))
        for page_no in count(self.first_page, self.step):
            body, records = endpoint.fetch(
                {"offset": base_offset + page_no * endpoint.page_size}
            )
            yield endpoint.log_row(
                _make_pull_id(endpoint, self.started), page_no, body, None, None
            )
            if not records:
                return


def _make_pull_id(endpoint: _Endpoint, ts: datetime) -> int:
    """Build a time-ordered pull ID, unique for up to a million cities and stable across retries."""
    epoch_seconds = (ts - _EPOCH) // timedelta(seconds=1)
    return epoch_seconds * 1_000_000 + int(endpoint.options.get("city_id", 0))


def _parse_order_ts(record: object) -> datetime:
    try:
        return datetime.fromisoformat(record["order_ts"]).replace(
            microsecond=0, tzinfo=None
        )
    except (KeyError, TypeError, ValueError):
        return datetime.min


def _split_time_range(
    options: Mapping[str, str], start: str, end: str
) -> list[_TimeSlice]:
    start_ts = datetime.fromisoformat(start)
    end_ts = datetime.fromisoformat(end)
    interval = timedelta(minutes=int(options.get("slice_minutes", 60)))
    slice_starts = [
        start_ts + n * interval for n in range(-((start_ts - end_ts) // interval))
    ]
    return [_TimeSlice(ts, min(ts + interval, end_ts)) for ts in slice_starts]


def _read(
    partition: _TimeSlice | _PageStripe | None, endpoint: _Endpoint
) -> Iterator[tuple]:
    """Yield a partition's response log rows.

    Fails after too many identical pages, to avoid an infinite loop if the service ignores offsets.
    """
    rows = () if partition is None else partition.pages(endpoint)
    for _, identical_pages in groupby(rows, key=lambda row: row[-1]):
        yield from islice(identical_pages, _MAX_IDENTICAL_PAGES)
        if next(identical_pages, None):
            raise ServiceError(
                "Paging makes no progress: the service keeps sending the same page"
            )


@dataclass
class _FetchPartition(InputPartition):
    """The input split and endpoint options for one task."""

    options: Mapping[str, str]
    part: _TimeSlice | _PageStripe


def _plan_splits(
    options: Mapping[str, str], now: datetime
) -> list[_TimeSlice] | list[_PageStripe]:
    if "from" in options:
        return _split_time_range(
            options, options["from"], options.get("to", _format_timestamp(now))
        )
    num_stripes = int(options.get("stripes", 8))
    return [
        _PageStripe(now, first_page, num_stripes) for first_page in range(num_stripes)
    ]


@dataclass
class _BatchReader(DataSourceReader):
    transport: Transport
    requests: list[Mapping[str, str]]

    def partitions(self) -> list[InputPartition]:
        now = _utc_now()
        return [
            _FetchPartition(options, split)
            for options in self.requests
            for split in _plan_splits(options, now)
        ]

    def read(self, partition: _FetchPartition | None) -> Iterator[tuple]:
        if partition is None:
            return iter(())
        return _read(partition.part, _Endpoint(self.transport, partition.options))


@dataclass
class _StreamReader(DataSourceStreamReader):
    """Stream reader that lags real time by `delay_minutes` so deliveries have been rated."""

    endpoint: _Endpoint

    def initialOffset(self) -> dict:
        return {"next_load_ts": self.endpoint.options["from"]}

    def latestOffset(self) -> dict:
        options = self.endpoint.options
        cutoff = _format_timestamp(
            _utc_now() - timedelta(minutes=int(options.get("delay_minutes", 180)))
        )
        return {
            "next_load_ts": max(options["from"], min(cutoff, options.get("to", cutoff)))
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return _split_time_range(
            self.endpoint.options, start["next_load_ts"], end["next_load_ts"]
        )

    def read(self, partition: _TimeSlice | None) -> Iterator[tuple]:
        return _read(partition, self.endpoint)


class CourierServiceSource(DataSource):
    """The data source used by `CourierService`. Subclasses may override the transport."""

    transport: Transport = staticmethod(http_get)

    def schema(self) -> str:
        """Return the response log schema."""
        return """pull_id bigint, city_id bigint, page_no int, from_ts timestamp_ntz,
            to_ts timestamp_ntz, fetched_at timestamp_ntz, http_status int, body string"""

    def reader(self, schema: object) -> DataSourceReader:
        """Create a batch reader that paginates by timestamp if `from` is set, otherwise by offset.

        `secret_requests` is a JSON list of per-endpoint options, for reading several in one scan.
        """
        requests = json.loads(self.options.get("secret_requests", "[]"))
        return _BatchReader(self.transport, requests or [dict(self.options)])

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        """Create a stream reader whose timestamp offset is stored in the stream's checkpoint."""
        return _StreamReader(_Endpoint(self.transport, dict(self.options)))


class CourierService:
    """API client for one city. `headers` carry the credentials, which Spark redacts.

    Supported `options` are `city_id`, `limit`, `retries`, `pause_seconds`, `slice_minutes` (time
    range per task), `stripes` (number of tasks for offset pagination) and `delay_minutes`. Every
    action on a returned DataFrame calls the API again, so materialize the log before reusing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        headers: Mapping[str, str] | None = None,
        source: type[CourierServiceSource] = CourierServiceSource,
        **options: object,
    ):
        spark.dataSource.register(source)
        self._spark = spark
        self._format = source.name()
        self._options = {
            "url": url,
            "secret_headers": json.dumps(dict(headers or {})),
            **options,
        }

    @property
    def city_id(self) -> int:
        """The city ID recorded in the response log."""
        return int(self._options.get("city_id", 0))

    def deliveries(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Return the response log for deliveries ordered from `start` to `end` (default: now)."""
        return self._spark.read.load(format=self._format, **self._by_time(start, end))

    def follow_deliveries(
        self, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Return the same response log as `deliveries`, as a streaming DataFrame."""
        return self._spark.readStream.load(
            format=self._format, **self._by_time(start, end)
        )

    def listing(self, feed: str, offset: int = 0) -> DataFrame:
        """Return the response log for the sorted `couriers` or `deliveries` feed from `offset`."""
        return self._spark.read.load(
            format=self._format, feed=feed, offset=offset, **self._options
        )

    @classmethod
    def deliveries_of(
        cls, start_times: Mapping[CourierService, datetime], end: datetime | None = None
    ) -> DataFrame:
        """Read `deliveries` for multiple cities, each from its own start time."""
        return cls._together(
            {svc: svc._by_time(start, end) for svc, start in start_times.items()}
        )

    @classmethod
    def listings_of(cls, feed: str, offsets: Mapping[CourierService, int]) -> DataFrame:
        """Read the `listing` for multiple cities, each from its own offset."""
        return cls._together(
            {
                svc: {**svc._options, "feed": feed, "offset": offset}
                for svc, offset in offsets.items()
            }
        )

    @staticmethod
    def _together(requests: Mapping[CourierService, Mapping[str, object]]) -> DataFrame:
        """Batch requests into one scan per source type so the plan does not grow with each city."""
        by_source = defaultdict(list)
        for service, options in requests.items():
            normalized_options = {
                name.lower(): str(value) for name, value in options.items()
            }
            by_source[service._spark, service._format].append(normalized_options)
        scans = [
            spark.read.load(format=source, secret_requests=json.dumps(source_requests))
            for (spark, source), source_requests in by_source.items()
        ]
        return reduce(lambda left, right: left.union(right), scans)

    def _by_time(self, start: datetime, end: datetime | None) -> dict[str, object]:
        bounds = {"from": start} if end is None else {"from": start, "to": end}
        formatted_bounds = {name: _format_timestamp(ts) for name, ts in bounds.items()}
        return {**self._options, "feed": "deliveries", **formatted_bounds}

"""Tests for exports and rewritten staging tables, verified by reading the files without Spark."""

import json
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from dishledger.model.star import StagedStarSchema
from dishledger.model.tables import SETTLEMENT_MEASURES
from dishledger.plans import exports, housekeeping, ingest
from dishledger.queries import plain_sql
from dishledger.sources.pages import Feed
from dishledger.sources.staging import COURIER_PAGES, DELIVERIES, EVENTS, Staging
from tests import builders as make
from tests.comparing import rows, run_sql


@pytest.fixture
def staging(spark, messy_dir):
    return Staging.in_folder(spark, messy_dir)


def read_table_lines(warehouse, table):
    paths = [
        path
        for folder in warehouse.folders(table)
        for path in Path(folder).glob("*.json")
    ]
    return [
        line for path in paths for line in path.read_text("utf-8").split("\n") if line
    ]


def test_exported_statements_match_settlement_report(warehouse, staging, messy_dir):
    exports.export_statements(warehouse, StagedStarSchema(staging))
    exported_rows = exports.read_statements(warehouse).collect()
    lines = read_table_lines(warehouse, exports.STATEMENTS)
    assert sorted(row.document for row in exported_rows) == sorted(lines)

    actual = {}
    for row in exported_rows:
        statement = json.loads(row.document, parse_float=Decimal)
        days = statement.pop("days")
        dates = [day["settlement_date"] for day in days]
        rewards = [day["restaurant_reward_sum"] for day in days]
        non_null_rewards = [reward for reward in rewards if reward is not None]
        assert (
            statement == {name: row[name] for name in statement} and len(statement) == 3
        )
        assert dates == sorted(dates) and {date[:7] for date in dates} == {
            row.statement_month
        }
        assert (row.day_count, row.null_reward_days) == (len(days), rewards.count(None))
        assert (str(row.first_date), str(row.last_date)) == (dates[0], dates[-1])
        assert row.reward_sum == (sum(non_null_rewards) if non_null_rewards else None)
        assert "\\u" not in row.document
        for day in days:
            actual[
                row.restaurant_id, row.restaurant_name, day.pop("settlement_date")
            ] = day

    assert actual == {
        (day["restaurant_id"], day["restaurant_name"], str(day["settlement_date"])): {
            name: day[name] for name in SETTLEMENT_MEASURES
        }
        for day in run_sql(
            plain_sql.statement("settlement_report"), messy_dir
        ).to_pylist()
    }


def test_flat_export_overwrites_only_affected_month_partitions(warehouse, staging):
    star = StagedStarSchema(staging)
    all_rows = rows(exports.export_flat_sales(warehouse, star))
    before = set(warehouse.folders(exports.FLAT_SALES))
    star.sales = star.sales.filter("month(ts) = 5")
    assert rows(exports.export_flat_sales(warehouse, star)) == all_rows
    (overwritten_partition,) = before - set(warehouse.folders(exports.FLAT_SALES))
    assert overwritten_partition.endswith("month=2024-05")

    manifest_entries = (
        Path(exports.get_manifest_path(warehouse, exports.FLAT_SALES))
        .read_text()
        .splitlines()
    )
    counts = [
        pq.read_metadata(urlsplit(path).path).num_rows for path in manifest_entries
    ]
    assert sum(counts) == len(all_rows)


def test_roster_round_trips_through_exported_pages(warehouse, staging, stage):
    def read_roster(inputs):
        return ingest.build_roster(
            ingest.validate_roster_records(Feed(inputs.raw(COURIER_PAGES)))
        )

    exports.export_roster_pages(warehouse, read_roster(staging), page_size=4)
    lines = read_table_lines(warehouse, exports.ROSTER_PAGES)
    assert "🍕" in "".join(lines) and "\\u" not in "".join(lines)
    responses = []
    for page in map(json.loads, lines):
        city = page["city_id"]
        page_no = page["page_offset"] // 4
        responses.append(
            make.make_response(COURIER_PAGES, city, page_no, page["records"], city=city)
        )
    columns = ("city_id", "courier_id", "courier_name")
    assert rows(read_roster(stage(*responses)), *columns) == rows(
        read_roster(staging), *columns
    )


def test_compaction_sorts_each_file_and_is_idempotent(spark, warehouse, data_root):
    table = housekeeping.COMPACTED_EVENTS
    events = Staging.in_folder(spark, data_root / "sf0.001")
    housekeeping.compact_events(warehouse, events.raw(EVENTS))
    for folder in warehouse.folders(table):
        (path,) = Path(folder).glob("*.parquet")
        times = pq.ParquetFile(path).read()["event_ts"].drop_null().to_pylist()
        assert times == sorted(times) and all(
            folder.endswith(str(time.date())) for time in times
        )

    compacted_df = warehouse.read(table).select(*events.raw(EVENTS).columns)
    assert set(rows(compacted_df)) < set(rows(events.raw(EVENTS)))
    summary_df = housekeeping.compact_events(warehouse, compacted_df)
    assert summary_df.filter("rows_in != rows_out").isEmpty()
    assert rows(warehouse.read(table), *compacted_df.columns) == rows(compacted_df)


def test_invalid_value_rejects_only_its_own_batch(warehouse, stage):
    first_ts = "2024-04-01 00:10:00"
    second_ts = "2024-04-02 00:10:00"
    invalid_batch = make.make_delivery("d1", first_ts), make.make_delivery(
        "d2", first_ts, rate=4.5
    )
    staging = stage(
        *invalid_batch,
        make.make_delivery("d3", second_ts, rate="4"),
        make.make_delivery(None, second_ts)
    )
    for _ in range(2):
        summary_df = housekeeping.load_batches_atomically(warehouse, staging)
        assert rows(summary_df, "accepted", "rows_written") == [(False, 0), (True, 2)]
    accepted_df = warehouse.read(housekeeping.get_accepted_table(DELIVERIES))
    assert rows(accepted_df, "delivery_id", "rate") == [(None, 5), ("d3", 4)]

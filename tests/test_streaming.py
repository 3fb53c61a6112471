"""Tests for streaming jobs under restarts, replays and out-of-order data."""

from datetime import date
from itertools import count, product
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dishledger.plans.drills import FaultInjectingWarehouse
from dishledger.queries import plain_sql
from dishledger.reports.warehouse_health import count_rejected_rows
from dishledger.sources.staging import DELIVERY_PAGES
from dishledger.sources.typed import read_quarantine
from dishledger.sources.warehouse import Warehouse
from dishledger.sources.writes import get_rejects_table
from dishledger.streaming import star
from dishledger.streaming.delivery_match import DeliveryMatchStream
from dishledger.streaming.feed import DELIVERY_STATES, FeedIngestStream
from dishledger.streaming.hourly_sales import HourlySalesStream
from dishledger.streaming.payouts import LedgerStream, SettlementStream, UsersStream
from dishledger.streaming.runner import read_parquet_stream, replay_as_streams
from dishledger.streaming.shifts import ShiftsStream
from dishledger.streaming.stuck_orders import StuckOrdersStream
from tests import builders as make
from tests.builders import parse_ts, make_sale_line
from tests.comparing import assert_same_rows, rows, run_sql
from tests.messy import generate_messy_rows


class StreamingHarness:
    """Run a job on files in landing directories, restarting from persisted state on each drain."""

    def __init__(self, spark, base_dir, job):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.root = base_dir / "warehouse"
        self.numbers = count()

    def warehouse(self):
        return Warehouse(self.spark, self.root)

    def deliver(self, *input_rows, warehouse=None):
        filename = f"{next(self.numbers)}.parquet"
        streams = {}
        for table in self.job.inputs:
            if input_rows:
                make.write_table(self.folder / table.name / filename, table, input_rows)
            streams[table] = read_parquet_stream(
                self.spark, table, str(self.folder / table.name)
            )
        self.job.start(warehouse or self.warehouse(), streams).awaitTermination()

    def drain(self, *input_rows, warehouse=None):
        self.deliver(*input_rows, warehouse=warehouse)
        return rows(self.job.result(self.warehouse()))


class CrashAfterPublishJob(Warehouse):
    def publish(self, txn):
        super().publish(txn)
        raise RuntimeError("stopped before the checkpoint")


@pytest.fixture
def landing(spark, tmp_path):
    return lambda job: StreamingHarness(spark, tmp_path, job)


def hour(hour_of_day):
    return f"2024-04-01 {hour_of_day:02}:00:00"


def test_sales_are_buffered_until_dimensions_arrive_and_restated_by_late_data(
    spark, landing
):
    harness = landing(SettlementStream())
    sale = make.make_event("o1", hour(10), make_sale_line("p1", 100, paid=5))
    assert harness.drain(make.order("o1", hour(10)), sale) == []
    assert harness.drain(make.user("u1"), make.restaurant("r1", {"p1": 1})) == [
        ("r1", date(2024, 4, 1), 1, 100, 5, 0, 25, 70)
    ]

    harness.job.compact(harness.warehouse())
    late_rows = [
        make.order("o1", "2024-03-31 23:00:00"),
        make.make_event("o1", hour(9), make_sale_line("p1", None)),
    ]
    with pytest.raises(StreamingQueryException):
        harness.drain(
            sale, *late_rows, warehouse=CrashAfterPublishJob(spark, harness.root)
        )
    assert harness.drain() == [("r1", date(2024, 3, 31), 1, None, 0, 0, None, None)]


def test_late_arriving_product_matches_sale_lines_from_earlier_months(landing):
    harness = landing(SettlementStream())
    sale = make.make_event(
        "o1", "2024-02-29 23:00:00", make_sale_line("p1", 100), make_sale_line("p2", 40)
    )
    harness.drain(make.user("u1"), make.restaurant("r1", {"p1": 1}), sale)
    harness.drain(make.order("o1", hour(10)))
    actual = harness.drain(make.restaurant("r2", {"p1": 1, "p2": 1}))
    assert [(row[0], row[2], row[3]) for row in actual] == [
        ("r1", 1, 100),
        ("r2", 1, 140),
    ]


def test_unresolvable_rows_are_rejected_once(landing):
    harness = landing(SettlementStream())
    invalid_orders = [make.order(None, hour(1)), make.order("o1", hour(1), by=None)]
    invalid_orders.append(make.order("o2", None, loaded=hour(1)))
    harness.drain(
        *invalid_orders, make.order("o3", hour(1)), make.restaurant("r1", {None: 1})
    )
    harness.drain(make.make_event("o1", hour(2), make_sale_line("p1", 1)))
    state = harness.warehouse()
    assert rows(
        state.read(star.PENDING_ORDER_DEPENDENCIES), "order_key", "awaited"
    ) == [("o3", "u1")]
    assert state.read(star.PENDING_MENU_ENTRIES).isEmpty()
    assert rows(count_rejected_rows(state)) == [
        *[("dm_orders", reason, 1) for reason in ("no_key", "no_time", "unknown_user")],
        ("dm_products", "no_key", 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        SettlementStream,
        LedgerStream,
        HourlySalesStream,
        DeliveryMatchStream,
        ShiftsStream,
    ],
)
def test_rows_read_per_batch_stay_stable_with_10x_history(spark, tmp_path, opened, job):
    def generate_month_rows(month, key_prefix):
        for i in range(20):
            key = f"{key_prefix}-{month}-{i}"
            timestamp = f"2024-{month:02}-09 {i:02}:00:00"
            yield from (
                make.order(key, timestamp),
                make.make_event(key, timestamp, make_sale_line("p1", 1)),
            )
            yield make.make_delivery(key, timestamp, key)

    def count_rows_read(num_months):
        harness = StreamingHarness(spark, tmp_path / f"{num_months}-months", job())
        dimension_rows = [
            make.user("u1"),
            make.restaurant("r1", {"p1": 1}),
            make.courier("c1"),
        ]
        harness.deliver(
            *dimension_rows,
            *[
                row
                for n in range(num_months)
                for row in generate_month_rows(10 - n, "old")
            ],
        )
        opened.clear()
        harness.deliver(
            *generate_month_rows(10, "new"), *generate_month_rows(10, "old")
        )
        files = [
            path for directory in opened for path in Path(directory).glob("*.parquet")
        ]
        return sum(pq.read_metadata(path).num_rows for path in files)

    assert 0 < count_rows_read(10) < 1.1 * count_rows_read(1)


def test_late_cancellation_retracts_pay_and_recomputes_rating_tier(landing):
    harness = landing(LedgerStream())
    dimension_rows = [
        make.user("u1"),
        make.restaurant("r1", {"p1": 1}),
        make.courier("c1"),
    ]
    orders = [make.order("o1", hour(10)), make.order("o2", hour(11))]
    deliveries = [
        make.make_delivery("d1", hour(9), "o1", rate=5),
        make.make_delivery("d2", hour(9), "o2", rate=2),
    ]
    ledger = harness.drain(*dimension_rows, *orders, *deliveries)
    assert ledger == [("c1", 2024, 4, 2, None, 3.5, None, 100, 0, 100)]
    late_rows = [
        make.order("o2", hour(8), "CANCELLED"),
        make.make_event("o1", hour(10), make_sale_line("p1", 3000)),
    ]
    assert harness.drain(*late_rows) == [
        ("c1", 2024, 4, 1, 3000, 5.0, 750, 300, 0, 300)
    ]


def test_batch_is_replayed_after_failure_before_publish(spark, landing):
    harness = landing(UsersStream())
    # The second payload is intentionally malformed.
    input_rows = make.user("u1", "New", hour(10)), make.with_overrides(
        make.user("u2"), object_value="{"
    )
    with pytest.raises(StreamingQueryException):
        harness.drain(
            *input_rows,
            warehouse=FaultInjectingWarehouse(spark, harness.root, star.USERS.table),
        )
    users = harness.drain(make.user("u1", "Old", hour(9)))
    assert users == [("u1", "New", "u1-login", parse_ts(hour(10)))]
    assert rows(read_quarantine(harness.warehouse()), "payload") == [("{",)]

    with pytest.raises(ValueError, match="another job"):
        ShiftsStream().drain(harness.warehouse(), {})


def test_missing_checkpoint_raises(spark, landing, tmp_path):
    harness = landing(UsersStream())
    harness.drain(make.user("u1"))
    copy_dir = copytree(
        harness.root, tmp_path / "copy", ignore=ignore_patterns("_checkpoint")
    )
    with pytest.raises(ValueError, match="_checkpoint is missing"):
        harness.job.drain(Warehouse(spark, copy_dir), {})


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (LedgerStream(), "stream_courier_ledger"),
        (ShiftsStream(), "stream_courier_shifts"),
    ],
    ids=["ledger", "shifts"],
)
def test_result_is_independent_of_batch_boundaries_and_compaction(
    spark, warehouse, tmp_path, monkeypatch, job, query
):
    monkeypatch.setattr("dishledger.streaming.runner._BATCHES_PER_COMPACTION", 2)
    input_rows = generate_messy_rows(seed=2)
    for table, part in product(job.inputs, range(4)):
        path = tmp_path / "parts" / f"{table.name}.parquet" / f"{part}.parquet"
        make.write_table(path, table, input_rows[part::4])
    actual_df = job.drain(
        warehouse, replay_as_streams(spark, job.inputs, tmp_path / "parts", batches=4)
    )

    assert warehouse.cursor(job.name)["batch_id"] == 3
    full_input_dir = make.write_inputs(tmp_path / "whole", input_rows)
    assert_same_rows(
        actual_df.toArrow(), run_sql(plain_sql.statement(query), full_input_dir)
    )


def test_late_records_merge_and_split_shifts(landing):
    harness = landing(ShiftsStream())

    def drain_shifts(*input_rows):
        return [
            (start.hour, end.hour, n)
            for _, start, end, n, _, _ in harness.drain(*input_rows)
        ]

    separate_shifts = [(1, 1, 1), (8, 8, 1), (12, 12, 1)]
    assert (
        drain_shifts(*[make.make_delivery(f"d{n}", hour(n)) for n in (1, 8, 12)])
        == separate_shifts
    )
    assert drain_shifts(make.make_delivery("link", hour(10), loaded=hour(23))) == [
        (1, 1, 1),
        (8, 12, 3),
    ]
    harness.job.compact(harness.warehouse())
    assert (
        drain_shifts(make.make_delivery("link", hour(10), by=None, loaded=hour(22)))
        == separate_shifts
    )


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_row(
    spark, landing
):
    harness = landing(StuckOrdersStream())
    assert (
        harness.drain(make.order("o1", hour(8), "OPEN"), make.order("o2", hour(10)))
        == []
    )
    with pytest.raises(StreamingQueryException):
        failing_warehouse = CrashAfterPublishJob(spark, harness.root)
        harness.drain(
            make.order("o3", hour(11), "unheard of"), warehouse=failing_warehouse
        )
    assert harness.drain() == [("o1", parse_ts(hour(8)), None, "still_open")]
    assert harness.drain(
        make.order("o1", hour(10)), make.order("o2", hour(7), "OPEN")
    ) == [("o2", parse_ts(hour(7)), parse_ts(hour(10)), "finished_late")]


def test_event_is_reassigned_to_hour_of_earliest_duplicate(landing):
    harness = landing(HourlySalesStream())
    harness.drain(
        make.make_event(
            "o1", hour(9), make_sale_line("p1", 7), loaded=hour(20), event_id=1
        )
    )
    earliest_event = make.make_event(
        "o1",
        hour(8),
        make_sale_line("p1", 5, 2),
        make_sale_line("p1", None),
        event_id=1,
    )
    assert harness.drain(earliest_event, earliest_event) == [
        (parse_ts(hour(8)), 1, 2, 10, 0, 0)
    ]


def test_earlier_order_close_time_can_retract_delivery_match(landing):
    harness = landing(DeliveryMatchStream())
    assert harness.drain(make.make_delivery("d1", hour(9))) == []
    assert harness.drain(make.order("o1", hour(9))) == [
        ("o1", parse_ts(hour(9)), 1, parse_ts(hour(9)), True)
    ]
    assert harness.drain(make.order("o1", hour(8))) == [
        ("o1", parse_ts(hour(8)), 0, None, False)
    ]


def test_feed_ingest_deduplicates_states_and_stages_revisions(landing):
    harness = landing(FeedIngestStream())
    record = make.trip("d1", hour(9), by=None)
    error_response = make.make_response(DELIVERY_PAGES, 1, 1, [record], status=503)
    harness.drain(
        make.make_response(DELIVERY_PAGES, 1, 0, [record, make.trip("d2", None)]),
        error_response,
    )
    second_pull_records = [{**record, "rate": "5"}, {**record, "tip_sum": 9}]
    assert [
        row[-2:]
        for row in harness.drain(
            make.make_response(DELIVERY_PAGES, 2, 0, second_pull_records)
        )
    ] == [
        (5, 0),
        (5, 9),
    ]
    for table, reason in ((DELIVERY_PAGES, "http_error"), (DELIVERY_STATES, "no_time")):
        assert rows(
            harness.warehouse().read(get_rejects_table(table.name)), "reason"
        ) == [(reason,)]

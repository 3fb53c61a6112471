"""Tests for what an incremental load ingests, scans and writes."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from dishledger.model import tables
from dishledger.plans import daily, housekeeping, takeover
from dishledger.plans.intake import take_in
from dishledger.plans.layers import run_loads
from dishledger.reports.warehouse_health import count_rejected_rows
from dishledger.sources.staging import (
    COURIER_PAGES,
    DELIVERY_PAGES,
    SETTINGS,
    USERS,
    Staging,
)
from dishledger.sources.typed import typed_table
from dishledger.sources.writes import get_rejects_table
from tests import builders as make
from tests.builders import parse_ts, make_sale_line
from tests.comparing import rows

APRIL, MAY, JUNE = (f"2024-{month:02}-10 12:00:00" for month in (4, 5, 6))


def test_rows_with_equal_or_older_load_time_are_loaded_or_rejected(warehouse, stage):
    ingested_user = make.user("u1", time=APRIL, loaded=JUNE)
    run_loads(warehouse, stage(ingested_user), [tables.DM_USERS])
    with_late_rows = stage(
        ingested_user,
        make.user("same-batch", time=MAY, loaded=JUNE),
        make.user("older-batch", time=MAY, loaded=MAY),
        make.user("behind", loaded=APRIL),
    )
    for _ in range(2):
        run_loads(warehouse, with_late_rows, [tables.DM_USERS])
    users = rows(warehouse.read(tables.DM_USERS), "user_id")
    assert users == [("older-batch",), ("same-batch",), ("u1",)]
    assert rows(count_rejected_rows(warehouse)) == [("dm_users", "behind_cursor", 1)]
    assert warehouse.read(typed_table(USERS)).count() == 4


def test_skips_payloads_in_files_older_than_first_new_row(spark, warehouse, tmp_path):
    def write_staging_file(file_number, *load_times):
        path = tmp_path / f"{USERS.name}.parquet" / f"{file_number}.parquet"
        make.write_table(
            path, USERS, [make.user("u", loaded=time) for time in load_times]
        )
        os.utime(path, (file_number, file_number))
        return path

    old_path = write_staging_file(1, APRIL, JUNE)
    take_in(warehouse, Staging.in_folder(spark, tmp_path), USERS)
    # The old file's payloads are corrupted on purpose, so reading them would fail.
    payload_chunk = pq.read_metadata(old_path).row_group(0).column(2)
    with old_path.open("r+b") as file:
        file.seek(payload_chunk.dictionary_page_offset)
        file.write(b"\xff" * payload_chunk.total_compressed_size)
    os.utime(old_path, (1, 1))
    write_staging_file(2, MAY)
    assert take_in(warehouse, Staging.in_folder(spark, tmp_path), USERS).rows == 1


def test_all_unmatched_sale_lines_are_rejected(warehouse, stage):
    null_key_events = [
        make.make_event(None, APRIL, make_sale_line("p1", price))
        for price in (100, 200, 300)
    ]
    orphan_event = make.make_event(
        "o9", APRIL, make_sale_line("p1", 7), make_sale_line("p1", 8)
    )
    menus = [make.restaurant(key, {"p1": 1}) for key in ("r1", "r2")]
    run_loads(
        warehouse,
        stage(*null_key_events, orphan_event, orphan_event, *menus),
        [tables.FCT_PRODUCT_SALES],
    )
    rejects = rows(warehouse.read(get_rejects_table("fct_product_sales")), "record")
    assert sorted(json.loads(record)["price"] for (record,) in rejects) == [
        7,
        8,
        100,
        200,
        300,
    ]


def test_incremental_load_prunes_old_partitions_and_writes_only_changed_rows(
    warehouse, stage, opened
):
    history = [
        *map(make.user, ["u1", "u2", "u3"]),
        make.restaurant("r1", {"p1": 1, "p2": 2}),
    ]
    for time in (APRIL, MAY, JUNE, "2024-06-11 12:00:00"):
        history += [
            make.order(time, time),
            make.make_event(time, time, make_sale_line("p1", 1)),
        ]
    history += [
        make.user("u1", "Renamed", time),
        make.restaurant("r1", {"p1": 5}, time=time),
    ]
    staging = stage(*history)
    run_loads(warehouse, staging.before("2024-06-11"))
    previous_version = warehouse.version
    opened.clear()
    run_loads(warehouse, staging)

    assert any("dm_timestamps" in folder for folder in opened)
    assert not [folder for folder in opened if folder.endswith(("2024-04", "2024-05"))]
    for table, row_count in ((tables.DM_USERS, 3), (tables.DM_PRODUCTS, 2)):
        assert (
            warehouse.scan(table, lambda version, _: version > previous_version).count()
            == 1
        )
        assert warehouse.read(table).count() == row_count

    before = rows(daily.summary(warehouse)), rows(warehouse.read(tables.DM_USERS))
    april_partition = warehouse.folders(tables.FCT_PRODUCT_SALES)[0]
    housekeeping.compact_tables(warehouse)
    assert not any(run_loads(warehouse, staging).values())
    assert (
        rows(daily.summary(warehouse)),
        rows(warehouse.read(tables.DM_USERS)),
    ) == before
    assert len(warehouse.folders(tables.DM_USERS)) == 1
    sales_partitions = warehouse.folders(tables.FCT_PRODUCT_SALES)
    assert len(sales_partitions) == 3 and april_partition in sales_partitions


def test_rewound_cursor_loads_older_timestamps_on_next_run(warehouse, stage):
    staging = stage(
        make.order("o1", MAY),
        make.order("skipped", "2024-05-01 00:00:00", loaded=JUNE),
        make.order("backdated", APRIL, envelope=JUNE, loaded=JUNE),
    )
    snapshots = [staging.before(JUNE), staging, staging, staging]
    inserted = [
        run_loads(warehouse, snapshot, [tables.DM_TIMESTAMPS]) for snapshot in snapshots
    ]
    assert [run["dm_timestamps"] for run in inserted] == [1, 1, 1, 0]


def test_load_resumes_from_migrated_cursors_and_preserves_existing_ones(
    warehouse, stage
):
    staging = stage(
        make.user("loaded-elsewhere", time=APRIL),
        make.user("new", time=JUNE),
        make.make_setting("dm_users", MAY),
        make.make_setting("dm_couriers", MAY),
        make.make_setting("dm_orders"),
        make.make_setting("deliveries", settings=make.to_json({"next_load_ts": MAY})),
    )
    assert takeover.migrate_cursors(warehouse, staging.raw(SETTINGS)) == [
        "deliveries",
        "dm_users",
    ]
    run_loads(warehouse, staging, [tables.DM_USERS])
    assert rows(warehouse.read(tables.DM_USERS), "user_id") == [("new",)]
    assert rows(count_rejected_rows(warehouse)) == []

    assert takeover.migrate_cursors(warehouse, staging.raw(SETTINGS)) == []
    assert warehouse.cursor_time("dm_users") == parse_ts(JUNE)
    assert warehouse.cursor_time("deliveries", "next_load_ts") == parse_ts(MAY)

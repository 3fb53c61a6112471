"""Tests for committing warehouse tables and cursors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from dishledger.scratch import pin, new_temp_path, short_lived_scratch
from dishledger.session import in_parallel
from dishledger.sources.warehouse import Table, Warehouse
from dishledger.sources.writes import insert_new, merge_into
from tests.builders import parse_ts
from tests.comparing import rows

TOTALS_SCHEMA = "key int, amount int, month string"
TOTALS = Table("totals", TOTALS_SCHEMA, key=("key",), partition="month")


@pytest.fixture
def frame(spark):
    return lambda *data: spark.createDataFrame(list(data), TOTALS_SCHEMA)


def read_totals(state):
    return rows(state.read(TOTALS), "key", "amount")


def test_table_and_cursor_are_committed_atomically(spark, warehouse, frame):
    with warehouse.update() as txn:
        txn.append(TOTALS, frame((1, 10, "2024-04")))
        txn.save_cursor("totals", update_ts=parse_ts("2024-04-01 10:00:00.5"))
        assert read_totals(txn) == [(1, 10)]
        before_commit = Warehouse(spark, warehouse.root)
    after_commit = Warehouse(spark, warehouse.root)
    assert (read_totals(before_commit), before_commit.cursor_time("totals")) == (
        [],
        None,
    )
    assert (read_totals(after_commit), after_commit.cursor_time("totals")) == (
        [(1, 10)],
        parse_ts("2024-04-01 10:00:00.5"),
    )


def test_failed_write_preserves_committed_data(spark, warehouse, frame):
    warehouse.store(TOTALS, frame((1, 10, "2024-04")))
    failing_df = frame((2, 0, "2024-04")).selectExpr(
        "key", "raise_error('boom') as amount", "month"
    )
    with pytest.raises(Exception, match="boom"):
        warehouse.store(TOTALS, failing_df)
    assert read_totals(Warehouse(spark, warehouse.root)) == [(1, 10)]


def test_merge_rewrites_only_affected_partitions(warehouse, frame):
    warehouse.store(
        TOTALS, frame((1, 10, "2024-04"), (2, 20, "2024-05"), (3, 30, "2024-05"))
    )
    before_merge = warehouse.snapshot()
    with warehouse.update() as txn:
        write_result = merge_into(txn, TOTALS, frame((2, 1, "2024-05")), add=["amount"])
    april_dir, may_dir = before_merge.folders(TOTALS)
    assert april_dir in warehouse.folders(TOTALS) and may_dir not in warehouse.folders(
        TOTALS
    )
    assert (write_result.rows, read_totals(warehouse)) == (
        1,
        [(1, 10), (2, 21), (3, 30)],
    )
    assert read_totals(before_merge) == [(1, 10), (2, 20), (3, 30)]


def test_insert_new_skips_existing_keys(warehouse, frame):
    warehouse.store(TOTALS, frame((1, 10, "2024-04")))
    with warehouse.update() as txn:
        insert_new(txn, TOTALS, frame((1, 99, "2024-05"), (2, 20, "2024-05")))
    assert read_totals(warehouse) == [(1, 10), (2, 20)]


def test_concurrent_writer_is_rejected(spark, warehouse, frame):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.store(TOTALS, frame((1, 10, "2024-04")))
    with pytest.raises(FileExistsError):
        concurrent_writer.store(TOTALS, frame((2, 20, "2024-04")))
    assert read_totals(Warehouse(spark, warehouse.root)) == [(1, 10)]


def test_superseded_loads_are_listed_as_unused_but_not_deleted(warehouse, frame):
    warehouse.store(TOTALS, frame((1, 10, "2024-04")))
    first_load_dir = Path(warehouse.folders(TOTALS)[0]).parent
    warehouse.store(TOTALS, frame((2, 20, "2024-04")))
    assert (
        warehouse.unused_folders() == [str(first_load_dir)] and first_load_dir.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_path_requires_shared_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_scratch_context_deletes_only_its_own_files(spark):
    def materialize_temp_file():
        return Path(urlsplit(pin(spark.range(1)).inputFiles()[0]).path)

    existing_path = materialize_temp_file()
    with short_lived_scratch(spark):
        scoped_paths = in_parallel(
            spark, [materialize_temp_file, materialize_temp_file]
        )
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and not any(path.exists() for path in scoped_paths)

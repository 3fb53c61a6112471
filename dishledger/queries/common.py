"""Shared query helpers for temporary warehouses, star schemas, and initial and incremental loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dishledger.functions.times import timestamp_lit
from dishledger.model.star import StagedStarSchema, StarSchema
from dishledger.operators.screening import first_matching_condition
from dishledger.plans.layers import run_loads
from dishledger.scratch import new_temp_path
from dishledger.sources.staging import Staging
from dishledger.sources.warehouse import Snapshot, Table, Warehouse

# In a two-run load, the first run reads only rows staged before this time; the second reads all.
FIRST_RUN_CUTOFF = datetime(2024, 5, 15, 15)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that exists for the lifetime of the process."""
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def build_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build a star schema from all rows staged in `data_dir`."""
    return StagedStarSchema(Staging.in_folder(spark, data_dir))


def run_initial_load(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Load the tables and their parents into a new temporary warehouse and return it."""
    warehouse = create_temp_warehouse(spark)
    run_loads(warehouse, Staging.in_folder(spark, data_dir), tables)
    return warehouse


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The warehouse after an incremental load, and its snapshot after the initial load."""

    first: Snapshot
    warehouse: Warehouse

    def outcome(self, table: Table) -> DataFrame:
        """Return the table with its `cursor_ts` and the incremental load's `action` per row."""
        action = first_matching_condition(
            inserted=col("created_in") > self.first.version,
            updated=col("changed_in") > self.first.version,
            kept=lit(True),
        )
        cursor = timestamp_lit(self.warehouse.cursor_time(table.name))
        return self.warehouse.read(table).withColumns(
            {"action": action, "cursor_ts": cursor}
        )


def run_initial_and_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    then: Callable[[Warehouse], object] = lambda warehouse: None,
) -> IncrementalLoadResult:
    """Run an initial load up to the cutoff and an incremental load, calling `then` after each.

    The second run reopens the warehouse, so it relies only on state persisted by the first.
    """
    staging = Staging.in_folder(spark, data_dir)
    root = new_temp_path(spark, "warehouse")

    def run_load(staged_input: Staging) -> Warehouse:
        warehouse = Warehouse(spark, root)
        run_loads(warehouse, staged_input, tables)
        then(warehouse)
        return warehouse

    return IncrementalLoadResult(
        first=run_load(staging.before(FIRST_RUN_CUTOFF)), warehouse=run_load(staging)
    )

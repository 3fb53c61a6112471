"""Crash recovery testing: inject failures before commits in the daily load, then restart it."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import SparkSession

from dishledger.plans.layers import run_loads
from dishledger.sources.staging import Staging
from dishledger.sources.warehouse import Table, Transaction, Warehouse


class SimulatedCrash(RuntimeError):
    """Raised to simulate an application crash."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that crashes after writing a table, before committing its rows and cursor."""

    def __init__(self, spark: SparkSession, root: str, stop_at: Table):
        super().__init__(spark, root)
        self.stop_at = stop_at

    def publish(self, txn: Transaction) -> None:
        """Commit the transaction, or raise `SimulatedCrash` if it changes the `stop_at` table."""
        if self.stop_at.name in txn.changed_tables:
            raise SimulatedCrash(self.stop_at.name)
        super().publish(txn)


def load_with_simulated_crashes(
    root: str, staging: Staging, crash_tables: Iterable[Table]
) -> Warehouse:
    """Run the daily load, crashing at each of `crash_tables` in turn, then run it to completion.

    Each attempt reopens the warehouse, so recovery relies only on persisted state.
    """
    for table in crash_tables:
        with suppress(SimulatedCrash):
            run_loads(FaultInjectingWarehouse(staging.spark, root, table), staging)
    warehouse = Warehouse(staging.spark, root)
    run_loads(warehouse, staging)
    return warehouse

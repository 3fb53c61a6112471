"""Incrementally update stored aggregates on each micro-batch, writing only changed groups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dishledger.operators.tallies import AggregateSpec
from dishledger.scratch import materialize_and_list_periods
from dishledger.sources.warehouse import Snapshot, Transaction
from dishledger.streaming.journal import Journal


@dataclass(frozen=True)
class LiveAggregate:
    """An aggregate stored in a month-partitioned journal. Fully retracted groups have a count of 0."""

    tally: AggregateSpec
    journal: Journal

    def adjust(
        self,
        update: Transaction,
        added: DataFrame,
        withdrawn: DataFrame,
        derive: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ) -> None:
        """Apply additions and retractions. `derive` computes additional columns from the totals."""
        table = self.journal.table
        delta_df = table.with_derived(self.tally.change(added, withdrawn))
        delta_df, months = materialize_and_list_periods(delta_df, table.partition)
        delta_df = delta_df.drop(table.partition)
        stored_df = self.journal.read(update, delta_df.select(*self.tally.key), months)
        self.journal.upsert(update, derive(self.tally.apply(stored_df, delta_df)))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current totals for non-empty groups."""
        return self.journal.read(snapshot).filter(col(self.tally.counter) > 0)

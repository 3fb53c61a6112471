"""Append-only keyed tables for streaming jobs, so a micro-batch never rewrites existing data."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dishledger.operators.joins import among
from dishledger.sources.warehouse import AUDIT_COLUMNS, Snapshot, Table, Transaction
from dishledger.sources.writes import compact


@dataclass(frozen=True)
class Journal:
    """A merge-on-read table that may hold several versions of a key.

    `choose` deduplicates versions to the current row for each key. By default, the last write wins.
    """

    table: Table
    choose: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, update: Transaction, df: DataFrame) -> DataFrame:
        """Append a batch's row versions and return them as stored."""
        update.append(
            self.table, self.choose(df) if self.choose else df.drop(*AUDIT_COLUMNS)
        )
        return update.read_new(self.table)

    def read(
        self,
        state: Snapshot,
        keys_df: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to those matching `keys_df`.

        The columns of `keys_df` must be functionally dependent on the table key. If `partitions`
        is given, only those are scanned, so they must contain every version of the requested rows.
        """
        versions_df = state.read(self.table, partitions)
        if keys_df is not None:
            versions_df = among(versions_df, keys_df, *keys_df.columns)
        return self._current(versions_df).drop(*AUDIT_COLUMNS)

    def keys(
        self, state: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the table's distinct keys."""
        return state.read(self.table, partitions).select(*self.table.key).distinct()

    def compact(self, update: Transaction) -> None:
        """Drop superseded versions from the partitions that have been appended to."""
        compact(update, self.table, self._current)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (self.choose or self.table.last_versions)(
            versions_df.drop(*self.table.derived)
        )

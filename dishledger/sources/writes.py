"""Keyed writes to warehouse tables. Only changed rows or partitions are written."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct, to_json

from dishledger.functions.json_text import LOSSLESS_JSON_OPTIONS
from dishledger.operators.joins import among, anti_join
from dishledger.operators.merge import upsert
from dishledger.scratch import cached, pin
from dishledger.sources.warehouse import AUDIT_COLUMNS, Table, Transaction, WriteResult


def insert_new(
    update: Transaction, table: Table, df: DataFrame, latest: str | None = None
) -> WriteResult:
    """Append the rows whose key is not already in the table (first write wins)."""
    return update.append(table, anti_join(df, update.read(table), *table.key), latest)


def merge_into(
    update: Transaction,
    table: Table,
    source_df: DataFrame,
    overwrite: Sequence[str] = (),
    add: Sequence[str] = (),
    latest: str | None = None,
) -> WriteResult:
    """Upsert by key. On a match, replace the `overwrite` columns and increment the `add` columns."""

    def merge(target_df: DataFrame) -> DataFrame:
        versioned_df = source_df.withColumns(
            {name: lit(update.version) for name in AUDIT_COLUMNS}
        )
        return upsert(
            target_df, versioned_df, table.key, [*overwrite, "changed_in"], add
        )

    if table.versioned:
        # Materialize the keys so Spark knows how few there are and can avoid shuffling the target.
        keys_df = (
            pin(source_df.select(*table.key)) if update.folders(table) else source_df
        )
        matched_df = among(update.scan(table), keys_df, *table.key)
        return update.append(table, merge(table.last_versions(matched_df)), latest)
    return rewrite_partitions(update, table, source_df, merge, latest)


def apply_differences(
    update: Transaction, table: Table, diff_df: DataFrame, latest: str | None = None
) -> WriteResult:
    """Apply a `merge.diff_snapshots` result: delete each `old` row and insert each `new` row."""
    changes_df = diff_df.select(posexplode(array("old", "new")).alias("_side", "_row"))
    changes_df = changes_df.filter("_row is not null").select("_side", "_row.*")

    def apply_changes(target_df: DataFrame) -> DataFrame:
        unchanged_df = anti_join(target_df, changes_df, *table.key)
        return unchanged_df.unionByName(
            changes_df.filter("_side = 1"), allowMissingColumns=True
        )

    return rewrite_partitions(update, table, changes_df, apply_changes, latest)


def rewrite_partitions(
    update: Transaction,
    table: Table,
    changes_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    latest: str | None = None,
) -> WriteResult:
    """Rewrite the partitions affected by `changes_df`, applying `transform` to their rows."""
    if not update.folders(table):
        return update.append(table, transform(update.read(table)), latest)
    with cached(changes_df):
        if table.partition is None:
            if changes_df.isEmpty():
                return WriteResult()
            return update.replace(table, transform(update.read(table)), latest)
        affected_partitions = get_target_partitions(table, changes_df)
        if not affected_partitions:
            return WriteResult()
        rewritten_df = transform(update.read(table, affected_partitions))
        return update.replace_partitions(
            table, rewritten_df, affected_partitions, latest
        )


def compact(
    update: Transaction,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Compact the directories created by appends, keeping the rows that `transform` returns.

    Partitions with a single directory are skipped, so closed months are not rewritten.
    """
    if table.partition is None:
        if len(update.folders(table)) > 1:
            update.replace(table, transform(update.read(table)))
    elif fragmented := update.fragmented(table):
        update.replace_partitions(
            table, transform(update.read(table, fragmented)), fragmented
        )


def get_target_partitions(table: Table, df: DataFrame) -> set[str]:
    """Collect the partitions `df` would be written to. They are days or months, so the set is small."""
    partitions_df = (
        table.with_derived(df).select(col(table.partition).cast("string")).distinct()
    )
    return {value for (value,) in partitions_df.collect()}


def get_rejects_table(entity: str) -> Table:
    """Return the table that stores an entity's rejected rows as JSON, with the rejection reason."""
    return Table(f"{entity}_rejects", "reason string, record string")


def write_rejects(update: Transaction, entity: str, df: DataFrame) -> WriteResult:
    """Append rows, which must have a `reason` column, to the entity's rejects table."""
    record = to_json(
        struct(*df.drop("reason", *AUDIT_COLUMNS).columns), LOSSLESS_JSON_OPTIONS
    )
    return update.append(
        get_rejects_table(entity), df.select("reason", record.alias("record"))
    )

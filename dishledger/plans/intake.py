"""Incrementally ingest staging rows into the warehouse, parsing each row once.

A batch is the set of rows in a staging table that share a `loaded_at`. The warehouse tracks the
ingested row count of each batch. A batch that was still being written during a run, or that arrives
late with an old `loaded_at`, is detected by a count mismatch and completed by the next run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from dishledger.functions.times import timestamp_lit
from dishledger.operators.joins import among
from dishledger.operators.merge import union_all
from dishledger.plans.ingest import FETCHED_TABLES
from dishledger.session import in_parallel
from dishledger.sources.staging import Source, Staging
from dishledger.sources.typed import typed_table
from dishledger.sources.warehouse import Table, Transaction, Warehouse, WriteResult


def take_in(warehouse: Warehouse, staging: Staging, source: Source) -> WriteResult:
    """Parse the rows staged or fetched since the last run, quarantining invalid ones."""
    table = typed_table(source)
    raw_df = staging.raw(source)
    with warehouse.update() as txn:
        fetched_dfs = [
            source.parse(
                txn.read_since(fetched_table, txn.seen(table.name)).select(
                    *raw_df.columns
                )
            )
            for fetched_table in FETCHED_TABLES.get(source, ())
            if txn.folders(fetched_table)
        ]

        def record_batch_counts() -> None:
            txn.append(
                _get_batches_table(source),
                _find_batches_with_new_rows(txn, staging, source, raw_df),
            )

        def append_rows(staged_df: DataFrame) -> WriteResult:
            return txn.append(table, union_all([staged_df, *fetched_dfs]))

        if staging.is_in_files and not txn.folders(table):
            # Initial load: all rows are new and both steps read the same files.
            _, result = in_parallel(
                txn.spark,
                [record_batch_counts, lambda: append_rows(source.parse(raw_df))],
            )
        else:
            record_batch_counts()
            result = append_rows(_read_unprocessed_rows(txn, staging, source, raw_df))
        if result.rows:
            txn.save_cursor(table.name, seen=txn.version)
    return result


def _get_batches_table(source: Source) -> Table:
    return Table(
        f"{source.name}_batches",
        "loaded_at timestamp_ntz, staged_rows bigint, taken_before bigint, written_at bigint",
    )


def _file_modification_time(staging: Staging) -> Column:
    """Return the modification time of a row's file, or 0 if staging is not file-based.

    Spark cannot push `timestamp_ntz` filters down to Parquet, but it can prune files by this value.
    """
    return (
        unix_micros("_metadata.file_modification_time")
        if staging.is_in_files
        else lit(0)
    )


def _find_batches_with_new_rows(
    txn: Transaction, staging: Staging, source: Source, raw_df: DataFrame
) -> DataFrame:
    """Return the batches with more staged rows than ingested rows, without reading payloads."""
    staged_counts_df = raw_df.groupBy("loaded_at").agg(
        count("*").alias("staged_rows"),
        F.min(_file_modification_time(staging)).alias("written_at"),
    )
    batch_log_df = txn.read(_get_batches_table(source))
    ingested_counts_df = batch_log_df.groupBy("loaded_at").agg(
        F.max("staged_rows").alias("taken_before")
    )
    return staged_counts_df.join(ingested_counts_df, "loaded_at", "left").filter(
        "staged_rows > nvl(taken_before, 0)"
    )


def _read_unprocessed_rows(
    txn: Transaction, staging: Staging, source: Source, raw_df: DataFrame
) -> DataFrame:
    """Parse the batches that have new rows, excluding rows ingested by earlier runs."""
    pending_batches_df = txn.read_new(_get_batches_table(source))
    min_loaded_at, min_written_at, partial_batch_count = pending_batches_df.agg(
        F.min("loaded_at"), F.min("written_at"), count("taken_before")
    ).first()
    recent_df = raw_df.filter(_file_modification_time(staging) >= lit(min_written_at))
    recent_df = recent_df.filter(col("loaded_at") >= timestamp_lit(min_loaded_at))
    parsed_df = source.parse(among(recent_df, pending_batches_df, "loaded_at"))
    if not partial_batch_count:
        return parsed_df
    ingested_df = among(txn.read(typed_table(source)), pending_batches_df, "loaded_at")
    return parsed_df.exceptAll(ingested_df.select(*parsed_df.columns))

"""Warehouse tables that store parsed staging rows.

Each payload is parsed once, at ingestion. Valid rows are partitioned by the month of their latest
timestamp, so a load can prune partitions older than its cursor. Invalid rows are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, coalesce, col, lit, when

from dishledger.functions.times import day_of, format_month, month_text
from dishledger.operators.merge import union_all
from dishledger.operators.payloads import VALID
from dishledger.sources.staging import SOURCES, Source
from dishledger.sources.warehouse import Snapshot, Table, to_ddl

_BROKEN, _UNDATED = "broken", "undated"


def build_typed_schema(source: Source) -> str:
    """Return the DDL schema for a source's envelope columns and payload fields."""
    return ", ".join(
        [to_ddl(source.envelope), *(field.definition for field in source.fields)]
    )


@cache
def typed_table(source: Source) -> Table:
    """Return the table definition for a source's parsed rows.

    `latest_day` exists because Spark pushes down Parquet filters on dates but not on TIMESTAMP_NTZ.
    """

    def latest_day() -> Column:
        return array_max(array(lit(None).cast("date"), *map(day_of, source.times)))

    def partition_value() -> Column:
        month = coalesce(month_text(latest_day()), lit(_UNDATED))
        return when(col("verdict") == VALID, month).otherwise(_BROKEN)

    return Table(
        f"typed_{source.name}",
        f"{build_typed_schema(source)}, payload string, verdict string, latest_day date, shelf string",
        derived={"latest_day": latest_day, "shelf": partition_value},
        partition="shelf",
    )


def sound_rows(
    state: Snapshot, source: Source, seen: int = 0, since: datetime | None = None
) -> DataFrame:
    """Read a source's valid rows from the warehouse.

    If `since` is given, skip rows dated before that day unless inserted after version `seen`.
    """

    def partition_filter(version: int, partition: str) -> bool:
        return (
            since is None
            or version > seen
            or (partition != _UNDATED and partition >= format_month(since))
        )

    df = _read_valid_partitions(state, source, partition_filter)
    if since is not None:
        df = df.filter(
            (col("created_in") > seen) | (col("latest_day") >= str(since.date()))
        )
    return df.drop("latest_day")


def read_valid_rows_for_months(
    state: Snapshot, source: Source, months: Collection[str]
) -> DataFrame:
    """Read the valid rows whose latest timestamp falls in one of `months`."""
    return _read_valid_partitions(
        state, source, lambda _, partition: partition in months
    ).drop("latest_day")


def get_invalid_rows(parsed_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Union the invalid payloads of several parsed sources, each with its rejection reason."""
    return union_all(
        df.filter(col("verdict") != VALID).selectExpr(
            f"'{source.name}' as source_table",
            "loaded_at",
            "payload",
            "verdict as reason",
        )
        for source, df in parsed_by_source.items()
    )


def read_quarantine(state: Snapshot) -> DataFrame:
    """Read all invalid payloads ingested into the warehouse."""
    return get_invalid_rows(
        {source: state.read(typed_table(source), [_BROKEN]) for source in SOURCES}
    )


def _read_valid_partitions(
    state: Snapshot, source: Source, predicate: Callable[[int, str], bool]
) -> DataFrame:
    table = typed_table(source)
    df = state.scan(
        table,
        lambda version, partition: partition != _BROKEN
        and predicate(version, partition),
    )
    return source.keep_sound(df).drop("shelf")

"""A directory of Parquet tables that are committed atomically with their cursors.

Spark writes every change to a new directory. A small JSON manifest, written last, lists each table's
directories and stores the cursors. Readers use the latest manifest, so data and cursors are always
consistent, and a job that fails before writing its manifest leaves no visible changes.

    <root>/_published/0000000007.json
    <root>/<table>/load=7-<random>/[<partition>=<value>/]part-*.parquet

Files are never overwritten or deleted. Only one application may write at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from dishledger import files
from dishledger.functions.json_text import LOSSLESS_JSON_OPTIONS
from dishledger.operators.winners import last_per_key
from dishledger.session import configure_session

# Every stored row records the transaction versions that inserted it and last modified it.
AUDIT_COLUMNS = ("created_in", "changed_in")

_WRITER_OPTIONS = {
    "parquet": files.DENSE_PARQUET_OPTIONS,
    "json": LOSSLESS_JSON_OPTIONS,
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `derived` computes some of its `columns` from the others on each write.

    A `versioned` table is updated by appending changed rows, and the latest version of a key wins.
    A `gathered` table is rebalanced by its partition column before writing, to avoid many small
    files. Tables in `json` format are exports for external consumers and have no audit columns.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    partition: str | None = None
    sorted_by: tuple[str, ...] = ()
    format: str = "parquet"
    versioned: bool = False
    gathered: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The declared columns followed by the audit columns."""
        audit_fields = [
            f"{name} bigint" for name in AUDIT_COLUMNS if self.format == "parquet"
        ]
        return StructType.fromDDL(", ".join([self.columns, *audit_fields]))

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column."""
        return {column.name: column.dataType.simpleString() for column in self.schema}

    def with_derived(self, rows: DataFrame) -> DataFrame:
        """Add the derived columns before a write."""
        return rows.withColumns({name: build() for name, build in self.derived.items()})

    def last_versions(self, versions_df: DataFrame) -> DataFrame:
        """Return the most recently written row for each key."""
        return last_per_key(versions_df, self.key, ["changed_in"]).select(
            *versions_df.columns
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table's schema and apply its sort order within partitions."""
        casts = [
            f"cast(`{name}` as {sql_type}) as `{name}`"
            for name, sql_type in self.types.items()
        ]
        typed_df = self.with_derived(rows).selectExpr(*casts)
        return (
            typed_df.sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else typed_df
        )


@dataclass(frozen=True)
class WriteResult:
    """The number of rows inserted or updated by a write and, if requested, their latest timestamp."""

    rows: int = 0
    latest: datetime | None = None


class Snapshot:
    """A consistent view of all tables and cursors."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        folders: Mapping[str, list[str]],
        cursors: Mapping[str, dict[str, Any]],
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self._folders = dict(folders)
        self._cursors = dict(cursors)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories. An empty table has none."""
        return [
            f"{self.root}/{table.name}/{name}"
            for name in self._folders.get(table.name, [])
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.folders(table)}
        )

    def fragmented(self, table: Table) -> list[str]:
        """Return the partitions that span more than one directory."""
        folder_counts = Counter(map(_parse_partition_value, self.folders(table)))
        return sorted(
            partition for partition, count in folder_counts.items() if count > 1
        )

    def last_written(self, table: Table) -> int:
        """Return the version that wrote the table's newest files, or 0 if the table is empty."""
        return max(map(_parse_load_number, self.folders(table)), default=0)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to `partitions`."""
        rows = self.scan(
            table, lambda _, partition: partitions is None or partition in partitions
        )
        needs_dedup = table.versioned and len(self.folders(table)) > 1
        return table.last_versions(rows) if needs_dedup else rows

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the rows inserted after `version`, skipping older directories."""
        return self.scan(table, lambda load_number, _: load_number > version).filter(
            col("created_in") > version
        )

    def scan(
        self, table: Table, predicate: Callable[[int, str], bool] = lambda *_: True
    ) -> DataFrame:
        """Read all rows in the directories that satisfy `predicate(version, partition)`."""
        folders = self.folders(table)
        selected = [
            path
            for path in folders
            if predicate(_parse_load_number(path), _parse_partition_value(path))
        ]
        return self._read_folders(table, selected)

    def cursor(self, entity: str) -> dict[str, Any]:
        """Return the saved progress of an entity's job, which is empty before its first run."""
        return dict(self._cursors.get(entity, {}))

    def seen(self, entity: str) -> int:
        """Return the last version processed by an entity's job, or 0 before its first run."""
        return self.cursor(entity).get("seen", 0)

    def cursor_time(self, entity: str, name: str = "update_ts") -> datetime | None:
        """Return the named timestamp from an entity's cursor, or None if it is not set."""
        iso_timestamp = self.cursor(entity).get(name)
        return None if iso_timestamp is None else datetime.fromisoformat(iso_timestamp)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"cast(null as {sql_type}) as `{name}`"
                for name, sql_type in table.types.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        base_path = f"{self.root}/{table.name}"
        return self.spark.read.load(
            folders, table.format, table.schema, basePath=base_path
        ).drop("load")


class Transaction(Snapshot):
    """A set of changes committed atomically. A transaction reads its own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark, base.root, base.version + 1, base._folders, base._cursors
        )
        self.base = base
        self.changed_tables: set[str] = set()
        self.changed_cursors: set[str] = set()
        self._opened: dict[tuple, DataFrame] = {}

    def append(
        self, table: Table, rows: DataFrame, latest: str | None = None
    ) -> WriteResult:
        """Append rows as new files. `latest` names a timestamp column whose maximum is reported."""
        result, new_folders = self._write(table, rows, latest)
        self._swap(table, new_folders, lambda folder: False)
        return result

    def replace(
        self, table: Table, rows: DataFrame, latest: str | None = None
    ) -> WriteResult:
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        result, new_folders = self._write(table, rows, latest)
        self._swap(table, new_folders, lambda folder: True)
        return result

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        extra_partitions: Collection[str] = (),
        latest: str | None = None,
    ) -> WriteResult:
        """Overwrite the partitions present in `rows`, plus `extra_partitions` even if left empty."""
        result, new_folders = self._write(table, rows, latest)
        replaced = {*extra_partitions, *map(_parse_partition_value, new_folders)}
        self._swap(
            table,
            new_folders,
            lambda folder: _parse_partition_value(folder) in replaced,
        )
        return result

    def read_new(self, table: Table) -> DataFrame:
        """Read only the files that this transaction has written to the table."""
        base_folders = set(self.base.folders(table))
        return self._read_folders(
            table, [path for path in self.folders(table) if path not in base_folders]
        )

    def save_cursor(self, entity: str, **values: Any) -> None:
        """Set fields of an entity's cursor, serializing timestamps as ISO strings."""
        serialized = {
            name: value.isoformat(sep=" ") if isinstance(value, datetime) else value
            for name, value in values.items()
        }
        self._cursors[entity] = {**self.cursor(entity), **serialized}
        self.changed_cursors.add(entity)

    def advance_cursor(self, entity: str, timestamp: datetime | None) -> None:
        """Advance an entity's cursor to `timestamp` if it is later than the current value."""
        if timestamp is not None:
            self.save_cursor(
                entity, update_ts=max(timestamp, self.cursor_time(entity) or timestamp)
            )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Memoize reads to avoid repeated file listings, since the directories are immutable."""
        cache_key = (table, *folders)
        if cache_key not in self._opened:
            self._opened[cache_key] = super()._read_folders(table, folders)
        return self._opened[cache_key]

    def _write(
        self, table: Table, rows: DataFrame, latest: str | None
    ) -> tuple[WriteResult, list[str]]:
        """Write rows to a new directory, preserving any existing audit values."""
        if table.gathered:
            rows = table.with_derived(rows).hint("rebalance", table.partition)
        audit_exprs = {
            name: expr(
                f"coalesce({name if name in rows.columns else 'null'}, {self.version})"
            )
            for name in AUDIT_COLUMNS
        }
        is_changed = f"changed_in = {self.version}"
        observation = Observation()
        observed_df = rows.withColumns(audit_exprs).observe(
            observation,
            expr("count(*) as all_rows"),
            expr(f"count_if({is_changed}) as changed_rows"),
            expr(
                f"cast(max(if({is_changed}, {latest or 'null'}, null)) as string) as latest"
            ),
        )
        load_dir = f"load={self.version}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{load_dir}"
        writer = table.arrange(observed_df).write.options(
            **_WRITER_OPTIONS[table.format]
        )
        writer.save(path, table.format, partitionBy=table.partition)

        metrics = observation.get
        latest_ts = metrics["latest"] and datetime.fromisoformat(metrics["latest"])
        result = WriteResult(metrics["changed_rows"], latest_ts)
        if table.partition:
            names = files.list_names(self.spark, path)
            return result, [f"{load_dir}/{name}" for name in names if "=" in name]
        return result, [load_dir] if metrics["all_rows"] else []

    def _swap(
        self, table: Table, new_folders: list[str], is_replaced: Callable[[str], bool]
    ) -> None:
        retained = [
            folder
            for folder in self._folders.get(table.name, [])
            if not is_replaced(folder)
        ]
        self._folders[table.name] = retained + new_folders
        self.changed_tables.add(table.name)


class Warehouse(Snapshot):
    """The latest committed state under `root`, and the entry point for transactions."""

    def __init__(self, spark: SparkSession, root: str):
        root = str(root).rstrip("/")
        names = files.list_names(spark, f"{root}/_published")
        manifests = [name for name in names if name.endswith(".json")]
        state = {"version": 0, "folders": {}, "cursors": {}}
        if manifests:
            state = json.loads(
                files.read_text(spark, f"{root}/_published/{manifests[-1]}")
            )
        super().__init__(configure_session(spark), root, **state)
        self._lock = Lock()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state that stays readable after later commits."""
        with self._lock:
            return Snapshot(
                self.spark, self.root, self.version, self._folders, self._cursors
            )

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and cursors on exit, unless the block raises.

        Threads may run concurrent transactions as long as they write to different tables.
        """
        update = Transaction(self.snapshot())
        yield update
        if update.changed_tables or update.changed_cursors:
            self.publish(update)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, commit, and return the stored rows."""
        with self.update() as update:
            update.replace(table, rows)
        return self.read(table).drop(*AUDIT_COLUMNS)

    def publish(self, update: Transaction) -> None:
        """Commit by writing the next manifest. Fails if another application committed first."""
        with self._lock:
            changed_folders = {
                name: update._folders[name] for name in update.changed_tables
            }
            folders = self._folders | changed_folders
            cursors = self._cursors | {
                name: update.cursor(name) for name in update.changed_cursors
            }
            version = self.version + 1
            manifest = json.dumps(
                {"version": version, "folders": folders, "cursors": cursors}
            )
            files.create_text_file(
                self.spark, f"{self.root}/_published/{version:010d}.json", manifest
            )
            self.version, self._folders, self._cursors = version, folders, cursors

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted load directories for a retention policy to expire."""
        unreferenced = []
        for table_name in files.list_names(self.spark, self.root):
            referenced = {
                folder.split("/")[0] for folder in self._folders.get(table_name, [])
            }
            names = files.list_names(self.spark, f"{self.root}/{table_name}")
            load_dirs = [
                name
                for name in names
                if name.startswith("load=") and name not in referenced
            ]
            unreferenced += [
                f"{self.root}/{table_name}/{load_dir}" for load_dir in load_dirs
            ]
        return unreferenced


def _parse_load_number(folder: str) -> int:
    return int(folder.rpartition("load=")[2].partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]

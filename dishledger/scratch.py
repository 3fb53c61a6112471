"""Scratch storage for intermediate results, in a directory shared across the cluster."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, count

from dishledger.files import DENSE_PARQUET_OPTIONS, PARQUET_OPTIONS, resolve_hadoop_path

_process_temp_dirs: dict[str, str] = {}
_scoped_temp_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, by default kept until the process exits."""
    base_dir = _get_checkpoint_dir(spark)
    if base_dir not in _process_temp_dirs:
        _process_temp_dirs[base_dir], cleanup = _create_temp_dir(spark, base_dir)
        atexit.register(cleanup)
    return f"{_scoped_temp_dir.get() or _process_temp_dirs[base_dir]}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files when it exits, since a stream may run for months."""
    temp_dir, cleanup = _create_temp_dir(spark, _get_checkpoint_dir(spark))
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        cleanup()


def pin(rows: DataFrame, *, dense: bool = False) -> DataFrame:
    """Materialize `rows` to temporary Parquet files and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics. `dense` trades CPU for smaller files, which pays off for large tables of IDs.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "pinned")
    rows.write.options(**(DENSE_PARQUET_OPTIONS if dense else PARQUET_OPTIONS)).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` with `pin` and count them during the write."""
    return _materialize_and_observe(rows, count("*"))


def materialize_and_list_periods(
    rows: DataFrame, period_col: str
) -> tuple[DataFrame, set[str]]:
    """Materialize `rows` and collect the distinct days or months in `period_col` as strings."""
    periods_expr = array_join(collect_set(col(period_col).cast("string")), " ")
    materialized, periods = _materialize_and_observe(rows, periods_expr)
    return materialized, set(periods.split())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_and_observe(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized = pin(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _create_temp_dir(
    spark: SparkSession, base_dir: str
) -> tuple[str, Callable[[], None]]:
    """Create a unique directory; return its path and a callback that deletes only that path."""
    temp_dir = f"{base_dir}/dishledger-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)

    def cleanup() -> None:
        with suppress(Py4JError, OSError):
            fs.delete(hadoop_path, True)

    return temp_dir, cleanup

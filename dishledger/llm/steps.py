"""Materialization and join helpers for multi-stage corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.llm.batches import prepare_executors
from dishledger.operators.joins import lookup
from dishledger.scratch import pin, short_lived_scratch

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and let Spark delete its shuffle files.

    Otherwise shuffle files remain until the next garbage collection, and a job needs disk space for
    all of its stages at once. Cleanup is enabled only temporarily because it would slow down any
    DataFrame that is collected twice.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return pin(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete intermediate results materialized inside the block on exit.

    Yields a function that materializes DataFrames which must outlive the block.
    """
    prepare_executors(spark)
    outer_context = copy_context()
    with short_lived_scratch(spark):
        yield partial(outer_context.run, settle)


def shuffle_hash_join(
    texts: DataFrame, metadata: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join `texts` with `metadata`, which has one small row per join key.

    The metadata grows with the corpus, so it is never broadcast. A shuffle hash join builds a hash
    table per partition instead, which avoids sorting the texts.
    """
    return lookup(texts, metadata.hint("shuffle_hash"), join_key, how=how)

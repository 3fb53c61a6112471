"""Spark sessions and the settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 32

# Required for correct results, so these are always applied.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keep sibling fields when a nested value does not match the schema.
    "spark.sql.json.enablePartialResults": "true",
}

# These only affect performance, so values set by the caller take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Detect skew at lower thresholds than the defaults, which also suits small clusters.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let AQE split and coalesce partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached DataFrames mostly hold random IDs, which do not compress.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Skip the sort when writing tables with few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "10",
    # Let runtime Bloom filters prune historical rows before a join with the daily increment.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
    # Keep streaming state off-heap and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # One daily run generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Share generated classes between streams, which would otherwise each recompile them.
        "spark.sql.artifact.isolation.enabled": "false",
        # AQE regenerates the plan description after every stage, even though it is unused.
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("dishledger")
    if master is not None:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    )


def in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with background(spark) as submit:
        futures = list(map(submit, actions))
    return [future.result() for future in futures]


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits callables to a thread pool; wait for all of them on exit."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        yield lambda func: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(func)
        )

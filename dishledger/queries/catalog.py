"""Registry of all queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from dishledger.queries import (
    business,
    feeds,
    first_loads,
    increments,
    jobs,
    payout_audits,
    predictions,
    staging_checks,
    streams,
)

_MODULES = (
    jobs,
    first_loads,
    increments,
    feeds,
    staging_checks,
    payout_audits,
    business,
    streams,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

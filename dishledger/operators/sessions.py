"""Group timestamped rows into sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag

from dishledger.functions.times import timestamp_lit, seconds_between


def sessionize(
    rows: DataFrame,
    key: Sequence[str],
    ts_col: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return one row per session with its `first_ts`, its `last_ts` and the sums of `sum_cols`.

    Inactivity longer than `gap`, a whole number of seconds, ends a session. Rows are pre-aggregated
    into time buckets of that length, which cannot contain a session boundary. The window therefore
    processes one row per bucket, however many rows a key has.
    """
    gap_seconds = int(gap.total_seconds())
    bucket = floor(
        seconds_between(timestamp_lit(datetime.min), col(ts_col)).cast("bigint")
        / gap_seconds
    )
    buckets = rows.groupBy(*key, bucket.alias("slot")).agg(
        *_session_aggregates(ts_col, ts_col, sum_cols)
    )
    return merge_sessions(buckets, key, gap, sum_cols)


def merge_sessions(
    partial_sessions: DataFrame,
    key: Sequence[str],
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge partial sessions that are at most `gap` apart. They must not overlap."""
    window = Window.partitionBy(*key).orderBy("first_ts")
    idle_seconds = seconds_between(lag("last_ts").over(window), col("first_ts"))
    return (
        partial_sessions.withColumn(
            "after_pause", idle_seconds > int(gap.total_seconds())
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(*key, "session")
        .agg(*_session_aggregates("first_ts", "last_ts", sum_cols))
        .drop("session")
    )


def _session_aggregates(
    start_col: str, end_col: str, sum_cols: Sequence[str]
) -> list[Column]:
    sums = [F.sum(name).alias(name) for name in sum_cols]
    return [F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts"), *sums]

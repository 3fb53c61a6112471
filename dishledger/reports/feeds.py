"""Reports and audits for the courier service's feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnull, lit, when

from dishledger.functions.times import as_moment, timestamp_lit
from dishledger.operators.merge import diff_snapshots, union_all
from dishledger.operators.ordered import with_row_index
from dishledger.operators.payloads import VALID
from dishledger.operators.screening import first_matching_condition
from dishledger.session import in_parallel
from dishledger.sources.pages import RECORD_KEY, Feed, read_records
from dishledger.sources.staging import DELIVERIES


def audit_pulls(response_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the failures, pages and resume position of each pull in the response logs."""

    def audit_feed(feed_name: str) -> DataFrame:
        pulls = Feed(response_logs[feed_name].distinct()).pulls.drop("city_id")
        return pulls.select(lit(feed_name).alias("feed"), "*")

    spark = next(iter(response_logs.values())).sparkSession
    return union_all(
        in_parallel(
            spark, [partial(audit_feed, feed_name) for feed_name in response_logs]
        )
    )


def read_delivery_records(feed: Feed) -> DataFrame:
    """Read the records from all pages, including duplicates. Invalid records have null fields."""
    is_valid = col("verdict") == VALID
    fields = ("delivery_id", "order_id", "courier_id", "order_ts", "rate", "tip_sum")
    values = [when(is_valid, col(name)).alias(name) for name in fields]
    return read_records(feed.pages, DELIVERIES).select(
        *RECORD_KEY, is_valid.alias("sound"), *values
    )


def paginate_deliveries(
    deliveries: DataFrame,
    start: datetime | date | str,
    end: datetime | date | str,
    page_size: int = 50,
) -> DataFrame:
    """Paginate deliveries by order time, from `start` (inclusive) to `end` (exclusive)."""
    start, end = as_moment(start), as_moment(end)
    if end < start:
        raise ValueError(f"The range ends at {end}, before its start at {start}")
    if page_size < 1:
        raise ValueError(f"A page holds at least one record, not {page_size}")
    in_range = (col("order_ts") >= timestamp_lit(start)) & (
        col("order_ts") < timestamp_lit(end)
    )
    filtered = deliveries.filter(in_range).select("delivery_id", "order_ts")
    indexed = with_row_index(filtered, [], ["order_ts", "delivery_id"], "list_position")
    return indexed.withColumn("page_no", floor(col("list_position") / page_size))


def detect_roster_changes(stored_couriers: DataFrame, roster: DataFrame) -> DataFrame:
    """Find couriers that were added to the roster, renamed, or removed from it."""
    columns = ["courier_id", "courier_name"]
    changes = diff_snapshots(
        stored_couriers.select(columns),
        roster.select(columns),
        columns[:1],
        columns[1:],
    )
    return changes.select(
        "courier_id",
        col("old.courier_name").alias("stored_name"),
        col("new.courier_name").alias("roster_name"),
        first_matching_condition(
            new=isnull("old"), gone=isnull("new"), renamed=lit(True)
        ).alias("change"),
    )

"""Parse the courier service's response log into pages, pulls and records.

A response is valid if its status is 200 and its body is a JSON array of records. A page is the
first valid response to a request. A pull is one paginated extraction for a city. It is complete if
its pages are numbered consecutively from 0 and the last page is empty.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    posexplode,
    struct,
    when,
)

from dishledger.functions.json_text import parse_json_array
from dishledger.operators.joins import lookup
from dishledger.operators.screening import screen
from dishledger.scratch import pin
from dishledger.sources.staging import Source

HTTP_OK = 200
RECORD_KEY = ("pull_id", "page_no", "place")


def validate_responses(log: DataFrame) -> DataFrame:
    """Add parsed `records` to valid responses and a rejection `reason` to invalid ones."""
    status = col("http_status")
    records = parse_json_array(when(status == HTTP_OK, col("body")))
    # The explode blocks predicate pushdown, which would cause the body to be parsed again.
    parsed = log.withColumn("records", explode(array(records)))
    return screen(
        parsed,
        no_response=status.isNull(),
        http_error=status != HTTP_OK,
        not_an_array=col("records").isNull(),
    )


def read_records(pages: DataFrame, source: Source) -> DataFrame:
    """Explode pages into staged rows of `source`, with each record's array index as `place`."""
    records = pages.select("*", posexplode("records").alias("place", source.payload))
    staged = records.withColumnRenamed("fetched_at", "loaded_at").drop(
        "records", "body"
    )
    return source.with_fields(staged)


class Feed:
    """The pages and pulls of one response log. Response bodies are parsed once, on first use."""

    def __init__(self, log: DataFrame):
        self.log = log

    @cached_property
    def requests(self) -> DataFrame:
        """One row per pull and page number. Page columns are null if no response was valid."""
        page = struct("fetched_at", "body", "city_id", "records")
        first_valid = F.min(when(col("reason").isNull(), page))
        grouped = (
            validate_responses(self.log)
            .groupBy("pull_id", "page_no")
            .agg(
                count("*").alias("responses"),
                count("reason").alias("failed_responses"),
                coalesce(first_valid["city_id"], F.min("city_id")).alias("city_id"),
                first_valid["fetched_at"].alias("fetched_at"),
                first_valid["records"].alias("records"),
            )
        )
        return pin(
            grouped.withColumn("record_count", array_size("records")), dense=True
        )

    @property
    def pages(self) -> DataFrame:
        """The pages of all pulls, including incomplete ones."""
        return self.requests.filter("record_count is not null").drop(
            "responses", "failed_responses"
        )

    @cached_property
    def pulls(self) -> DataFrame:
        """One row per pull, with its counts, completeness flag and resume page if incomplete.

        The result is materialized so Spark knows it is small and joins it without shuffling pages.
        """
        # For gap detection, each request also emits 0 and the next page number as candidates.
        page_numbers = (
            self.requests.selectExpr(
                "*",
                "explode(array_distinct(array(page_no, page_no + 1L, 0))) as number",
            )
            .groupBy("pull_id", "number")
            .agg(
                *[
                    expr(f"max(if(number = page_no, {name}, null)) as {name}")
                    for name in (
                        "city_id",
                        "responses",
                        "failed_responses",
                        "record_count",
                    )
                ]
            )
        )
        pulls = page_numbers.groupBy("pull_id").agg(
            expr("min_by(city_id, if(city_id is null, null, number)) as city_id"),
            expr("sum(responses) as responses"),
            expr("sum(failed_responses) as failed_responses"),
            expr("count(record_count) as page_count"),
            expr("coalesce(sum(record_count), 0) as record_count"),
            expr(
                "min(if(record_count is null and number >= 0, number, null)) as first_gap"
            ),
            expr(
                "max_by(record_count, if(record_count is null, null, number)) as last_size"
            ),
        )
        is_complete = expr("first_gap = page_count and last_size <=> 0")
        resume_page_no = when(~is_complete, col("first_gap").cast("int"))
        pull_status = pulls.withColumns(
            {"complete": is_complete, "resume_page_no": resume_page_no}
        )
        return pin(pull_status.drop("first_gap", "last_size"))

    @property
    def complete_pulls(self) -> DataFrame:
        """The pulls that have no missing pages and end with an empty page."""
        return self.pulls.filter("complete").select(
            "pull_id", "city_id", "record_count"
        )

    def pages_of(self, pulls: DataFrame) -> DataFrame:
        """Return the pages of the given pulls, joined with the pull-level columns."""
        pages = self.pages.drop("city_id")
        return lookup(pages, pulls.drop("record_count"), "pull_id", how="inner")

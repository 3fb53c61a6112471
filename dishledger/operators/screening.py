"""Row validation helpers. The `reason` column holds the rejection reason, or null if accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def screen(rows: DataFrame, **rejection_rules: Column) -> DataFrame:
    """Set `reason` to the name of the first matching rejection rule."""
    return rows.withColumn("reason", first_matching_condition(**rejection_rules))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` column."""
    return validated.filter("reason is null").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated.filter("reason is not null")

"""Running aggregates that stay parallel when group sizes are skewed.

A plain window sends each group to one task. Here the rows are range-partitioned evenly by the sort
order, so a large group spans many partitions. Each partition evaluates its own window, and the
result is combined with a carry: the aggregate of the group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from dishledger.scratch import pin


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a column, with a function that combines two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Define a running sum over the preceding rows."""
    return RunningAggregate(
        column, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(column: str) -> RunningAggregate:
    """Define a running maximum over the preceding rows."""
    return RunningAggregate(column, F.max, greatest)


def running_min(column: str) -> RunningAggregate:
    """Define a running minimum over the preceding rows."""
    return RunningAggregate(column, F.min, least)


def with_preceding(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows preceding each row in its group; the first row gets null.

    `order` must be unique within a group. An empty `group` treats the whole table as one group.
    """
    partitioned = pin(
        rows.repartitionByRange(*group, *order).withColumns(
            {
                "_slice": spark_partition_id(),
                "_group": struct(lit(0).alias("_all"), *group),
            }
        )
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(*frame_bounds)
    )
    local_window = (
        Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(*frame_bounds)
    )

    partition_totals = partitioned.groupBy("_group", "_slice").agg(
        *[
            measure.aggregate(measure.column).alias(name)
            for name, measure in measures.items()
        ]
    )
    carry_exprs = [
        measure.aggregate(name).over(carry_window).alias(name)
        for name, measure in measures.items()
    ]
    # Only a partition's first group can start in an earlier partition, so this has at most one row
    # per shuffle partition and is safe to broadcast regardless of table size.
    carries = partition_totals.select(
        "_group",
        "_slice",
        when(count("*").over(carry_window) > 0, struct(*carry_exprs)).alias("_carry"),
    ).filter("_carry is not null")

    result_exprs = {
        name: measure.combine(
            col("_carry")[name], measure.aggregate(measure.column).over(local_window)
        )
        for name, measure in measures.items()
    }
    joined = partitioned.join(broadcast(carries), ["_group", "_slice"], "left")
    return joined.withColumns(result_exprs).select(*rows.columns, *measures)


def with_row_index(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    with_ones = rows.withColumn("_one", lit(1))
    counted = with_preceding(with_ones, group, order, **{name: running_sum("_one")})
    return counted.withColumn(name, coalesce(name, lit(0))).drop("_one")


def with_next(
    rows: DataFrame, group: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the next higher value of `column` within the group, or null for the highest."""
    return with_preceding(rows, group, [desc(column)], **{name: running_min(column)})

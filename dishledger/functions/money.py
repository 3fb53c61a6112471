"""Exact decimal arithmetic. Amounts are read with two decimals and never rounded afterwards."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, coalesce, lit

AMOUNT_TYPE = "decimal(14,2)"  # a single price, tip or bonus
TOTAL_TYPE = "decimal(24,2)"  # a sum of amounts
PAYOUT_TYPE = "decimal(28,4)"  # an integer percentage of a total


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price; null if either is null."""
    return (quantity * price).cast(TOTAL_TYPE)


def total(amount: Column | str, sql_type: str = TOTAL_TYPE) -> Column:
    """Sum a group's non-null amounts; null if there are none."""
    return F.sum(amount).cast(sql_type)


def zero_if_null(amount: Column | str, sql_type: str = TOTAL_TYPE) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0)).cast(sql_type)


def sum_or_zero(amount: Column | str, sql_type: str = TOTAL_TYPE) -> Column:
    """Sum a group's non-null amounts; 0 if there are none."""
    return zero_if_null(F.sum(amount), sql_type)


def array_sum(amounts: Column | str, sql_type: str = TOTAL_TYPE) -> Column:
    """Sum an array of amounts, ignoring nulls; 0 if the array is empty or null."""
    amount_sum = aggregate(
        array_compact(amounts),
        lit(0).cast(sql_type),
        lambda acc, amount: (acc + amount).cast(sql_type),
    )
    return zero_if_null(amount_sum, sql_type)


def apply_rate(amount: Column, rate: Column | Decimal) -> Column:
    """Multiply an amount by a rate. The result is exact for integer percentages."""
    return (amount.cast(TOTAL_TYPE) * lit(rate)).cast(PAYOUT_TYPE)

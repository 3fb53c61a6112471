"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_id(*business_key: str) -> Column:
    """Hash the business key into a 128-bit surrogate key; null if any key column is null.

    The hash needs no sequence or lookup, so it is deterministic across executors and reruns.
    Each value is length-prefixed so that ("ab", "c") and ("a", "bc") do not collide.
    """
    string_exprs = [f"cast(`{column}` as string)" for column in business_key]
    concat_args = ", ".join(f"length({expr}), ':', {expr}" for expr in string_exprs)
    return F.expr(f"md5(concat({concat_args}))")

"""Incremental group aggregates that support retractions.

After rows are retracted, a sum alone cannot distinguish a true 0 from having no values left. Each
sum is therefore stored with a count of its non-null values, in the column `<amount>_terms`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class AggregateSpec:
    """A row count, named `counter`, and sums of the `amounts` (name to SQL type) per `key`."""

    key: tuple[str, ...]
    counter: str
    amounts: Mapping[str, str]

    @property
    def measures(self) -> dict[str, str]:
        """The name and SQL type of every aggregated column."""
        non_null_counts = {f"{name}_terms": "bigint" for name in self.amounts}
        return {self.counter: "bigint", **self.amounts, **non_null_counts}

    def change(self, added: DataFrame, retracted: DataFrame) -> DataFrame:
        """Compute each group's delta from added and retracted rows, omitting unchanged groups."""
        delta = self._add_up(self._signed(added, 1).union(self._signed(retracted, -1)))
        return delta.filter(" or ".join(f"{name} != 0" for name in self.measures))

    def apply(self, totals: DataFrame, delta: DataFrame) -> DataFrame:
        """Apply `delta` to `totals`. A sum with no non-null values left becomes null."""
        combined = self._add_up(totals.select(*delta.columns).union(delta))
        sums = {
            name: expr(f"if({name}_terms > 0, {name}, null)") for name in self.amounts
        }
        return combined.withColumns(sums)

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        return rows.selectExpr(
            *self.key,
            f"{sign} as {self.counter}",
            *[
                f"{sign} * cast({name} as {sql_type}) as {name}"
                for name, sql_type in self.amounts.items()
            ],
            *[
                f"if({name} is null, 0, {sign}) as {name}_terms"
                for name in self.amounts
            ],
        )

    def _add_up(self, rows: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(sql_type).alias(name)
            for name, sql_type in self.measures.items()
        ]
        return rows.groupBy(*self.key).agg(*sums)

"""Compare DataFrames with expected rows, regardless of row order."""

from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa

from dishledger.sources.staging import get_input_path
from tests.builders import INPUTS


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in INPUTS:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{get_input_path(data_dir, table)}'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match in schema and rows, with floats to ten significant digits."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_schema(table):
    def normalize_type(data_type):
        return (
            [normalize_type(data_type.value_type)]
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _to_row_multiset(table):
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value

"""Tests comparing approximate aggregates with exact results."""

import math

import pytest

from dishledger.queries import business, plain_sql, staging_checks
from dishledger.reports.staging_health import find_hot_keys
from tests.comparing import run_sql


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def run_reference_query(name, input_dir):
    return run_sql(plain_sql.statement(name), input_dir).to_pandas()


def test_distinct_customers_are_within_five_percent(spark, folder):
    orders = run_reference_query("dm_orders", folder).query("order_status == 'CLOSED'")
    expected = {}
    for periods in (orders.ts.dt.strftime("%Y-%m"), "ALL"):
        for key, group in orders.assign(period=periods).groupby(
            ["restaurant_id", "period"]
        ):
            expected[key] = len(group), group.user_id.nunique()

    actual = business.approx_restaurant_customers(spark, folder).collect()
    assert len(actual) == len(expected)
    for restaurant, period, orders_count, customers in actual:
        exact_orders, exact_customers = expected[restaurant, period]
        assert orders_count == exact_orders
        assert customers == pytest.approx(exact_customers, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    orders = run_reference_query("settlement_by_order", folder).dropna(
        subset="total_sum"
    )
    totals = orders.groupby("restaurant_id").total_sum
    values = {restaurant: sorted(map(float, sums)) for restaurant, sums in totals}
    actual = business.approx_order_value_quantiles(spark, folder).collect()
    assert len(actual) == len(values)
    for restaurant, n, *estimates in actual:
        assert n == len(values[restaurant])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor(n * (quantile - 0.01)), 1)
            max_rank = min(math.ceil(n * (quantile + 0.01)), n)
            assert (
                values[restaurant][min_rank - 1]
                <= estimate
                <= values[restaurant][max_rank - 1]
            )


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, folder):
    key_columns = {
        "user": run_sql("FROM bonussystem_events", folder).to_pandas().user_id,
        "restaurant": run_reference_query("order_documents", folder)
        .query("sound")
        .restaurant_id,
        "courier": run_reference_query("delivery_documents", folder)
        .query("sound")
        .courier_id,
    }
    actual = staging_checks.approx_hot_keys(spark, folder).collect()
    for kind, column in key_columns.items():
        counts = column.value_counts()
        total = column.count()
        hot_keys = {row.key_value: row for row in actual if row.key_kind == kind}
        assert set(counts[counts >= 0.01 * total].index) <= set(hot_keys)
        for key, row in hot_keys.items():
            assert row.total_rows == total and counts[key] >= 0.005 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.005 * total


def test_empty_staging_has_no_hot_keys(stage):
    assert find_hot_keys(stage()).isEmpty()

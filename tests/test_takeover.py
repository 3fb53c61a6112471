"""Tests for the tables a warehouse migration writes and how often it parses and shuffles data."""

import re

import pytest

from dishledger.model import tables
from dishledger.plans import daily, takeover
from dishledger.plans.layers import DAILY_TABLES
from dishledger.queries.jobs import warehouse_takeover
from dishledger.sources.warehouse import Transaction, Warehouse
from tests import builders as make
from tests.comparing import rows, settings
from tests.llm.corpus import get_physical_plan

BEFORE, HANDOVER, AFTER = (f"2024-06-{day} 00:00:00" for day in (15, 16, 17))


@pytest.fixture
def inputs(tmp_path):
    staging_rows = [
        make.user("u1"),
        make.user("u1", name="Renamed", time=AFTER),
        make.courier("c1"),
        make.restaurant("r1", {"p1": 100}),
        make.order("o1", BEFORE),
        make.make_event(
            "o1", BEFORE, make.make_sale_line("p1", 100), make.make_sale_line("p1", 7)
        ),
        make.make_delivery("d1", BEFORE),
        make.order("o2", HANDOVER),
        make.make_event("o2", HANDOVER, make.make_sale_line("p1", 30)),
        *[make.make_setting(table.name, BEFORE) for table in DAILY_TABLES],
    ]
    return make.write_inputs(tmp_path / "staged", staging_rows)


def test_migration_parses_inputs_and_builds_tables_once(
    spark, inputs, tmp_path, calls_of
):
    replace_calls = calls_of(Transaction, "replace")
    warehouse_dir = tmp_path / "warehouse"
    report_df = warehouse_takeover(
        spark, inputs, make.parse_ts(HANDOVER), warehouse_dir=warehouse_dir
    )

    input_files_by_table = {
        table: " ".join(df.inputFiles()) for _, table, df in replace_calls
    }
    assert set(input_files_by_table) == set(DAILY_TABLES)
    assert not [
        table.name for table, paths in input_files_by_table.items() if inputs in paths
    ]
    assert "/dm_products/" in input_files_by_table[tables.FCT_PRODUCT_SALES]

    columns = (
        "entity_name",
        "rows_inserted",
        "rows_updated",
        "row_count",
        "amount_sum",
    )
    metrics_by_table = {
        name: tuple(metrics) for name, *metrics in rows(report_df, *columns)
    }
    assert metrics_by_table["dm_users"] == (0, 1, 1, None)
    assert metrics_by_table["dm_orders"] == (1, 0, 2, None)
    assert metrics_by_table["fct_product_sales"] == (1, 0, 2, 130)
    assert metrics_by_table["fct_deliveries"] == (0, 0, 1, None)

    warehouse = Warehouse(spark, warehouse_dir)
    assert "user_name" not in get_physical_plan(daily.summary(warehouse))
    sales_df = takeover.MigrationStar(warehouse, make.parse_ts(HANDOVER)).sales
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"hashpartitioning\(order_key#\d+, \D", get_physical_plan(sales_df)
        )

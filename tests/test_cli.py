"""Tests for the command-line interface."""

import re

import pytest

from dishledger import cli
from dishledger.model.marts import LEDGER_COLUMNS
from dishledger.model.tables import DM_COURIER_LEDGER
from dishledger.queries import plain_sql
from dishledger.sources.staging import DELIVERY_PAGES, USERS
from dishledger.sources.warehouse import Warehouse
from tests import builders as make
from tests.comparing import assert_same_rows, rows, run_sql


def run(*args):
    cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def root(spark, messy_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("cli")
    date_args = ["--first", "2024-07-15", "--last", "2024-07-15"]
    run(
        "catch-up-loads", "--input", messy_dir, "--warehouse", warehouse_dir, *date_args
    )
    return warehouse_dir


def test_close_month_builds_ledger_from_stored_facts(spark, root, messy_dir):
    run("close-month", "--warehouse", root, "--run-date", "2024-04-01")
    ledger = Warehouse(spark, root).read(DM_COURIER_LEDGER).select(*LEDGER_COLUMNS)
    assert_same_rows(
        ledger.toArrow(), run_sql(plain_sql.statement("monthly_close"), messy_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in cli.REPORTS if plain_sql.has_sql(name)]
)
def test_warehouse_reports_match_reference_sql_on_staging(
    spark, root, messy_dir, tmp_path, name
):
    run("report", name, "--warehouse", root, "--output", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df.toArrow(), run_sql(plain_sql.statement(name), messy_dir))


@pytest.mark.parametrize(
    ("words", "shown"),
    [
        (
            ["sql", "select count(*) > 0 from dm_orders join dm_users using (user_id)"],
            "true",
        ),
        (["predict", "revenue_forecast", "--run-date", "2024-07-10"], "2024-07-23"),
        (["predict", "low_rating_model", "--run-date", "2024-07-10"], "|true"),
        (["predict", "cancellation_model", "--run-date", "2024-07-10"], "|true"),
        (["predict", "product_recommendations", "--run-date", "2024-07-10"], "|10 "),
        (["report", "customer_segments"], "|u0"),
        (["report", "courier_rating_adjusted"], "|c0"),
        (["status"], "dm_settlement_report"),
        (["rows-left-out"], "unknown_user"),
        (["check-integrity"], ""),
        (["unused-folders"], ""),
        (["compact-tables"], ""),
        (["reload-late-rows", "--look-back", "14"], "reward_adjustment"),
    ],
)
def test_warehouse_commands_print_expected_output(root, capsys, words, shown):
    run(*words, "--warehouse", root)
    assert shown in capsys.readouterr().out


def test_backlog_is_computed_from_warehouse_cursors(spark, root, messy_dir):
    argv = ["backlog", "--warehouse", str(root), "--input", messy_dir]
    args = cli.build_parser().parse_args(argv)
    pending = dict(
        rows(args.command(cli.Context(spark, args)), "entity_name", "pending_rows")
    )
    assert len(pending) == 7 and pending["dm_timestamps"] == 0


def test_export_prints_manifest_paths(root, capsys):
    run("export", "--warehouse", root)
    stdout = capsys.readouterr().out
    assert "/flat_sales/_files/" in stdout and "/statements/_files/" in stdout


def test_feeds_can_be_staged_and_loaded_by_separate_commands(spark, tmp_path, capsys):
    deliveries = [
        make.trip("d1", "2024-07-01 10:00:00"),
        make.trip("d2", "2024-07-02 10:00:00"),
    ]
    input_dir = make.write_inputs(
        tmp_path / "in", make.pull(DELIVERY_PAGES, 1, deliveries)
    )
    path_args = "--input", input_dir, "--warehouse", tmp_path / "dwh"
    run("stage-days", *path_args, "--until", "2024-07-01")
    run("resume-feeds", *path_args)
    run("daily-load", *path_args, "--run-date", "2024-07-03")
    assert re.search(r"fct_deliveries *\|2 ", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("check-staging", "staging_quarantine"),
        ("load-whole-batches", "strict_batch_load"),
        ("compact-events", "staging_compaction"),
    ],
)
def test_housekeeping_commands_write_reports(
    spark, messy_dir, tmp_path, command, query
):
    path_args = "--input", messy_dir, "--warehouse", tmp_path / "dwh"
    run(command, *path_args, "--output", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        output_df.toArrow(), run_sql(plain_sql.statement(query), messy_dir)
    )


def test_stream_commands_process_input_and_print_result(spark, tmp_path, capsys):
    make.write_table(
        tmp_path / f"{USERS.name}.parquet/0.parquet", USERS, [make.user("u1", "Ada")]
    )
    run("stream", "users", "--input", tmp_path, "--warehouse", tmp_path / "live")
    run("compact-stream", "users", "--warehouse", tmp_path / "live")
    run("stream-result", "users", "--warehouse", tmp_path / "live")
    assert "Ada" in capsys.readouterr().out


def test_take_over_imports_cursors_from_input(spark, tmp_path, capsys):
    input_dir = make.write_inputs(
        tmp_path / "in", [make.make_setting("dm_users", "2024-06-10 08:15:00")]
    )
    run("take-over", "--input", input_dir, "--warehouse", tmp_path / "dwh")
    assert re.search("dm_users .*2024-06-10 08:15:00", capsys.readouterr().out)


def test_each_city_has_its_own_endpoint(spark):
    argv = "pull-new --warehouse w --input i --url https://c{city}.invalid --cities 3 4".split()
    services = cli.Context(spark, cli.build_parser().parse_args(argv)).services()
    assert [service.city_id for service in services] == [3, 4]


def test_malformed_date_is_rejected(tmp_path):
    with pytest.raises(SystemExit):
        run("close-month", "--warehouse", tmp_path, "--run-date", "April")

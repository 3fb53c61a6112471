"""CLI for scheduled and manual runs. A failed job exits with a non-zero status."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.times import as_moment
from dishledger.learning import forecast, ratings, recommendations, risks, segments
from dishledger.model.star import StoredStarSchema, create_views
from dishledger.plans import (
    daily,
    exchange,
    exports,
    housekeeping,
    ingest,
    monthly,
    repairs,
    takeover,
)
from dishledger.queries.catalog import QUERIES
from dishledger.reports import (
    audits,
    couriers,
    customers,
    restaurants,
    staging_health,
    warehouse_health,
)
from dishledger.session import build_session
from dishledger.sources.database import Database
from dishledger.sources.pages import Feed
from dishledger.sources.service import CourierService
from dishledger.sources.staging import (
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_PAGES,
    EVENTS,
    SETTINGS,
    Staging,
    get_input_path,
)
from dishledger.sources.warehouse import Warehouse
from dishledger.streaming.delivery_match import DeliveryMatchStream
from dishledger.streaming.feed import FeedIngestStream
from dishledger.streaming.hourly_sales import HourlySalesStream
from dishledger.streaming.payouts import LedgerStream, SettlementStream, UsersStream
from dishledger.streaming.runner import read_parquet_stream
from dishledger.streaming.shifts import ShiftsStream
from dishledger.streaming.stuck_orders import StuckOrdersStream

STREAMS = {
    job.name: job
    for job in (
        UsersStream,
        SettlementStream,
        LedgerStream,
        FeedIngestStream,
        HourlySalesStream,
        DeliveryMatchStream,
        StuckOrdersStream,
        ShiftsStream,
    )
}

REPORTS = {
    "order_totals": audits.order_totals,
    "order_revenue_audit": audits.order_findings,
    "shared_product_ids": audits.shared_products,
    "mart_reconciliation": audits.reconciliation,
    "order_status_flips": audits.status_flips,
    "delivery_revisions": audits.delivery_revisions,
    "sale_price_audit": audits.sale_prices,
    "settlement_by_order": restaurants.settlement_by_order,
    "settlement_rollup": restaurants.settlement_rollup,
    "restaurant_payout_carryover": restaurants.payout_carryover,
    "restaurant_revenue_trend": restaurants.revenue_trend,
    "top_products": restaurants.top_products,
    "restaurant_service_levels": restaurants.service_levels,
    "courier_pay_per_delivery": couriers.pay_per_delivery,
    "courier_tier_moves": couriers.tier_moves,
    "courier_rating_adjusted": ratings.adjusted_ratings,
    "customer_segments": segments.customer_segments,
    "user_bonus_balance": customers.bonus_balance,
    "customer_cohorts": customers.cohorts,
    "linked_accounts": customers.linked_accounts,
    "frequent_baskets": customers.frequent_baskets,
}

# Each model is trained on the rows before a cutoff date.
MODELS = {
    "revenue_forecast": forecast.revenue_forecast,
    "low_rating_model": risks.low_rating_scores,
    "cancellation_model": risks.cancellation_scores,
    "product_recommendations": recommendations.recommend,
}

REPAIRS = {
    "star": repairs.rebuild_star,
    "delivery-keys": repairs.repair_delivery_keys,
    "settlement": repairs.repair_settlement,
    "ledger": repairs.repair_ledger,
}

_OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables, or a JDBC URL"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--run-date": {"required": True, "type": date.fromisoformat},
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first date, included",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last date, included",
    },
    "--since": {
        "default": date.min,
        "type": date.fromisoformat,
        "help": "first date, if not all",
    },
    "--until": {
        "default": date.max,
        "type": date.fromisoformat,
        "help": "last date, if not all",
    },
    "--look-back": {
        "type": int,
        "metavar": "DAYS",
        "help": "count back from each table's cursor",
    },
    "--handed-over": {
        "type": as_moment,
        "help": "first build the tables as of this time",
    },
    "--url": {
        "required": True,
        "help": "in a service's URL, {city} stands for each city's id",
    },
    "--cities": {"nargs": "+", "type": int, "default": [0], "metavar": "CITY_ID"},
    "--secrets": {"type": Path, "help": "JSON file of HTTP headers or JDBC properties"},
    "--schema": {"help": "database schema of the tables"},
    "--every": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "--files-per-batch": {"type": int},
    "stream": {"choices": STREAMS},
    "report": {"choices": REPORTS},
    "model": {"choices": MODELS},
    "part": {"choices": REPAIRS},
    "statement": {"help": "Spark SQL, such as 'select * from dm_courier_ledger'"},
    "query": {"choices": QUERIES, "metavar": "query"},
}
_STAGING = ("--input", "--secrets", "--schema")
_MAX_DISPLAY_ROWS = 100


class Context:
    """A command's parsed arguments, with factories for the resources they refer to."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    def warehouse(self) -> Warehouse:
        """Open the warehouse at its latest state."""
        return Warehouse(self.spark, self.args.warehouse)

    def secrets(self) -> dict[str, str]:
        """Read credentials from a file, so they never appear in the process list."""
        return json.loads(self.args.secrets.read_text()) if self.args.secrets else {}

    def database(self, url: str) -> Database:
        """Return the database for a JDBC URL."""
        return Database(self.spark, url, self.secrets(), self.args.schema)

    def services(self) -> list[CourierService]:
        """Return a courier service client for each city's endpoint."""
        urls = {
            city: self.args.url.replace("{city}", str(city))
            for city in self.args.cities
        }
        return [
            CourierService(self.spark, urls[c], self.secrets(), city_id=c) for c in urls
        ]

    def staging(self) -> Staging:
        """Return the staging tables from a JDBC database or a directory."""
        if self.args.input.startswith("jdbc:"):
            return self.database(self.args.input).staging()
        return Staging.in_folder(self.spark, self.args.input)


def daily_refresh(run: Context) -> DataFrame:
    """Stage both feeds from their response logs, then run the daily load."""
    daily.run_daily_refresh(run.warehouse(), run.staging(), run.args.run_date)
    return status(run)


def daily_load(run: Context) -> DataFrame:
    """Run only the daily load, after another command has staged the feeds."""
    daily.load_day(run.warehouse(), run.staging(), run.args.run_date)
    return status(run)


def catch_up(run: Context) -> DataFrame:
    """Stage the feeds and run the daily load for each missed date in a range."""
    daily.catch_up(run.warehouse(), run.staging(), run.args.first, run.args.last)
    return status(run)


def catch_up_loads(run: Context) -> DataFrame:
    """Run only the daily load for each missed date, when another system stages the feeds."""
    daily.catch_up_loads(run.warehouse(), run.staging(), run.args.first, run.args.last)
    return status(run)


def take_over(run: Context) -> DataFrame:
    """Migrate the cursors from the input's wf_settings, so the next load resumes from them."""
    warehouse = run.warehouse()
    staging = run.staging()
    if run.args.handed_over:
        star = takeover.build_migration_star(warehouse, staging, run.args.handed_over)
        takeover.migrate_tables(warehouse, star, staging.raw(SETTINGS))
    takeover.migrate_cursors(warehouse, staging.raw(SETTINGS))
    return status(run)


def close_month(run: Context) -> None:
    """Compute courier pay for the month of the run date."""
    monthly.close_month(run.warehouse(), run.args.run_date)


def backfill_ledger(run: Context) -> None:
    """Compute courier pay for every month that overlaps a date range."""
    monthly.update_ledger(run.warehouse(), run.args.since, run.args.until)


def pull_feeds(run: Context) -> None:
    """Fetch and stage the courier roster and a date range of deliveries from the live service."""
    exchange.pull_feeds(run.warehouse(), run.services(), run.args.first, run.args.last)


def pull_new(run: Context) -> None:
    """Fetch and stage new records from the live service, resuming from each city's cursors."""
    staged_df = run.staging().raw(DELIVERIES)
    exchange.resume_feeds(run.warehouse(), run.services(), staged_elsewhere=staged_df)


def stage_days(run: Context) -> None:
    """Stage or restage a date range from the delivery response log."""
    deliveries = Feed(run.staging().raw(DELIVERY_PAGES))
    ingest.stage_delivery_days(
        run.warehouse(), deliveries, run.args.since, run.args.until
    )


def resume_feeds(run: Context) -> None:
    """Incrementally stage both response logs from the saved time cursor and offsets."""
    warehouse = run.warehouse()
    staging = run.staging()
    deliveries = Feed(staging.raw(DELIVERY_PAGES))
    ingest.stage_next_deliveries(
        warehouse, deliveries, staged_elsewhere=staging.raw(DELIVERIES)
    )
    ingest.stage_couriers_from_offset(warehouse, Feed(staging.raw(COURIER_PAGES)))


def check_staging(run: Context) -> DataFrame:
    """Validate all staged payloads without loading them, and quarantine the invalid ones."""
    return housekeeping.quarantine_staging(run.warehouse(), run.staging())


def load_whole_batches(run: Context) -> DataFrame:
    """Load staged batches into typed tables, skipping any batch with an invalid payload."""
    return housekeeping.load_batches_atomically(run.warehouse(), run.staging())


def compact_events(run: Context) -> DataFrame:
    """Deduplicate the event log and store it partitioned by day and sorted by time."""
    return housekeeping.compact_events(run.warehouse(), run.staging().raw(EVENTS))


def compact_tables(run: Context) -> None:
    """Compact the data directories added by the daily loads."""
    housekeeping.compact_tables(run.warehouse())


def repair(run: Context) -> DataFrame | None:
    """Repair part of the warehouse to account for late-arriving rows."""
    return REPAIRS[run.args.part](run.warehouse())


def reload_late_rows(run: Context) -> DataFrame:
    """Load rows skipped since a date or within a lookback window, and restate the settlement."""
    days = run.args.look_back
    since = as_moment(run.args.since) if days is None else timedelta(days=days)
    return repairs.reload_late_rows(run.warehouse(), since)


def export(run: Context) -> None:
    """Export the flat sales table and monthly statements, and print their manifest paths."""
    warehouse = run.warehouse()
    star = StoredStarSchema(warehouse)
    exports.export_flat_sales(warehouse, star)
    exports.export_statements(warehouse, star)
    for table in (exports.FLAT_SALES, exports.STATEMENTS):
        print(exports.get_manifest_path(warehouse, table))


def send_marts(run: Context) -> None:
    """Upsert the changed rows of both marts into a database."""
    exchange.send_marts(run.warehouse(), run.database(run.args.url))


def stream(run: Context) -> None:
    """Stream the input tables, which must be directories, into the job's dedicated warehouse."""
    args, job = run.args, STREAMS[run.args.stream]()
    streams = {
        table: read_parquet_stream(
            run.spark, table, get_input_path(args.input, table), args.files_per_batch
        )
        for table in job.inputs
    }
    job.start(run.warehouse(), streams, args.every).awaitTermination()


def stream_result(run: Context) -> DataFrame:
    """Read a streaming job's current output."""
    return STREAMS[run.args.stream]().result(run.warehouse())


def compact_stream(run: Context) -> None:
    """Drop superseded rows from a streaming job's tables. The job must be stopped."""
    STREAMS[run.args.stream]().compact(run.warehouse())


def report(run: Context) -> DataFrame:
    """Compute a report from the stored dimensions and facts."""
    return REPORTS[run.args.report](StoredStarSchema(run.warehouse()))


def predict(run: Context) -> DataFrame:
    """Train a model on the stored rows before the run date, and predict from that date onward."""
    return MODELS[run.args.model](StoredStarSchema(run.warehouse()), run.args.run_date)


def sql(run: Context) -> DataFrame:
    """Run SQL over the stored dimensions, facts and marts."""
    create_views(run.warehouse())
    return run.spark.sql(run.args.statement)


def query(run: Context) -> DataFrame:
    """Run a named query directly against a directory of input tables."""
    return QUERIES[run.args.query](run.spark, run.args.input)


def status(run: Context) -> DataFrame:
    """Show the size, control total and cursor of each table."""
    return daily.summary(run.warehouse())


def backlog(run: Context) -> DataFrame:
    """Count the staged rows newer than each warehouse cursor."""
    warehouse = run.warehouse()
    cursors = {
        name: warehouse.cursor_time(name) for name in staging_health.CURSOR_ENTITIES
    }
    return staging_health.summarize_backlog(run.staging(), cursors)


def check_integrity(run: Context) -> None:
    """Fail if the warehouse has duplicate keys or orphaned foreign keys."""
    violations = (
        warehouse_health.integrity(run.warehouse())
        .filter("violating_rows > 0")
        .collect()
    )
    if violations:
        raise SystemExit("\n".join(map(str, violations)))


def rows_left_out(run: Context) -> DataFrame:
    """Count the quarantined and rejected rows by reason."""
    return warehouse_health.count_rejected_rows(run.warehouse())


def unused_folders(run: Context) -> None:
    """Print the directories that the latest warehouse state no longer references."""
    print(*run.warehouse().unused_folders(), sep="\n")


_COMMANDS: dict[Callable[[Context], DataFrame | None], tuple[str, ...]] = {
    daily_refresh: ("--warehouse", "--run-date", *_STAGING),
    daily_load: ("--warehouse", "--run-date", *_STAGING),
    catch_up: ("--warehouse", "--first", "--last", *_STAGING),
    catch_up_loads: ("--warehouse", "--first", "--last", *_STAGING),
    take_over: ("--warehouse", "--handed-over", *_STAGING),
    close_month: ("--warehouse", "--run-date"),
    backfill_ledger: ("--warehouse", "--since", "--until"),
    pull_feeds: ("--warehouse", "--url", "--cities", "--secrets", "--first", "--last"),
    pull_new: ("--warehouse", "--url", "--cities", *_STAGING),
    stage_days: ("--warehouse", "--since", "--until", *_STAGING),
    resume_feeds: ("--warehouse", *_STAGING),
    check_staging: ("--warehouse", "--output", *_STAGING),
    load_whole_batches: ("--warehouse", "--output", *_STAGING),
    compact_events: ("--warehouse", "--output", *_STAGING),
    compact_tables: ("--warehouse",),
    repair: ("part", "--warehouse", "--output"),
    reload_late_rows: ("--warehouse", "--since", "--look-back", "--output"),
    export: ("--warehouse",),
    send_marts: ("--warehouse", "--url", "--secrets", "--schema"),
    stream: ("stream", "--input", "--warehouse", "--every", "--files-per-batch"),
    stream_result: ("stream", "--warehouse", "--output"),
    compact_stream: ("stream", "--warehouse"),
    report: ("report", "--warehouse", "--output"),
    predict: ("model", "--warehouse", "--run-date", "--output"),
    sql: ("statement", "--warehouse", "--output"),
    query: ("query", "--input", "--output"),
    status: ("--warehouse",),
    backlog: ("--warehouse", *_STAGING),
    check_integrity: ("--warehouse",),
    rows_left_out: ("--warehouse", "--output"),
    unused_folders: ("--warehouse",),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subcommand named after each function in `_COMMANDS`."""
    parser = ArgumentParser("dishledger", description=__doc__)
    parser.set_defaults(output=None)
    commands = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write or show its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.command(
        Context(SparkSession.getActiveSession() or build_session(), args)
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)

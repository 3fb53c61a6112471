"""Streaming jobs, run to completion by replaying the input tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishledger.queries.common import create_temp_warehouse
from dishledger.streaming.delivery_match import DeliveryMatchStream
from dishledger.streaming.feed import FeedIngestStream
from dishledger.streaming.hourly_sales import HourlySalesStream
from dishledger.streaming.payouts import LedgerStream, SettlementStream, UsersStream
from dishledger.streaming.runner import StreamJob, replay_as_streams
from dishledger.streaming.shifts import ShiftsStream
from dishledger.streaming.stuck_orders import StuckOrdersStream


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: StreamJob
) -> DataFrame:
    return job.drain(
        create_temp_warehouse(spark), replay_as_streams(spark, job.inputs, data_dir)
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user dimension from a stream of out-of-order documents."""
    return _run_stream_to_completion(spark, data_dir, UsersStream())


def stream_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the restaurant settlement from four streams, including late-arriving rows."""
    return _run_stream_to_completion(spark, data_dir, SettlementStream())


def stream_courier_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update month-to-date courier pay from all six streams."""
    return _run_stream_to_completion(spark, data_dir, LedgerStream())


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each distinct version of a delivery once as feed pages arrive."""
    return _run_stream_to_completion(spark, data_dir, FeedIngestStream())


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and bonuses by hour, before orders are settled."""
    return _run_stream_to_completion(spark, data_dir, HourlySalesStream())


def stream_order_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join closed orders to their deliveries, regardless of which arrives first."""
    return _run_stream_to_completion(spark, data_dir, DeliveryMatchStream())


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for orders that stayed open for more than two hours."""
    return _run_stream_to_completion(spark, data_dir, StuckOrdersStream())


def stream_courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts."""
    return _run_stream_to_completion(spark, data_dir, ShiftsStream())

"""Run a job over streams of input tables, committing each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from dishledger.files import list_names
from dishledger.operators.merge import union_all
from dishledger.scratch import cached, new_temp_path, short_lived_scratch
from dishledger.session import in_parallel
from dishledger.sources.staging import InputTable, get_input_path
from dishledger.sources.warehouse import Snapshot, Transaction, Warehouse
from dishledger.streaming.journal import Journal

InputFrames = Mapping[InputTable, DataFrame]

# Placeholder table for the stream of keys whose state store entry changed in a micro-batch.
CHANGED_KEYS = InputTable("touched", "")

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_BATCHES_PER_COMPACTION = 100
# Small row groups let Spark split a replayed file across several tasks.
_REPLAY_ROW_GROUP_BYTES = 2 << 20


class StreamJob(ABC):
    """Base class for jobs that incrementally update stored tables from streams of their `inputs`.

    Jobs do not use watermarks, because rows can arrive weeks late and must still be processed.
    Instead, the state store tracks which day or month partitions each key appears in.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[InputTable, ...]]
    journals: ClassVar[tuple[Journal, ...]] = ()

    def upstream(self, streams: InputFrames) -> InputFrames:
        """Transform the inputs into the streams passed to `apply`, with at most one aggregation."""
        return streams

    @abstractmethod
    def apply(self, update: Transaction, batch: InputFrames) -> None:
        """Apply one micro-batch of each input to the stored tables."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Read the job's result from the stored tables."""

    def start(
        self,
        warehouse: Warehouse,
        streams: InputFrames,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Without a `trigger_interval`, it processes the backlog and stops.

        The checkpoint is stored in the warehouse, which must not be shared with another job.
        """
        checkpoint = f"{warehouse.root}/_checkpoint"
        if warehouse.version and not warehouse.cursor(self.name):
            raise ValueError(
                f"{warehouse.root} is in use by another job than {self.name}"
            )
        if warehouse.version and not list_names(warehouse.spark, checkpoint):
            raise ValueError(
                f"{checkpoint} is missing, so new batches would pass for replays"
            )
        transformed_streams = self.upstream(streams)
        tagged_df = union_all(
            df.select(struct("*").alias(table.name))
            for table, df in transformed_streams.items()
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Stateful operators must run once for each batch, even one that is then skipped.
                batch_df.write.format("noop").mode("append").save()
                # Spark disables AQE for stateful queries, but the remaining work is stateless.
                batch_df.sparkSession.conf.set(
                    _AQE_ENABLED_KEY, warehouse.spark.conf.get(_AQE_ENABLED_KEY)
                )
                frames = {
                    table: batch_df.filter(isnotnull(table.name)).select(
                        f"{table.name}.*"
                    )
                    for table in transformed_streams
                }
                self.process(warehouse, frames, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            tagged_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def drain(self, warehouse: Warehouse, streams: InputFrames) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start(warehouse, streams).awaitTermination()
        return self.result(warehouse)

    def process(self, warehouse: Warehouse, batch: InputFrames, batch_id: int) -> bool:
        """Commit a batch's changes to all tables atomically. Return False if already committed."""
        if batch_id <= warehouse.cursor(self.name).get("batch_id", -1):
            return False
        if batch_id and batch_id % _BATCHES_PER_COMPACTION == 0:
            self.compact(warehouse)
        with short_lived_scratch(warehouse.spark), warehouse.update() as update:
            self.apply(update, batch)
            update.save_cursor(self.name, batch_id=batch_id)
        return True

    def compact(self, warehouse: Warehouse) -> None:
        """Drop superseded versions and merge small files. A running job calls this periodically."""
        with warehouse.update() as update:
            for journal in self.journals:
                journal.compact(update)


def collect_distinct_periods(df: DataFrame, periods_col: Column | str) -> set[str]:
    """Collect the distinct days or months in an array column as strings."""
    periods_df = df.select(explode(periods_col).alias("period")).distinct()
    return {str(period) for (period,) in periods_df.collect()}


def read_parquet_stream(
    spark: SparkSession,
    table: InputTable,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files under `path` as a stream."""
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def replay_as_streams(
    spark: SparkSession, inputs: Sequence[InputTable], input_dir: str, batches: int = 3
) -> InputFrames:
    """Replay the tables in `input_dir` as streams of about `batches` micro-batches each.

    A micro-batch reads whole files, so a table with too few is first split into temporary files.
    """

    def replay_table(table: InputTable) -> DataFrame:
        path = get_input_path(input_dir, table)
        df = spark.read.schema(table.schema).parquet(path)
        if len(df.inputFiles()) < max(batches, 2):
            path = new_temp_path(spark, table.name)
            writer = df.write.option("parquet.block.size", _REPLAY_ROW_GROUP_BYTES)
            writer.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(path)
            df = spark.read.schema(table.schema).parquet(path)
        return read_parquet_stream(
            spark, table, path, ceil(len(df.inputFiles()) / batches)
        )

    return dict(
        zip(
            inputs,
            in_parallel(spark, [partial(replay_table, table) for table in inputs]),
        )
    )

"""Run NumPy code on the executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishledger.files import resolve_hadoop_path
from dishledger.scratch import new_temp_path

BATCH_BYTES = 8 << 20
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BYTES = 1 << 20
_PACKAGE = Path(__file__).resolve().parents[1]
_prepared_app_ids: set[str] = set()


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    text_bytes: int = _TEXT_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each batch. It must return one array or list per column of `schema`.

    Batches with a `text` column are first split on row boundaries into chunks of about
    `text_bytes`, so task memory scales with that limit and the longest text, not partition size.
    """
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, text_bytes):
                columns = map(_as_type, batch_fn(chunk), arrow_schema.types)
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_batch(
    batch: pa.RecordBatch, text_bytes: int = _TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split into consecutive chunks of at most `text_bytes` of `text`, excluding each last row."""
    sizes = np.zeros(batch.num_rows, np.int64)
    if "text" in batch.schema.names:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        offsets(sizes)[:-1] // text_bytes, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, counts)


def get_texts(batch: pa.RecordBatch) -> list[str]:
    """Return the `text` column as a list, replacing nulls with empty strings."""
    return batch["text"].fill_null("").to_pylist()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    output_offsets = np.cumsum(counts) - counts
    return np.repeat(starts - output_offsets, counts) + np.arange(counts.sum())


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors."""
    spark.conf.set(
        _BATCH_SIZE_SETTING, spark.conf.get(_BATCH_SIZE_SETTING, str(BATCH_BYTES))
    )
    app_id = spark.sparkContext.applicationId
    if app_id in _prepared_app_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    fs, zip_path = resolve_hadoop_path(
        spark, f"{new_temp_path(spark, _PACKAGE.name)}.zip"
    )
    stream = fs.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
    _prepared_app_ids.add(app_id)


def _as_type(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

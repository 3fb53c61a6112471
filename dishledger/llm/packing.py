"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from dishledger.llm.batches import (
    BATCH_BYTES,
    map_batches,
    offsets,
    prepare_executors,
    concat_ranges,
)
from dishledger.llm.bins import pack_items
from dishledger.llm.tokens import Encoder
from dishledger.scratch import pin

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces that fit a sequence.

    All pieces but the first have exactly `capacity` tokens. Each row has `doc_id`, a zero-based
    `piece` index, its `start` token offset in the document, `length`, and `ids` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`. Every
    row is tokenized in full, including duplicates and rows with a null ID.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
        full_pieces, remainder = np.divmod(np.diff(bounds), capacity)
        row = np.repeat(np.arange(batch.num_rows), full_pieces + 1)
        piece = concat_ranges(np.zeros_like(remainder), full_pieces + 1)
        ends = remainder[row] + 1 + piece * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
        return [batch["doc_id"].take(row), piece, ends - lengths, lengths, packed_ids]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select("doc_id", "text"), tokenize_batch, schema, BATCH_BYTES
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, shard_pieces: int = 8192
) -> DataFrame:
    """Assign each row a `sequence_id` and the `offset` of its `length` tokens in that sequence.

    A full piece is its own sequence. The rest are hash-partitioned into shards of about
    `shard_pieces`, each bin-packed by best fit and then by swaps between underfull sequences. Every
    shard has the corpus's length distribution, so sharding wastes about half a sequence per shard.

    Other columns are preserved; existing `sequence_id` and `offset` columns are replaced. A length
    that is null or outside 1 to `capacity` raises an error. Empty input returns no rows.
    """
    prepare_executors(pieces.sparkSession)
    fits = col("length").between(1, capacity)
    size = when(fits, col("length")).otherwise(raise_error(lit("A piece does not fit")))
    # Materialize the generated row IDs so they stay stable across task retries.
    indexed = pin(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            size.alias("size"),
            monotonically_increasing_id().alias("number"),
        )
    )
    short_pieces = indexed.filter(col("size") < capacity)
    num_shards = short_pieces.count() // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        bins, bin_offsets = np.array(pack_items(shard["size"].to_pylist(), capacity)).T
        # Use the row ID of each sequence's first piece as its sequence ID.
        sequence_ids = np.zeros(bins.max() + 1, np.int64)
        sequence_ids[bins[bin_offsets == 0]] = shard["number"].to_numpy()[
            bin_offsets == 0
        ]
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids[bins],
                "offset": bin_offsets,
            }
        )

    schema = StructType([indexed.schema["row"]])
    schema = schema.add("sequence_id", LongType()).add("offset", LongType())
    sharded = short_pieces.withColumn(
        "shard", pmod(xxhash64("number"), lit(num_shards))
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    full_pieces = indexed.filter(col("size") == capacity).select(
        "row", "number", lit(0)
    )
    return packed.union(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its ordered `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )

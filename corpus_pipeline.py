"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. All stages except the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dishledger.llm.decontamination import drop_contaminated
from dishledger.llm.language import drop_unidentified, fit_languages
from dishledger.llm.near_duplicates import drop_near_duplicates
from dishledger.llm.packing import tokenize_and_split, pack_pieces
from dishledger.llm.queries import read_table
from dishledger.llm.secret_scan import redact_secrets
from dishledger.llm.tokens import Encoder
from dishledger.scratch import pin
from dishledger.session import configure_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear match in compression-based language ID."""
    configure_session(spark)
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (5-word shingles, 0.8 similarity), keeping each group's lowest id."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`, without dropping any documents."""
    configure_session(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids and position in a packed 2048-token sequence."""
    configure_session(spark)
    return pack_pieces(tokenize_and_split(docs, Encoder()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs

"""Run each corpus operator on a directory of tables with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    sha2,
    size,
    transform,
    when,
)

from dishledger.llm.decontamination import flag_contaminated
from dishledger.llm.language import fit_languages, identify_languages
from dishledger.llm.main_text import extract_main_text
from dishledger.llm.near_duplicates import find_near_duplicates
from dishledger.llm.packing import tokenize_and_split, pack_pieces
from dishledger.llm.repeats import remove_repeats
from dishledger.llm.secret_scan import STRONG_RULES, scan_secrets
from dishledger.llm.token_counts import length_histogram
from dishledger.llm.tokens import Encoder
from dishledger.llm.top_k import top_k
from dishledger.llm.toxicity import fit_toxicity, score_toxicity
from dishledger.session import configure_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th vector, quantised to steps of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions and checksums."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"), Encoder())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
          FROM split)
    WHERE next_word IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact token-length histogram, with totals, quantiles and truncated totals."""
    return length_histogram(read_table(spark, data_dir, "documents"), Encoder())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as `kind:start:end`, with counts and a digest of strong matches."""

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    strong_matches = F.filter("secrets", lambda x: ~x["weak"])
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in STRONG_RULES],
        sha2(format_spans(strong_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% `held_out` fold's labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    models = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, models).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` fold from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and 50-word passages that also appear in an earlier document."""
    return remove_repeats(read_table(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds

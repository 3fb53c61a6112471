"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic texts."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dishledger.llm.batches import map_batches, get_texts
from dishledger.llm.kneser_ney import PASSAGE_COLUMNS, PassageScores, count_ngrams
from dishledger.llm.model_tables import (
    StoredModels,
    estimate_models,
    build_bloom_filter,
    build_word_models,
)
from dishledger.llm.steps import shuffle_hash_join, passing_steps, settle

# Length normalization limits a passage's effective length to this many bigrams.
_REFERENCE_LENGTH = 250
_HASH_RANGE = 1 << 40


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 1_000_000,
    min_frequency: float = 1e-6,
    discount: float = 0.75,
) -> StoredModels:
    """Fit the models on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Up to `max_examples` labels are sampled by a hash of the id. This limit allows a broadcast
    join, so no text is shuffled. Spark counts n-grams over the full texts. Every n-gram seen at
    least twice is stored, regardless of input size; singletons contribute through the model's
    backoff counts. Up to `1 / min_frequency` of the most frequent bigrams, and as many words and
    stems, are held in memory. The rest stay in tables and are joined, so `min_frequency` does not
    affect the scores.

    Null ids, labels and texts are ignored. An id with conflicting labels is treated as toxic, and
    duplicate texts keep only the smallest id. With no training examples, no text is toxic.
    """
    resolved_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = resolved_labels.filter(
        sample_key * resolved_labels.count() < max_examples
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)

    texts = docs.select("doc_id", "text").dropna()
    deduplicated_labels = settle(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text"), "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
    )
    batch_counts = map_batches(
        texts.join(F.broadcast(deduplicated_labels), "doc_id").select("text", "toxic"),
        lambda batch: count_ngrams(
            get_texts(batch), batch["toxic"].to_numpy(zero_copy_only=False)
        ),
        "key long, total long, positive long",
        text_bytes=2 << 20,
    )
    ngram_counts = batch_counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in ("total", "positive")]
    )
    with passing_steps(docs.sparkSession) as persist:
        models = estimate_models(
            settle(ngram_counts.filter("total > 1")), discount, min_frequency
        )
        rare_words = persist(models.rare_words)
        rare_pairs = persist(models.rare_pairs)
    return replace(models, rare_words=rare_words, rare_pairs=rare_pairs)


def score_toxicity(
    docs: DataFrame, models: StoredModels, *, passage_words: int = 500
) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and `predicted` (1 if `score` >= 0.5).

    The full text is split into passages of at most `passage_words` words with 50% overlap. Each
    gets a length-normalized toxic to non-toxic likelihood ratio. The text's odds are the prior odds
    times the mean ratio, so a toxic passage is still detected in a long, otherwise harmless text.
    `log_ratio` is the toxic minus the non-toxic log-likelihood per bigram over the full text.

    A null or empty text scores the prior, the fraction of toxic training examples. Each row is
    scored from its text alone, including duplicate rows and rows with a null id.
    """
    prior_log_odds = models.prior_log_odds

    def score_batch(batch: pa.RecordBatch) -> list:
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["passages"].value_lengths()
        )
        _, *score_arrays = (
            field.to_numpy() for field in batch["passages"].flatten().flatten()
        )
        passages = PassageScores(row_indices, *score_arrays).overlapped()
        _, row_starts, counts = np.unique(
            passages.row, return_index=True, return_counts=True
        )
        normalized = (
            passages.log_ratio
            * _REFERENCE_LENGTH
            / (passages.length + _REFERENCE_LENGTH)
        )
        log_mean_ratio = np.logaddexp.reduceat(normalized, row_starts) - np.log(counts)
        scores = np.exp(-np.logaddexp(0, -prior_log_odds - log_mean_ratio))
        log_ratios, lengths = np.add.reduceat(
            [passages.log_ratio, passages.length], row_starts, axis=1
        )
        return [
            batch["doc_id"],
            scores,
            np.int32(scores >= 0.5),
            log_ratios / np.maximum(lengths, 1),
        ]

    sorted_passages = sort_array(collect_list(struct("passage", "log_ratio", "length")))
    by_row = _score_passages(docs, models, (passage_words + 1) // 2).groupBy(
        "row", "doc_id"
    )
    schema = "doc_id long, score double, predicted int, log_ratio double"
    return map_batches(
        by_row.agg(sorted_passages.alias("passages")), score_batch, schema
    )


def _score_passages(docs: DataFrame, models: StoredModels, max_words: int) -> DataFrame:
    """Compute `log_ratio` and `length` per `passage`, shuffling rare n-grams but no text."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent_models = broadcast(models.frequent)
    bloom_filters = broadcast(
        (
            build_bloom_filter(models.rare_words, "word"),
            build_bloom_filter(models.rare_pairs, "key"),
        )
    )

    def score_frequent_ngrams(batch: pa.RecordBatch) -> list:
        row_indices, *columns = frequent_models.value.passages(
            get_texts(batch), max_words, *bloom_filters.value
        )
        return [
            batch["row"].take(row_indices),
            batch["doc_id"].take(row_indices),
            *columns,
        ]

    def add_rare_ngram_scores(batch: pa.RecordBatch) -> list:
        matched_words = pa.Table.from_struct_array(batch["found"].flatten())
        rare_models = build_word_models(
            matched_words, frequent_models.value.backoff[:, -1]
        )
        log_ratios, lengths = frequent_models.value.weigh_pending(
            batch["pending"], rare_models
        )
        return [
            *batch.select(["row", "doc_id", "passage"]).columns,
            batch["log_ratio"].to_numpy()
            + batch["gain"].fill_null(0).to_numpy()
            + log_ratios,
            batch["length"].to_numpy() + lengths,
        ]

    # Document ids may be null or duplicated, so rows and passages get surrogate ids, which are
    # materialized before use.
    surrogate_id = monotonically_increasing_id()
    texts = docs.select(surrogate_id.alias("row"), "doc_id", "text")
    partial_scores = map_batches(
        texts, score_frequent_ngrams, f"row long, doc_id long, {PASSAGE_COLUMNS}"
    )
    passages = settle(partial_scores.withColumn("passage", surrogate_id))

    def lookup_ngrams(
        array_column: str, table: DataFrame, join_key: str, agg_expr: Column
    ) -> DataFrame:
        lookup_keys = passages.select("passage", explode(array_column).alias(join_key))
        return (
            shuffle_hash_join(lookup_keys, table, join_key, "inner")
            .groupBy("passage")
            .agg(agg_expr)
        )

    word_entries = collect_list(struct(*models.rare_words.columns)).alias("found")
    words = lookup_ngrams("words", models.rare_words, "word", word_entries)
    gains = lookup_ngrams(
        "pairs", models.rare_pairs, "key", F.sum("gain").alias("gain")
    )
    enriched = shuffle_hash_join(
        shuffle_hash_join(passages.drop("words", "pairs"), words, "passage"),
        gains,
        "passage",
    )
    schema = "row long, doc_id long, passage long, log_ratio double, length long"
    return map_batches(enriched, add_rare_ngram_scores, schema)

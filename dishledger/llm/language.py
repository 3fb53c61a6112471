"""Compression-based language identification, using one zstandard dictionary per language."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from dishledger.llm.batches import prepare_executors

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_HASH_RANGE = 1 << 40
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
# Texts are compressed in segments. Otherwise a long text would soon act as its own dictionary,
# and all languages would score about the same.
_SEGMENT_BYTES = 1024
# Appended to every text, or zstandard would leave short ones uncompressed under any dictionary.
_PADDING = bytes(32)
# Short matches and no headers, so that even a few words affect the compressed size.
_COMPRESSION_PARAMS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 1,
    "min_match": 4,
    "write_content_size": False,
}


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content zstandard dictionary for each language, the most frequent language first."""

    dictionaries: dict[str, bytes]


def fit_languages(
    docs: DataFrame,
    *,
    examples: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> LanguageModel:
    """Build dictionaries from rows with a non-null `lang` and at least one letter in `text`.

    The sample is bounded: for each language, the middle `excerpt_chars` of `examples` texts, chosen
    by hash. Excerpts are deduplicated so that copies cannot dominate the sample. Raises
    `ValueError` if there are more than `max_languages` languages.
    """
    start = greatest(((length("text") - excerpt_chars) / 2).cast("int"), lit(0)) + 1
    excerpts = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        "lang", substring("text", start, excerpt_chars).alias("excerpt")
    )
    counts = excerpts.groupBy("lang").agg(approx_count_distinct("excerpt").alias("n"))
    count_by_lang = dict(
        counts.orderBy(desc("n"), "lang").limit(max_languages + 1).collect()
    )
    if len(count_by_lang) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")
    if not count_by_lang:
        return LanguageModel({})

    # Shuffle only about twice the sample size, so a frequent language does not become a hot key.
    hash_fraction = pmod(xxhash64("excerpt"), lit(_HASH_RANGE)) / _HASH_RANGE
    lang_count = create_map(*map(lit, chain(*count_by_lang.items())))[col("lang")]
    candidates = excerpts.where(hash_fraction * lang_count < 2 * examples).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "excerpt")
    )
    sample = (
        candidates.withColumn("rank", rank).where(col("rank") <= examples).collect()
    )

    by_language = {lang: [] for lang in count_by_lang}
    for row in sorted(sample, key=lambda row: row.rank):
        by_language[row.lang].append(row.excerpt)
    return LanguageModel(
        {lang: _normalize_text(" ".join(texts)) for lang, texts in by_language.items()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.01
) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` and whether the prediction is `rejected`.

    `lang_pred` is the language whose dictionary compresses the whole text best; ties go to the most
    frequent. `score` is the margin: the relative size reduction over the runner-up, or 1 if there
    is only one language. Predictions with a margin below `min_margin` are rejected.

    If the text is null or has no letters, or the model is empty, the prediction is `und` with a
    score of 0 and is rejected. Every row is classified by its text alone, including duplicates and
    rows with a null ID.
    """
    prediction = _build_prediction_column(docs.sparkSession, model, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.01
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, without a shuffle."""
    return docs.where(
        ~_build_prediction_column(docs.sparkSession, model, min_margin)["rejected"]
    )


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, min_margin: float
) -> Column:
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(sample)
            for lang, sample in model.dictionaries.items()
        }
        for texts in batches:
            predictions = [
                _predict_language(text.as_py() or "", compressors, min_margin)
                for text in texts
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    prepare_executors(spark)
    return arrow_udf(predict_batches, from_arrow_type(_PREDICTION_TYPE))("text")


def _predict_language(
    text: str, compressors: dict[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple[str, float, bool]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    data = _normalize_text(text)
    segments = [
        data[i : i + _SEGMENT_BYTES] for i in range(0, len(data), _SEGMENT_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, segments)))
        for lang, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
    return best, margin, margin < min_margin


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_text(text: str) -> bytes:
    """Lowercase and pad the text, removing the ASCII digits and punctuation all languages share."""
    return (
        f" {text} ".lower().encode().translate(_WHITESPACE_TABLE, _IGNORED_BYTES)
        + _PADDING
    )

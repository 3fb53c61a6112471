"""Test the toxic and non-toxic language models and their held-out accuracy. Insults are made up."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dishledger.llm.batches import BATCH_BYTES
from dishledger.llm.kneser_ney import EncodedWords
from dishledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import rows
from tests.llm.corpus import table, words

LABELS_SCHEMA = "doc_id long, toxic int"
# Only this bigram is toxic; its words are non-toxic individually or in reverse order.
TOXIC_PHRASE = "wet sock"


def write(rng, is_toxic, length=None):
    tokens = words(rng, length or rng.randint(30, 200), syllables="ba ce di fo")
    for i in range(0, len(tokens), 30):
        insult = rng.choice(["grubnik", "Snarfle!", TOXIC_PHRASE])
        tokens[i] = f"sock wet {tokens[i]} {insult if is_toxic else ''}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    docs = [(doc_id, write(rng, doc_id % 5 == 0)) for doc_id in range(500)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    duplicate_ids = range(1000, 1200)
    docs += [(doc_id, "an innocent bystander, you grubnik") for doc_id in duplicate_ids]
    labels += [(doc_id, 1) for doc_id in duplicate_ids]
    docs += [(None, "grubnik"), (600, None), docs[0]]
    labels += [(None, 0), (600, 1), (450, None), (0, 0), (999, 1)]
    return table(spark, docs), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def models(examples):
    return fit_toxicity(*examples)


def test_classifies_held_out_texts(examples, models):
    scored_df = score_toxicity(examples[0].filter("doc_id between 400 and 499"), models)
    assert rows(scored_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(400, 500)
    ]


@pytest.mark.parametrize("context", ["wet", "baba", "grubnik", "unheard"])
def test_next_word_probabilities_sum_to_one_for_each_model(models, context):
    (context_id,) = EncodedWords.of([context]).vocabulary
    unknown_word_id = 2**31 - 1
    next_word_ids = np.append(models.words, unknown_word_id)
    totals = models.probabilities(context_id << 32 | next_word_ids).sum(axis=1)
    assert totals == pytest.approx([1, 1])


def test_prediction_depends_on_word_order_not_length_or_duplicate_examples(
    spark, models
):
    rng = Random(2)
    texts = [f"baba {TOXIC_PHRASE} cedi", "baba sock wet cedi", "an innocent bystander"]
    texts += [write(rng, True, 60), write(rng, False, 100_000)]
    scored_df = score_toxicity(table(spark, enumerate(texts)), models)
    assert [predicted for _, predicted in rows(scored_df, "doc_id", "predicted")] == [
        1,
        0,
        0,
        1,
        0,
    ]


def test_detects_toxic_passage_anywhere_in_long_non_toxic_text(spark, models):
    rng = Random(3)
    toxic = write(rng, True, 200)
    non_toxic = write(rng, False, 20_000)
    texts = [
        f"{toxic} {non_toxic}",
        f"{non_toxic} {toxic} {non_toxic}",
        f"{non_toxic} {toxic}",
        non_toxic,
    ]
    scored_df = score_toxicity(table(spark, enumerate(texts)), models)
    assert [predicted for _, predicted in rows(scored_df, "doc_id", "predicted")] == [
        1,
        1,
        1,
        0,
    ]
    assert scored_df.filter("log_ratio >= 0").isEmpty()


def test_out_of_vocabulary_word_falls_back_to_stem(spark, models):
    texts = [
        "baba grubniks cedi",
        "baba SNARFLING cedi",
        "baba unheard cedi",
        "baba cedixx cedi",
    ]
    scored_df = score_toxicity(table(spark, enumerate(texts)), models)
    assert [predicted for _, predicted in rows(scored_df, "doc_id", "predicted")] == [
        1,
        1,
        0,
        0,
    ]


def test_score_equals_class_prior_for_texts_without_words(spark, models):
    scored_df = score_toxicity(
        table(spark, [(1, None), (1, None), (None, ""), (2, "?!")]), models
    )
    assert (
        rows(scored_df, "score", "predicted") == [(pytest.approx(0.2, abs=0.01), 0)] * 4
    )


def test_training_sample_and_model_respect_size_limits(examples):
    assert len(fit_toxicity(*examples, max_examples=1).pairs) == 0
    assert 0 < len(fit_toxicity(*examples, min_frequency=1e-3).pairs) <= 1000


def test_joined_and_in_memory_scoring_match_and_detect_rare_insults(spark):
    rng = Random(4)
    texts = [write(rng, doc_id % 5 == 0) for doc_id in range(400)]
    texts += [
        f"{write(rng, False, 5)} zorbleck {write(rng, False, 5)}" for _ in range(20)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    training_dfs = table(spark, enumerate(texts)), table(spark, labels, LABELS_SCHEMA)
    held_out_texts = [
        "baba zorbleck cedi",
        "baba zorblings cedi",
        "baba unheard cedi",
        None,
    ]
    held_out_texts += [
        "baba zorbla baba zorblo",
        write(rng, True, 900),
        write(rng, False, 900),
    ]
    docs_df = table(spark, enumerate(held_out_texts))
    joined_scores, in_memory_scores = (
        np.array(
            rows(
                score_toxicity(
                    docs_df, fit_toxicity(*training_dfs, min_frequency=min_frequency)
                )
            )
        )
        for min_frequency in (0.02, 0)
    )
    assert joined_scores[:3, 2].tolist() == [1, 1, 0]
    assert joined_scores == pytest.approx(in_memory_scores, rel=1e-9)


@pytest.mark.parametrize("texts", [[], ["", "?!"]])
def test_predicts_non_toxic_without_usable_training_examples(spark, texts):
    labels_df = table(
        spark, [(doc_id, doc_id) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    models = fit_toxicity(table(spark, enumerate(texts)), labels_df)
    assert rows(score_toxicity(table(spark, []), models)) == []
    assert rows(
        score_toxicity(table(spark, [(1, "grubnik")]), models), "predicted"
    ) == [(0,)]


def test_peak_memory_is_bounded_when_counting_and_scoring_full_batch(
    examples, calls_of
):
    docs_df, _ = examples
    map_calls = calls_of(type(docs_df), "mapInArrow")
    score_toxicity(docs_df, fit_toxicity(*examples))
    count_batches, score_batches = (
        map_fn for df, map_fn, _ in map_calls if "text" in df.columns
    )

    text = write(Random(5), True, 1000)
    row = {"row": 0, "doc_id": 0, "text": text, "toxic": True}
    batch = pa.RecordBatch.from_pylist([row] * (BATCH_BYTES // len(text)))
    for map_fn in (count_batches, score_batches):
        # Warm up: the first batch builds the letter lookup table, whose size is independent of the input.
        list(map_fn([batch.slice(0, 1)]))
        tracemalloc.start()
        num_output_rows = sum(output_batch.num_rows for output_batch in map_fn([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert num_output_rows > 0 and peak_bytes < 5 * BATCH_BYTES

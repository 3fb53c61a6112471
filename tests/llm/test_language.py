"""Test language identification on held-out texts in three synthetic languages."""

from random import Random

import pytest

from dishledger.llm.language import drop_unidentified, fit_languages, identify_languages
from tests.comparing import rows
from tests.llm.corpus import get_physical_plan, generate_text, table

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ta ri mo ken sul a",
    "bb": "ta ri och ber ung ü",
    "cc": "жи ло ва ник ст",
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    langs = rng.choices(list(SYLLABLES), [2, 6, 1], k=600)
    texts = [
        generate_text(rng, rng.randint(8, 150), syllables=SYLLABLES[lang])
        for lang in langs
    ]
    edge_cases = [
        (None, None, "aa"),
        (None, "12 34", "digits"),
        (None, "unlabelled", None),
    ]
    duplicates = [(None, texts[0], langs[0])] * 300
    return table(
        spark, [*zip(range(600), texts, langs), *edge_cases, *duplicates], SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_languages(docs.filter("doc_id is null or doc_id < 400"), examples=30)


def test_training_sample_is_bounded_and_independent_of_partitioning(docs, model):
    assert list(model.dictionaries) == ["bb", "aa", "cc"]
    assert all(
        5000 < len(sample.decode()) < 30 * 520 for sample in model.dictionaries.values()
    )
    repartitioned_df = docs.filter("doc_id is null or doc_id < 400").repartition(5)
    assert fit_languages(repartitioned_df, examples=30) == model
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(docs, max_languages=2)


def test_identifies_language_of_held_out_texts(docs, model):
    held_out_df = docs.filter("doc_id >= 400")
    predictions_df = identify_languages(held_out_df, model).filter(
        "not rejected and score <= 1"
    )
    assert rows(predictions_df, "doc_id", "lang_pred") == rows(
        held_out_df, "doc_id", "lang"
    )


def test_prediction_covers_entire_long_text_and_ignores_case(spark, model):
    rng = Random(2)
    text = generate_text(rng, 5000, syllables=SYLLABLES["bb"])
    text += generate_text(rng, 50_000, syllables=SYLLABLES["aa"])
    predictions_df = identify_languages(
        table(spark, [(1, text), (1, text.upper())]), model
    )
    assert (
        rows(predictions_df, "doc_id", "lang_pred", "rejected")
        == [(1, "aa", False)] * 2
    )


def test_rejects_ties_and_texts_without_letters(spark, model):
    valid_text = generate_text(Random(3), 20, syllables=SYLLABLES["cc"])
    docs_df = table(
        spark, [(1, None), (2, ""), (3, "½ 12 😀"), (4, "語"), (None, valid_text)]
    )
    assert rows(identify_languages(docs_df, model))[1:] == [
        *[(doc_id, "und", 0, True) for doc_id in (1, 2, 3)],
        (4, "bb", 0, True),
    ]
    identified_df = drop_unidentified(docs_df, model)
    assert rows(identified_df, "text", "verdict") == [(valid_text, "clash")]
    assert (
        identified_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(identified_df)
    )


def test_handles_single_language_model_empty_model_and_empty_input(spark):
    monolingual_df = table(spark, [(1, "word", "aa")], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert rows(identify_languages(monolingual_df, fit_languages(monolingual_df))) == [
        (1, "aa", 1, False)
    ]
    assert rows(identify_languages(monolingual_df, fit_languages(empty_df))) == [
        (1, "und", 0, True)
    ]
    assert rows(identify_languages(empty_df, fit_languages(monolingual_df))) == []

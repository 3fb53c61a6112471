"""Test sketches against theoretical bounds and duplicate groups against an all-pairs comparison."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishledger.llm.jaccard import Jaccard
from dishledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from dishledger.llm.similar_groups import Candidates
from dishledger.llm.sketches import EMPTY_BIN, LshBanding, sketch_sets
from dishledger.llm.words import Words, between_spaces, distinct_by_row
from tests.comparing import rows
from tests.llm.corpus import (
    find_connected_components,
    apply_random_edits,
    generate_text,
    shingles,
    table,
    words,
)


def reference_shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return shingles(re.findall(r"[^\x20\x09-\x0D]+", lowered), width)


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAÉé😀 \t\n\x0b\x00\x1c\xa0")), st.integers(1, 4))
def test_hashed_and_unhashed_shingles_match_reference(texts, width):
    hashed_shingles = Words.of(texts, between_spaces).shingles(width, short_texts=True)
    hashes, row_indices = distinct_by_row(hashed_shingles.hashes, hashed_shingles.row)
    expected = [reference_shingles(text, width) for text in texts]
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == list(
        map(len, expected)
    )
    assert len(set(hashes)) == len(set().union(*expected))
    assert [Jaccard(width=width).shingles(text) for text in texts] == expected


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketch_match_rate_estimates_jaccard_similarity(union):
    num_pairs = 300
    sketch_size = 128
    num_exclusive = union // 5
    elements = np.random.default_rng(1).integers(
        0, 2**64, (num_pairs, union), np.uint64
    )
    left_sketches, right_sketches = (
        sketch_sets(
            subsets.ravel(),
            np.arange(num_pairs).repeat(union - num_exclusive),
            num_pairs,
            sketch_size,
        )
        for subsets in (elements[:, num_exclusive:], elements[:, :-num_exclusive])
    )
    match_rates = (left_sketches == right_sketches).mean(axis=1)
    assert abs(match_rates.mean() - 0.6) < 0.01
    assert match_rates.std() < 1.15 * (0.6 * 0.4 / sketch_size) ** 0.5


def test_singleton_sketch_fills_every_bin_and_is_independent_of_batch():
    elements = np.arange(1, 2001, dtype=np.uint64)
    batch_sketches = sketch_sets(elements, np.minimum(np.arange(2000), 1) * 2, 3, 64)
    assert (batch_sketches[1] == EMPTY_BIN).all() and (
        batch_sketches[[0, 2]] != EMPTY_BIN
    ).all()
    assert (
        sketch_sets(elements[:1], np.zeros(1, int), 1, 64) == batch_sketches[0]
    ).all()


def test_lsh_tuning_maximizes_rows_per_band_for_target_recall():
    assert LshBanding.tuned(0.8, 1e-3, 128) == LshBanding(bands=18, rows=5)
    with pytest.raises(ValueError):
        LshBanding.tuned(0.1, 1e-9, 16)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs_reference(spark, width):
    rng = Random(width)
    original = generate_text(rng, 150)
    chain_words = words(rng, 400)
    long_text = generate_text(rng, 60_000)
    threshold_words = words(rng, 9 + width)
    texts = [
        *[apply_random_edits(rng, original, rng.randint(0, 14)) for _ in range(80)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)],
        *[generate_text(rng, rng.randint(1, 200)) for _ in range(40)],
        # This pair shares 8 of 10 shingles, so its Jaccard similarity equals the threshold.
        *[" ".join(threshold_words[1:]), " ".join(threshold_words[:-1])],
        *[
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[: len(long_text) // 2],
        ],
        *[
            None,
            None,
            "",
            " \n\t",
            "One",
            "oNE\r\n",
            "É",
            "é",
            "a b",
            "a\xa0b",
            "a a a a a a a",
        ],
        *["the same old line"] * 60,
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts, start=-3))
    docs += docs[:5]
    shingle_sets = {doc_id: reference_shingles(text, width) for doc_id, text in docs}
    component_ids = find_connected_components(shingle_sets)

    groups_df = find_near_duplicates(
        table(spark, [*docs, (None, original)]), shingle_words=width
    )
    assert rows(groups_df) == sorted(
        (k, len(shingle_sets[k]), component_ids[k], k == component_ids[k])
        for k, _ in docs
    )


def test_finds_edges_between_non_pivot_documents_across_tiles(spark):
    rng = Random(3)
    template = generate_text(rng, 100)
    variants = [apply_random_edits(rng, template, 8) for _ in range(25)]
    texts = [
        template,
        *[
            apply_random_edits(rng, variant, 1)
            for variant in variants
            for _ in range(4)
        ],
    ]
    texts += [apply_random_edits(rng, template, 1) for _ in range(20)]
    # With only a few short LSH bands, the template is the pivot of nearly every bucket.
    docs_df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    groups_df = Candidates.among(docs_df, Jaccard(width=2), LshBanding(8, 1)).groups(
        docs_df, 10_000
    )
    component_ids = find_connected_components(
        {doc_id: reference_shingles(text, 2) for doc_id, text in enumerate(texts)}
    )
    assert (
        dict(rows(groups_df, "id", "component")) == component_ids
        and len(set(component_ids.values())) > 20
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "c")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (1, "clash"),
        (3, "clash"),
        (4, "clash"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicates(table(spark, []))) == []

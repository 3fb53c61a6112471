"""Test SimHash and the Hamming index against brute force, and leak detection on synthetic items."""

from random import Random

import numpy as np
import pytest

from dishledger.llm.decontamination import (
    LeakDetectionConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from dishledger.llm.simhash import HammingIndex, window_fingerprints
from tests.comparing import rows
from tests.llm.corpus import apply_random_edits, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("size", [1, 13, 255])
def test_fingerprint_is_bitwise_majority_of_window(size):
    features = np.random.default_rng(1).integers(0, 2**64, 40_000, np.uint64)
    features[100:900] = 2**64 - 1
    fingerprints = np.concatenate(
        [chunk for *_, chunk in window_fingerprints(features, [size])]
    )
    for bit in range(64):
        set_bit_counts = np.convolve(features >> bit & 1, np.ones(size), "valid")
        assert np.array_equal(fingerprints >> bit & 1, set_bit_counts > size / 2)


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 9, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(50)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(5000)
    ]
    queries = fingerprints.repeat(50) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("block_chars", [10**6, 4000])
def test_finds_items_of_any_length_at_correct_offsets(spark, block_chars):
    rng = Random(1)
    items = [generate_text(rng, count) for count in (8, 9, 14, 15, 33, 59, 256, 700)]
    docs, expected = [], []
    for item_id, item in enumerate(items):
        for prefix, leaked_text, suffix in [
            ("", item, ""),
            (
                f"😀 {generate_text(rng, 90)}\n",
                item.upper().replace(" ", "!!\n "),
                f". {generate_text(rng, 9)}",
            ),
            (f"{generate_text(rng, 20_000)} ", item, f" {item}"),
        ]:
            expected.append(
                (len(docs), item_id, len(prefix), len(prefix + leaked_text), 1.0)
            )
            docs.append((len(docs), prefix + leaked_text + suffix))
    benchmark = table(spark, [*enumerate(items), (0, items[0])], ITEMS_SCHEMA)
    docs = table(spark, [*docs, (-1, generate_text(rng, 900))])
    config = LeakDetectionConfig(block_chars=block_chars)
    assert rows(find_leaks(docs, benchmark, config)) == expected
    assert rows(drop_contaminated(docs, benchmark, config), "doc_id") == [(-1,)]


def test_detects_near_duplicates_but_not_loosely_similar_text(spark):
    rng = Random(2)
    items = [generate_text(rng, 60) for _ in range(100)]
    contaminated = [
        f"{generate_text(rng, 40)} {apply_random_edits(rng, item, 1)} {generate_text(rng, 40)}"
        for item in items
    ]
    tokens = items[0].split()
    halves = [" ".join(tokens[:30]), " ".join(tokens[30:])]
    clean = [
        *halves,
        " ".join(rng.sample(tokens, 60)),
        apply_random_edits(rng, items[0], 20),
        generate_text(rng, 5000),
    ]
    docs = table(spark, enumerate(contaminated + clean))
    leaks = rows(find_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA)))
    assert len(leaks) >= 97
    assert all(
        doc_id == item_id and 0.8 <= similarity < 1
        for doc_id, item_id, *_, similarity in leaks
    )


def test_shorter_shingles_detect_edited_copies_of_short_items(spark):
    rng = Random(5)
    items = [generate_text(rng, 20).split() for _ in range(100)]
    copies = [
        " ".join([generate_text(rng, 40), *item[:10], "changed", *item[11:]])
        for item in items
    ]
    docs = table(spark, enumerate(copies))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    assert rows(find_leaks(docs, benchmark)) == []
    leaks = rows(
        find_leaks(docs, benchmark, LeakDetectionConfig(shingle_words=2)),
        "doc_id",
        "item_id",
    )
    assert len(leaks) >= 75 and all(doc_id == item_id for doc_id, item_id in leaks)


def test_handles_null_empty_and_duplicate_rows_and_flags_short_items(spark):
    item = generate_text(Random(3), 20)
    benchmark = table(
        spark, [(None, item), (2, None), (3, ""), (4, "yes or no")], ITEMS_SCHEMA
    )
    docs = table(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "yes or no"), (None, item)],
    )
    assert rows(flag_contaminated(docs, benchmark)) == [
        *[(1, True, 1, [(0, len(item), None, 1)])] * 2,
        *[(doc_id, False, 0, []) for doc_id in (2, 3)],
        (4, True, 1, [(0, 9, 4, 1)]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and rows(clean_df, "doc_id") == [(2,), (3,)]


def test_short_items_match_only_whole_lines(spark):
    seven_word_item = generate_text(Random(6), 7)
    benchmark = table(
        spark,
        enumerate(["yes or no", "Baba?", seven_word_item, "Yes, or no?", "?!"]),
        ITEMS_SCHEMA,
    )
    texts = ["cedi\n\nYES or no!\nfogu", "baba", seven_word_item.replace(" ", "\n", 2)]
    texts += [
        "say yes or no",
        "yes or no then",
        "yes or",
        "no",
        "?!",
        f"cedi {seven_word_item}",
    ]
    docs = table(spark, enumerate(texts)).coalesce(1)
    assert rows(find_leaks(docs, benchmark)) == [
        (0, 0, 6, 15, 1),
        (0, 3, 6, 15, 1),
        (1, 1, 0, 4, 1),
        (2, 2, 0, len(seven_word_item), 1),
    ]
    assert rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (doc_id,) for doc_id in range(3, 9)
    ]


def test_empty_tables_have_no_leaks(spark):
    sample_rows = [(1, generate_text(Random(4), 20))]
    assert (
        rows(find_leaks(table(spark, sample_rows), table(spark, [], ITEMS_SCHEMA)))
        == []
    )
    assert (
        rows(
            flag_contaminated(table(spark, []), table(spark, sample_rows, ITEMS_SCHEMA))
        )
        == []
    )

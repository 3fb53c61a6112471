"""Test token IDs, length statistics and sequence packing against direct tokenizer output."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dishledger.llm import bins, token_counts
from dishledger.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from dishledger.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.comparing import rows
from tests.llm.corpus import generate_text, table

FRAGMENTS = [*"aé語😀7.'s \n\t\x00\x1c\x85\xa0 　", " ", "'ll", " the", "<|endoftext|>"]


def vocabulary(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_all(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array(["skipped", *texts, "too"], pa.string())[1:-1]
    )
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@pytest.fixture(scope="module")
def plain():
    return reference_encoder(vocabulary())


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    boundary_texts = [" a" * count for count in (62, 63, 64, 127)]
    short_texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(300)]
    return [
        None,
        "",
        "same",
        "same",
        generate_text(rng, 20_000),
        *boundary_texts,
        *short_texts,
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_reference(encoder, plain, batch):
    assert encode_all(encoder, batch) == list(map(plain, batch))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(texts):
    path = vocabulary("word_bpe_49k.json")
    assert encode_all(Encoder(path), texts) == list(map(reference_encoder(path), texts))


def test_computes_totals_quantiles_and_truncation_from_histogram(
    spark, encoder, plain, texts
):
    lengths = sorted(len(plain(text)) for text in texts)
    histogram_df = token_counts.length_histogram(
        table(spark, [(None, t) for t in texts]), encoder
    )

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    assert rows(histogram_df) == [
        (
            length,
            num_docs,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            sum_truncated_lengths(length),
            sum(other <= length for other in lengths) / len(lengths),
        )
        for length, num_docs in Counter(lengths).items()
    ]
    assert rows(token_counts.corpus_totals(histogram_df)) == [
        (len(lengths), sum(lengths))
    ]
    quantiles = [0, 0.1, 0.5, 1]
    limits = [0, 33, 2048, 10**10]
    assert rows(token_counts.length_quantiles(histogram_df, quantiles)) == [
        (quantile, lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)])
        for quantile in quantiles
    ]
    assert rows(token_counts.truncated_totals(histogram_df, limits)) == [
        (limit, sum(length > limit for length in lengths), sum_truncated_lengths(limit))
        for limit in limits
    ]


def test_documents_round_trip_through_packed_sequences(spark, encoder, plain, texts):
    pieces_df = tokenize_and_split(table(spark, enumerate(texts)), encoder, capacity=64)
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=120)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == {doc_id: [*plain(text), 0] for doc_id, text in enumerate(texts)}

    sequence_lengths = list(map(len, sequences.values()))
    assert max(sequence_lengths) == 64 and sum(sequence_lengths) == sum(
        map(len, restored.values())
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 64 * 1.01


def test_packs_duplicate_rows_and_rows_with_null_ids(spark, encoder):
    packed_df = pack_pieces(
        tokenize_and_split(table(spark, [(1, "a"), (1, "a"), (None, None)]), encoder)
    )
    assert rows(packed_df, "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = table(spark, [(4, "old"), (3, "old")], "length int, offset string")
    packed_df = pack_pieces(pieces_df, capacity=4)
    assert rows(packed_df, "length", "offset", "size") == [
        (3, 0, "clash"),
        (4, 0, "clash"),
    ]
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(pieces_df, capacity=3)


def test_empty_input_returns_no_tokens(spark, encoder):
    docs_df = table(spark, [])
    histogram_df = token_counts.length_histogram(docs_df, encoder)
    assert (
        rows(histogram_df)
        == rows(pack_pieces(tokenize_and_split(docs_df, encoder)))
        == []
    )
    assert rows(token_counts.corpus_totals(histogram_df)) == [(0, 0)]
    assert rows(token_counts.length_quantiles(histogram_df, [0.5])) == [(0.5, None)]


@pytest.mark.parametrize(
    ("before", "fills"),
    [
        ([[6], [4]], [10]),
        ([[4, 4], [3, 3, 3], [3]], [10, 10]),
        ([[5, 4], [5, 2, 2], [2]], [10, 10]),
    ],
)
def test_item_swaps_eliminate_a_bin(before, fills):
    assert list(map(sum, bins.improve_packing(before, 10))) == fills


def test_local_search_improves_suboptimal_best_fit_packing():
    rng = Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(3000)]
    best_fit_bin_count = len(bins.best_fit_decreasing(sizes, 2048))
    lower_bound = sum(sizes) / 2048
    improved_bin_count = len(
        bins.improve_packing(bins.best_fit_decreasing(sizes, 2048), 2048)
    )
    assert improved_bin_count - lower_bound < (best_fit_bin_count - lower_bound) * 0.75


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_packs_every_item_without_gaps_or_overlaps(sizes):
    positions_by_bin = defaultdict(list)
    for size, (bin_index, offset) in zip(
        sizes, bins.pack_items(sizes, 20), strict=True
    ):
        positions_by_bin[bin_index] += range(offset, offset + size)
    assert all(
        sorted(positions) == list(range(20))[: len(positions)]
        for positions in positions_by_bin.values()
    )
    assert len(positions_by_bin) <= len(bins.best_fit_decreasing(sizes, 20))

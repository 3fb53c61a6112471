"""Test repeated text removal against a brute-force search of all windows and paragraph pairs."""

import re
from random import Random

from pyspark.sql.functions import col, lit

from dishledger.llm.repeats import find_repeats, remove_repeats
from dishledger.llm.spans import merge_spans, replace_spans
from tests.comparing import rows
from tests.llm.corpus import (
    find_connected_components,
    apply_random_edits,
    generate_text,
    shingles,
    table,
)

WORD_PATTERN = re.compile(r"[^\W_]+")


def reference_removals(docs):
    """Return the character offsets to remove from each document."""
    removed_offsets = {doc_id: set() for doc_id in docs}
    first_seen = {}
    paragraph_shingles = {}
    for doc_id, text in sorted(docs.items()):
        matches = list(WORD_PATTERN.finditer(text or ""))
        tokens = [match[0].lower() for match in matches]
        for i in range(len(matches) - 49):
            if first_seen.setdefault(tuple(tokens[i : i + 50]), doc_id) != doc_id:
                removed_offsets[doc_id].update(
                    range(matches[i].start(), matches[i + 49].end())
                )
        for line in re.finditer(".+", text or ""):
            if len(tokens := WORD_PATTERN.findall(line[0].lower())) >= 50:
                paragraph_shingles[doc_id, *line.span()] = shingles(tokens, 5)
    for (doc_id, start, end), (first_doc_id, *_) in find_connected_components(
        paragraph_shingles
    ).items():
        if doc_id != first_doc_id:
            removed_offsets[doc_id].update(range(start, end))
    return removed_offsets


def test_removals_match_brute_force_reference(spark):
    rng = Random(1)
    quote, short_quote, paragraph, intra_doc_repeat = (
        generate_text(rng, count) for count in (50, 49, 90, 70)
    )
    short_lines = "\n".join(generate_text(rng, 10) for _ in range(6))
    edited_paragraph = paragraph.replace(paragraph.split()[45], "retouched")

    def add_filler(text, separator=" "):
        return separator.join(
            [
                generate_text(rng, rng.randint(60, 90)),
                text,
                generate_text(rng, rng.randint(1, 90)),
            ]
        )

    texts = [
        *[
            add_filler(paragraph, "\n"),
            add_filler(edited_paragraph, "\n"),
            add_filler(apply_random_edits(rng, paragraph, 25), "\n"),
        ],
        *[
            add_filler(short_quote),
            add_filler(short_quote),
            f"{intra_doc_repeat}\n{intra_doc_repeat}",
            None,
            "",
            "😀 -- !",
        ],
        *[
            add_filler(short_lines, "\n"),
            add_filler(short_lines.upper().replace(" ", ", 😀 ")),
        ],
        *[add_filler(quote) for _ in range(40)],
        *[quote, f"{generate_text(rng, 40_000)} {quote}", "la " * 200, "la " * 60],
    ]
    docs = dict(enumerate(texts))
    input_rows = [*docs.items(), (0, docs[0]), (None, quote)]
    rng.shuffle(input_rows)
    result_rows = remove_repeats(table(spark, input_rows)).collect()

    expected = reference_removals(docs)
    assert sorted(row.doc_id for row in result_rows) == [0, *docs]
    for row in result_rows:
        removed_offsets, text = expected[row.doc_id], docs[row.doc_id]
        assert [offset for span in row.removed for offset in range(*span)] == sorted(
            removed_offsets
        )
        assert row.removed_chars == len(removed_offsets)
        assert row.text == (
            text
            and "".join(
                c for offset, c in enumerate(text) if offset not in removed_offsets
            )
        )
    assert [doc_id for doc_id in range(13) if expected[doc_id]] == [1, 10, 12]


def test_removes_duplicate_passages_of_short_paragraphs_and_keeps_boilerplate(spark):
    rng = Random(3)
    paragraph = generate_text(rng, 43)
    boilerplate = generate_text(rng, 12)
    short_lines = [generate_text(rng, 6) for _ in range(4)]
    passage = "\n\n".join(generate_text(rng, 16) for _ in range(5))
    edited_passage = passage.replace(f" {passage.split()[40]} ", " retouched ")

    def add_filler(*lines):
        return "\n".join(
            [
                boilerplate,
                generate_text(rng, 60),
                *lines,
                generate_text(rng, 60),
                boilerplate,
            ]
        )

    texts = [add_filler(passage), add_filler(paragraph), add_filler(*short_lines)]
    texts += [
        add_filler(edited_passage),
        add_filler(paragraph),
        add_filler(*short_lines),
        add_filler(short_lines[0]),
    ]
    result_rows = remove_repeats(
        table(spark, [*enumerate(texts), (6, texts[6])])
    ).collect()
    removed_texts = {
        row.doc_id: [texts[row.doc_id][slice(*span)] for span in row.removed]
        for row in result_rows
    }
    assert removed_texts == {
        0: [],
        1: [],
        2: [],
        3: [edited_passage],
        4: [paragraph],
        5: short_lines,
        6: [],
    }


def test_chained_edits_form_one_cluster_keyed_by_first_paragraph(spark):
    rng = Random(2)
    versions = [generate_text(rng, 100)]
    for _ in range(6):
        versions.append(apply_random_edits(rng, versions[-1], 1))
    docs_df = table(
        spark, [(doc_id, f"Title\n{text}") for doc_id, text in enumerate(versions)]
    )
    clusters = set(rows(find_repeats(docs_df).paragraphs, "cluster"))
    assert clusters == {((0, 0, 5),), ((0, 6, 6 + len(versions[0])),)}


def test_merges_overlapping_and_adjacent_spans_before_replacement(spark):
    text = "é😀\n" * 1000
    spans = [
        (0, 5),
        (2, 3),
        (5, 9),
        (1020, 1030),
        (1025, 2048),
        (2999, 3000),
        (2999, 3000),
    ]
    spans_df = spark.createDataFrame(
        [(1, *span) for span in spans], "key int, start int, end int"
    )
    result_df = merge_spans(spans_df, "key").select(
        replace_spans(lit(text), col("spans"), "#")
    )
    assert rows(result_df) == [(f"#{text[9:1020]}#{text[2048:2999]}#",)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(table(spark, []))) == []

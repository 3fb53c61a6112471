"""Test queries on the sample tables against SQL, Python references or held-out labels."""

import hashlib
import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from dishledger.llm import queries
from tests.comparing import assert_same_rows, rows
from tests.llm.test_secret_scan import reference_scan
from tests.llm.test_tokens import reference_encoder, vocabulary


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def column(data_dir, table_name, column_name):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "text")


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.nearest_vectors, "embeddings", queries.NEAREST_VECTORS_SQL),
        (queries.duplicate_groups, "documents", queries.DUPLICATE_GROUPS_SQL),
    ],
    ids=["nearest_vectors", "duplicate_groups"],
)
def test_query_matches_reference_sql(spark, folder, query, table, sql):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        assert_same_rows(
            query(spark, folder).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_nearest_vectors_floors_components_and_skips_non_finite_vectors(
    spark, tmp_path
):
    vectors = [
        (0, [1.0, 1.0]),
        (1, [-0.001, 0.5]),
        (2, [np.nan, 1.0]),
        (20, [np.inf, 1.0]),
    ]
    vectors.append((3, [3e38, 3e38]))
    embeddings_df = spark.createDataFrame(
        vectors, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    neighbors_df = queries.nearest_vectors(spark, str(tmp_path))
    assert rows(neighbors_df) == [(0, 1, 3, 2**63 - 1), (0, 2, 1, 64 * 31)]


def test_pieces_have_correct_checksums_and_are_densely_packed(spark, folder, texts):
    encode = reference_encoder(vocabulary())
    token_ids_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 2048 + 2
    shortest = queries.token_lengths(spark, folder).orderBy("n_tokens").first()
    assert shortest.tokens_at_least + shortest.docs_at_least == total_tokens


def test_secret_counts_and_hashes_match_reference(spark, folder, texts):
    result_rows = queries.secret_spans(spark, folder).collect()
    assert len(result_rows) == len(texts) and any(row.n_assign for row in result_rows)
    for row in result_rows:
        spans = reference_scan(texts[row.doc_id])
        kinds = [span[0] for span in spans]
        entries = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    ("query", "answer", "labels", "fold"),
    [
        (queries.toxicity_scores, "predicted", ("labels", "toxic"), (5, 0)),
        (queries.document_languages, "lang_pred", ("documents", "lang"), (4, 2)),
    ],
    ids=["toxicity", "language"],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, data_root, query, answer, labels, fold
):
    data_dir, (num_folds, held_out_fold) = str(data_root / "sf0.1"), fold
    true_labels = column(data_dir, *labels)
    predictions = query(spark, data_dir).collect()
    for row in predictions:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row.score <= 1
    eval_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row[answer] == true_labels[row.doc_id] for row in eval_rows]) > 0.98


def test_page_text_matches_article_element(spark, folder):
    def extract_article(html):
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", html)[1])
        text_blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, text_blocks))

    expected = {
        page_id: extract_article(html)
        for page_id, html in column(folder, "pages", "html").items()
    }
    actual = rows(queries.page_texts(spark, folder), "page_id", "text", "n_chars")
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark_items = list(map(normalize, column(folder, "benchmark", "text").values()))
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, benchmark_items))
    ]
    contaminated_df = queries.benchmark_leaks(spark, folder).filter("contaminated")
    assert expected and rows(contaminated_df, "doc_id") == sorted(expected)


def test_removes_all_words_from_later_duplicate_documents(spark, folder, texts):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and len(text.split()) > 150
    ]
    deduplicated_texts = dict(
        rows(queries.texts_without_repeats(spark, folder), "doc_id", "text")
    )
    assert duplicate_ids and not any(
        re.search(r"\w", deduplicated_texts[doc_id]) for doc_id in duplicate_ids
    )
    assert sum(
        deduplicated_texts[doc_id] == text for doc_id, text in texts.items()
    ) > 0.7 * len(texts)

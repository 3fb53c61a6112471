"""Test that the packed sequences reflect every pipeline stage. The secret token is fake."""

import os
from pathlib import Path
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dishledger.llm.packing import TOKEN_ID_DTYPE
from dishledger.llm.tokens import DEFAULT_VOCABULARY
from dishledger.scratch import pin
from tests.comparing import rows
from tests.llm.corpus import apply_random_edits, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, benchmark_items):
    doc_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in docs
    ]
    table(spark, doc_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(20)} | {
        20: generate_text(rng, 5000)
    }
    cyrillic_texts = {
        doc_id: generate_text(rng, 200, syllables="жи ло ва ник ст")
        for doc_id in range(30, 50)
    }
    benchmark_item = generate_text(rng, 30)
    prefix = generate_text(rng, 50)
    docs = [
        (doc_id, text, "aa" if doc_id else None) for doc_id, text in clean_texts.items()
    ]
    docs += [(doc_id, text, "bb") for doc_id, text in cyrillic_texts.items()]
    docs += [(60, None, "aa"), (61, "", None), (62, "12 + 34", "aa")]
    docs += [
        (70, clean_texts[1], "aa"),
        (71, apply_random_edits(rng, clean_texts[2], 2), "aa"),
        docs[3],
    ]
    docs += [
        (None, generate_text(rng, 50), "aa"),
        (80, f"{generate_text(rng, 99)} {benchmark_item}", "aa"),
    ]
    docs += [(90, f"{prefix} token=made-up-token", "aa")]
    data_dir = write_tables(spark, tmp_path, docs, [(1, benchmark_item)])

    df, dropped_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, df = df, pin(stage(spark, df, data_dir))
        assert df.dtypes == input_df.dtypes
        dropped_by_stage.append(
            {
                doc_id
                for (doc_id,) in {*rows(input_df, "doc_id")} - {*rows(df, "doc_id")}
            }
        )
    assert dropped_by_stage == [{60, 61, 62}, {70, 71, None}, {80}, set()]
    assert df.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    token_ids_by_doc = {}
    for doc_id, _, id_bytes in rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, TOKEN_ID_DTYPE).tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == clean_texts | cyrillic_texts | {90: f"{prefix} token=[REDACTED]"}


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []

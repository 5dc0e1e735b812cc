"""Tests for the corpus pipeline, using synthetic documents and insults that give each stage known cases to handle."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tablewright.llm.queries import PIECE_MODEL_FILE
from tablewright.sources.outputs import read_output
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TOXIC = range(0, 100, 5)
NEAR_COPY = 100
COPY = 101
LEAK = 102
FOOTER = 103
FIRST_ODD = 200


@pytest.fixture
def corpus(spark, tmp_path) -> tuple[str, dict[int, str]]:
    rng = random.Random(10)
    passage = " ".join(words(rng, 15))
    bodies = {
        doc_id: " ".join(words(rng, 60) + ["dolt", "oaf"] * (doc_id in TOXIC))
        for doc_id in range(100)
    }
    bodies |= {
        NEAR_COPY: f"{bodies[1]} again",
        COPY: bodies[2],
        LEAK: " ".join([*words(rng, 40), passage]),
    }
    rows = [
        (doc_id, f"{body}\nAll rights reserved", "en", "site", 0)
        for doc_id, body in bodies.items()
    ]
    rows += [
        rows[3],
        (FOOTER, "All rights reserved\n", "en", "site", 0),
        (None, "no id", None, None, None),
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, FIRST_ODD)
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("score", "n_lines", "n_hit", "component_id")
    }
    tables = {
        "documents": table(spark, rows, DOCUMENT_SCHEMA).withColumns(
            conflicting_columns
        ),
        "labels": table(
            spark,
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(80)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": table(spark, [(1, passage)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), bodies


def test_each_stage_drops_only_expected_documents(spark, corpus, out_dir):
    input_dir, bodies = corpus
    tokens_df = corpus_pipeline.run(spark, input_dir, out_dir)
    tables = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    tables += [
        read_output(spark, out_dir, "corpus_pipeline", name)
        for name, _ in corpus_pipeline.STAGES
    ]
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in tables
    ]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [list(TOXIC), [FOOTER], [3, NEAR_COPY, COPY], [LEAK], []]
    assert all(df.schema == tables[0].schema for df in tables[1:-1])
    assert (
        tables[-2]
        .where("not n_chars <=> length(text) or n_lines != 'mine' or n_hit != 'mine'")
        .isEmpty()
    )

    decoder = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    expected = bodies | dict(enumerate(EDGE_CASE_TEXTS, FIRST_ODD)) | {None: "no id"}
    assert all(
        decoder.decode(row.ids or []) == (expected[row.doc_id] or "")
        for row in tokens_df.collect()
    )


def test_frequent_duplicate_is_deduplicated_not_stripped_as_boilerplate(
    spark, tmp_path
):
    rng = random.Random(11)
    bodies = [" ".join(words(rng, 30)) for _ in range(21)]
    rows = [
        (doc_id, f"Menu\n{body}", "en", "site", 0)
        for doc_id, body in enumerate(bodies + bodies[:1] * 9)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path)
    )
    deduplicated_df = corpus_pipeline.keep_first_copy(spark, stripped_df, str(tmp_path))
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == list(
        enumerate(bodies)
    )


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), corpus[0]).isEmpty()

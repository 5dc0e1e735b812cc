"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boilerplate import drop_boilerplate
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.embedding_dedup import find_similar_vectors
from tablewright.llm.jaccard_join import find_near_duplicates
from tablewright.llm.pieces import load_piece_model
from tablewright.llm.pii import PiiDetector
from tablewright.llm.pii_candidates import STRICT_PATTERNS
from tablewright.llm.quality import fit_quality
from tablewright.llm.toxicity import fit_toxicity
from tablewright.sources.tables import read_raw_table

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a digest of the matching item ids."""
    documents, benchmark = (
        read_raw_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.9, and keep the first of each connected component."""
    return find_similar_vectors(read_raw_table(spark, data_dir, "embeddings"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity of at least 0.8 on five-word shingles, and assign connected components."""
    return find_near_duplicates(read_raw_table(spark, data_dir, "documents"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in more than 5% of its source's pages."""
    documents = read_raw_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate(documents, host="source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    documents, labels = (
        read_raw_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    return _classify_documents(
        documents,
        held_out,
        fit_toxicity(documents, labels.where(~held_out)).score(),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels for evaluation."""
    documents, labels = (
        read_raw_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    return _classify_documents(
        documents,
        held_out,
        fit_quality(documents, labels.where(~held_out)).score(),
        QUALITY_THRESHOLD,
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode back to the original text."""
    return encode_documents(read_raw_table(spark, data_dir, "documents"), model_path)


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, round_trip)`` for every row. Null text yields null ids and zero tokens.

    The model defaults to ``PIECE_MODEL_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    model = load_piece_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    encoded_df = documents.select("doc_id", model.encode_checked("text").alias("coded"))
    return encoded_df.selectExpr(
        "doc_id",
        "coded.ids",
        "coalesce(array_size(coded.ids), 0L) n_tokens",
        "coded.round_trip",
    )


def build_pii_report(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Report per-document counts and a digest of strict PII matches, plus all detected spans as ``kind:start:end``."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = documents.select("doc_id", detector.spans("text").alias("found"))
    return spans_df.withColumn(
        "base", F.expr("filter(found, span -> span.certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{pattern.kind}'))) as n_{pattern.kind}"
            for pattern in STRICT_PATTERNS
        ),
        f"sha2({format_spans_sql('base')}, 256) as base_sha256",
        f"{format_spans_sql('found')} as spans",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _classify_documents(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

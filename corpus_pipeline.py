"""Turn raw documents into training tokens: filter toxicity, strip boilerplate, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve the columns of ``docs``, including extra ones.
Empty tables pass through every stage, as do documents with null or empty text, which produce no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boilerplate import drop_boilerplate
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.jaccard_join import drop_near_duplicates
from tablewright.llm.queries import TOXICITY_THRESHOLD, encode_documents
from tablewright.llm.rows import packed, unpack_columns
from tablewright.llm.toxicity import fit_toxicity
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_raw_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and keep rows scoring below the threshold.

    If there are no labelled documents, all rows are kept.
    """
    model = fit_toxicity(
        read_raw_table(spark, sf_dir, "documents"),
        read_raw_table(spark, sf_dir, "labels"),
    )
    return docs.where(model.score("text") < TOXICITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars`` and drop rows containing only boilerplate.

    Duplicate pages count as one. Otherwise a heavily duplicated document would be removed entirely here
    instead of being deduplicated later.
    """
    pages = packed(docs, source=F.col("source"), text=F.col("text"))
    stripped = drop_boilerplate(pages, host="source", count_copies=False)
    with_content = stripped.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_columns(
        with_content, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_first_copy),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table. Each stage reads the previous stage's Parquet output.

    The tables are published together under ``<out_dir>/corpus_pipeline``, or written to the shared directory
    if ``out_dir`` is not set.
    """
    docs = read_raw_table(spark, sf_dir, "documents")
    with JobOutput(spark, "corpus_pipeline", out_dir) as out:
        for name, stage in STAGES:
            docs = out.store(name, stage(spark, docs, sf_dir))
    return docs

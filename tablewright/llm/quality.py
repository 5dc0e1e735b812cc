"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A short line between two paragraphs is likely a heading, while the same line in a menu is likely junk. The CRF scores
each line in the context of its neighbours. A document's score is the expected fraction of characters in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.llm.chain_crf import ChainCrf
from tablewright.llm.fitting import sample_labelled_documents
from tablewright.llm.line_features import (
    FEATURE_NAMES,
    extract_line_features,
    add_context_features,
)
from tablewright.llm.ragged import from_arrow, to_arrow
from tablewright.llm.text_blocks import map_text_blocks
from tablewright.operators.ordering import with_running_totals

# Labelled documents are concatenated for training so that the CRF also sees transitions between good and bad lines.
DOCUMENTS_PER_CHAIN = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF over the lines of a text. Its column expressions do not require a shuffle."""

    field: ChainCrf

    def lines(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that each line is good, as ``array<struct<line_no, n_chars, good>>``.

        Blank lines are skipped, and null text yields an empty array.
        """

        def score_lines(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            good_probs = self.field.marginals(
                add_context_features(lines.features, lines.counts), lines.counts
            )
            fields = {
                "line_no": lines.numbers.astype(np.int32),
                "n_chars": lines.characters,
                "good": good_probs,
            }
            return to_arrow(pa.record_batch(fields).to_struct_array(), lines.counts)

        return map_text_blocks(
            score_lines, text, "array<struct<line_no: int, n_chars: int, good: double>>"
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the length-weighted mean of :meth:`lines`, in [0, 1]. Null, empty and blank texts score 0."""
        return F.aggregate(
            self.lines(text),
            F.array(F.lit(0.0), F.lit(0.0)),
            lambda acc, line: F.array(
                acc[0] + line["good"] * line["n_chars"], acc[1] + line["n_chars"]
            ),
            lambda acc: acc[0] / F.greatest(acc[1], F.lit(1.0)),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    l2: float = 0.5,
    max_examples: int = 10_000,
    max_lines: int = 500_000,
) -> QualityModel:
    """Train a quality model on at most ``max_examples`` documents that ``labels`` marks as good (1) or bad (0).

    Each line inherits its document's label. Features are extracted in Spark, and no text is collected to the driver.
    If the sample exceeds ``max_lines`` lines, its longest documents are dropped until it fits.
    Duplicate and null labels are handled as in :func:`sample_labelled_documents`, and other columns are ignored.
    With no training examples, the model assigns every line a probability of 0.5.
    """
    examples = sample_labelled_documents(
        documents, labels, label, max_examples, key, text
    )
    features_col = map_text_blocks(_flat_features, "text", "array<float>").alias(
        "measures"
    )
    sample = examples.select(F.xxhash64("id").alias("turn"), "label", features_col)
    training_table = _limit_total_lines(sample, max_lines).toArrow().sort_by("turn")
    values, sizes = from_arrow(training_table["measures"])
    features = values.reshape(-1, len(FEATURE_NAMES))
    line_counts = sizes // len(FEATURE_NAMES)
    chain_lengths = np.add.reduceat(
        line_counts, np.arange(0, len(line_counts), DOCUMENTS_PER_CHAIN)
    )
    line_labels = np.repeat(training_table["label"].to_numpy(), line_counts)
    return QualityModel(
        ChainCrf.fit(
            add_context_features(features, chain_lengths),
            chain_lengths,
            line_labels,
            l2,
        )
    )


def _limit_total_lines(sample: DataFrame, max_lines: int) -> DataFrame:
    line_counts_df = sample.withColumn(
        "lines", F.expr(f"size(measures) div {len(FEATURE_NAMES)}")
    )
    running_totals_df = with_running_totals(
        line_counts_df, ["lines", "turn"], ["lines"]
    )
    return running_totals_df.where(F.col("lines_running") <= max_lines).select(
        sample.columns
    )


def _flat_features(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    return to_arrow(lines.features.ravel(), lines.counts * len(FEATURE_NAMES))

"""A toxicity classifier regularised against identity-term bias.

Abuse often targets groups, so a standard classifier learns their names as signs of abuse and rejects harmless
text about them. Counterfactual logit pairing (Garg et al., 2019) swaps the identity terms of labelled sentences
and penalises any change in score. The model is a logistic regression over word and word-prefix densities.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, explode_variants
from tablewright.llm.fitting import (
    sample_labelled_documents,
    logistic_loss,
    minimise,
    sigmoid,
)
from tablewright.llm.ragged import (
    deduplicate_lists,
    from_arrow,
    parent_indices,
    to_arrow,
)
from tablewright.llm.text_blocks import (
    TextBlock,
    map_text_blocks,
    byte_class,
    find_runs,
)

# Groups of terms that can be swapped in a sentence without changing whether it is abusive.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("american", "mexican", "chinese", "indian", "nigerian", "german", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
# Word prefixes of these byte lengths are also features, which lets the model recognise unseen inflections.
STEM_BYTES = (4, 5, 6, 7)
# Counts are normalised per DENSITY_WORDS words. Adding PADDING_WORDS to each text's length smooths short texts.
DENSITY_WORDS, PADDING_WORDS = 300, 100

_WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xff]")
_WIDE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_SENTENCE_END = r"(?<=[.!?])\s+|\n"
# Smooths the absolute value so that the L1 penalty is differentiable at zero.
_L1_SMOOTHING = 1e-5


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with a row per text and a column per vocabulary entry."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_features
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per term. ``vocabulary`` holds term hashes in ascending order."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Score the whole text from 0 to 1, without a shuffle. Null and empty texts are scored on the bias alone."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(texts, self.vocabulary).times(self.weights)
                    + self.bias
                )
            )

        return map_text_blocks(score_texts, text, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    l1: float = 0.3,
    l2: float = 1.0,
    max_examples: int = 20_000,
    max_pairs: int = 20_000,
    max_terms: int = 4_000,
) -> ToxicityModel:
    """Fit a toxicity model with balanced class weights on the documents labelled 0 or 1 in ``labels``.

    Training uses at most ``max_examples`` documents and ``max_pairs`` counterfactual pairs. The features are the
    ``max_terms`` terms most associated with toxic documents, selected in Spark. ``pairing`` is the per-example
    penalty weight on the squared logit difference within a pair; zero disables counterfactual logit pairing.

    See :func:`sample_labelled_documents` for how duplicate and null labels are handled. Other columns are ignored.
    With no training examples, every text scores 0.5.
    """
    examples = sample_labelled_documents(
        documents, labels, label, max_examples, key, text
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    toxic_prior = (n_toxic + 1) / (n_examples + 2)
    vocabulary, scale = _select_vocabulary(examples, toxic_prior, max_terms)

    training_table = (
        examples.select("id", "label", _feature_column("text", vocabulary))
        .toArrow()
        .sort_by("id")
    )
    features = _to_sparse_features(training_table["text"])
    targets = training_table["label"].to_numpy()
    class_weights = np.where(targets == 1, (1 - toxic_prior) / toxic_prior, 1)
    pairs = (
        counterfactual_pairs(examples, identity_terms)
        .orderBy(F.xxhash64("sentence", "swapped"))
        .limit(max_pairs)
    )
    pair_features = pairs.select(
        [_feature_column(name, vocabulary) for name in pairs.columns]
    ).toArrow()
    original, swapped = map(_to_sparse_features, pair_features.columns)
    pair_weight = pairing * n_examples / max(len(pair_features), 1)
    n_features = len(vocabulary)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # Each weight is a coefficient times its term's log odds ratio, so weak terms are regularised most strongly.
        coefs, bias = params[:-1], params[-1]
        weights = coefs * scale
        smoothed_abs = np.sqrt(coefs**2 + _L1_SMOOTHING)
        loss, errors = logistic_loss(
            features.times(weights) + bias, targets, class_weights
        )
        logit_diffs = original.times(weights) - swapped.times(weights)
        pair_grad = original.transposed_times(
            logit_diffs, n_features
        ) - swapped.transposed_times(logit_diffs, n_features)
        grad = scale * (
            features.transposed_times(errors, n_features) + 2 * pair_weight * pair_grad
        )
        total_loss = (
            loss
            + pair_weight * (logit_diffs @ logit_diffs)
            + l1 * smoothed_abs.sum()
            + l2 * (coefs @ coefs)
        )
        return total_loss, np.append(
            grad + l1 * coefs / smoothed_abs + 2 * l2 * coefs, errors.sum()
        )

    solution = minimise(objective, n_features + 1)
    return ToxicityModel(vocabulary, solution[:-1] * scale, float(solution[-1]))


def counterfactual_pairs(
    documents: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    text: str = "text",
) -> DataFrame:
    """Return ``(sentence, swapped)`` for each distinct lower-cased sentence, replacing one identity term per pair."""
    sentences = documents.select(
        F.explode(F.split(F.lower(text), _SENTENCE_END)).alias("sentence")
    )
    mentions = sentences.where(
        F.col("sentence").rlike(
            _whole_word_pattern([term for group in identity_terms for term in group])
        )
    )
    swaps = (
        {
            "term": F.lit(_whole_word_pattern([term])),
            "others": F.lit([other for other in group if other != term]),
        }
        for group in identity_terms
        for term in group
    )
    return (
        mentions.distinct()
        .select("sentence", explode_variants(swaps))
        .where("sentence rlike term")
        .withColumn("other", F.explode("others"))
        .selectExpr("sentence", "regexp_replace(sentence, term, other) as swapped")
    )


def _whole_word_pattern(terms: Sequence[str]) -> str:
    return rf"(?U)\b(?:{'|'.join(map(re.escape, terms))})\b"


def _select_vocabulary(
    examples: DataFrame, toxic_prior: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log odds ratios of terms that are both frequent in and specific to toxic texts."""
    counts = (
        examples.select(
            "label",
            map_text_blocks(_distinct_terms, "text", "array<bigint>").alias("terms"),
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    # Additive smoothing: two pseudocounts, split by the class priors, prevent extreme ratios for rare terms.
    log_odds_ratio = F.log(
        (F.col("toxic") / toxic_prior + 2) / (F.col("clean") / (1 - toxic_prior) + 2)
    )
    candidates = counts.withColumn("ratio", log_odds_ratio).where(
        "toxic > 1 and ratio > 0"
    )
    top_terms = (
        candidates.orderBy(F.expr("-toxic * ratio"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["ratio"].to_numpy()


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of every word and stem, and the word count of each text."""
    block = TextBlock.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " "))
    )
    starts, lengths = find_runs(block.mask(_WORD_BYTES))
    word_counts = block.counts(starts)
    hashes = [block.hashes(starts, lengths)]
    rows = [parent_indices(word_counts)]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(lengths > stem_length)
        hashes.append(
            ~block.hashes(starts[long_words], np.full(len(long_words), stem_length))
        )
        rows.append(rows[0][long_words])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows), word_counts


def _distinct_terms(texts: pa.Array) -> pa.Array:
    hashes, rows, _ = _extract_terms(texts)
    return to_arrow(
        *deduplicate_lists(
            hashes[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(texts)),
        )
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> _SparseFeatures:
    hashes, rows, word_counts = _extract_terms(texts)
    columns = np.asarray(
        pc.index_in(pa.array(hashes), pa.array(vocabulary)).fill_null(-1)
    )
    packed_indices, counts = np.unique(
        (rows << 32 | columns)[columns >= 0], return_counts=True
    )
    rows = packed_indices >> 32
    columns = packed_indices.astype(np.int32)
    return _SparseFeatures(
        len(texts),
        rows,
        columns,
        np.log1p(counts * DENSITY_WORDS / (word_counts[rows] + PADDING_WORDS)),
    )


def _feature_column(text: str, vocabulary: np.ndarray) -> Column:
    def featurise(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, vocabulary)
        counts = np.bincount(features.rows, minlength=features.height)
        lists = [
            to_arrow(features.columns, counts),
            to_arrow(features.values.astype(np.float32), counts),
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    return map_text_blocks(
        featurise, text, "columns array<int>, values array<float>"
    ).alias(text)


def _to_sparse_features(described: pa.ChunkedArray) -> _SparseFeatures:
    (columns, counts), (values, _) = map(from_arrow, described.flatten())
    return _SparseFeatures(
        len(counts), parent_indices(counts), columns.astype(np.intp), values
    )

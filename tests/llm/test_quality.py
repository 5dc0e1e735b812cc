"""Test the line-level CRF against brute-force enumeration, and document quality scores by held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.chain_crf import ChainCrf
from tablewright.llm.quality import QualityModel, fit_quality
from tablewright.llm.queries import quality_scores
from tablewright.sources.tables import read_raw_table
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import to_indexed_pandas, evaluate_expression, load

LENGTHS = np.array([3, 0, 1, 5])
FEATURES = np.random.default_rng(9).normal(size=(9, 2))
LABELS = np.array([1, 0, 0, 1, 1, 1, 0, 1, 0])
CRF_PARAMS = np.array([0.7, -1.2, 0.9, -0.4, 0.2, 1.5])


def build_crf(params: np.ndarray) -> ChainCrf:
    return ChainCrf(params[:2], params[2:].reshape(2, 2))


@pytest.fixture(scope="module")
def model(spark, data_dir) -> QualityModel:
    documents_df = read_raw_table(spark, data_dir, "documents").withColumn(
        "label", F.lit("clash")
    )
    return fit_quality(documents_df, read_raw_table(spark, data_dir, "labels"))


def test_marginals_and_likelihood_match_enumeration():
    crf = build_crf(CRF_PARAMS)
    seq_ids = np.repeat(np.arange(4), LENGTHS)

    def unnormalized_prob(labels: np.ndarray) -> float:
        transition_score = sum(
            crf.transitions[labels[i], labels[j]]
            for i, j in pairwise(range(9))
            if seq_ids[i] == seq_ids[j]
        )
        return np.exp(FEATURES @ crf.weights @ labels + transition_score)

    label_sequences = np.array(list(product([0, 1], repeat=9)))
    weights = np.array(list(map(unnormalized_prob, label_sequences)))
    assert crf.marginals(FEATURES, LENGTHS) == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    assert crf.loss(FEATURES, LENGTHS, LABELS)[0] == pytest.approx(
        -np.log(unnormalized_prob(LABELS) / weights.sum())
    )


def test_gradient_matches_finite_differences():
    loss, gradient = build_crf(CRF_PARAMS).loss(FEATURES, LENGTHS, LABELS)
    perturbed_losses = np.array(
        [
            build_crf(CRF_PARAMS + step).loss(FEATURES, LENGTHS, LABELS)[0]
            for step in 1e-7 * np.eye(6)
        ]
    )
    assert gradient == pytest.approx((perturbed_losses - loss) / 1e-7, abs=1e-5)


def test_accuracy_on_held_out_documents(spark, data_dir):
    result = to_indexed_pandas(quality_scores(spark, data_dir), "doc_id")
    assert result.index.equals(load(data_dir, "documents").index)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.index
    ]
    assert (result.predicted == (result.score >= 0.3)).all()
    acceptance_rates = (
        result[result.held_out]
        .join(load(data_dir, "labels"))
        .groupby("quality")
        .predicted.mean()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1


def test_mixed_document_lines_are_classified_and_weighted_by_length(spark, model):
    # Synthetic prose and spam.
    prose = (
        "The river rose in the night, and by morning the lower fields were under water."
    )
    more_prose = "Nobody in the village could remember a wetter spring than that one."
    spam = (
        "BUY!! NOW!! BUY!! NOW!! CHEAP!! DEAL!!\nwin$$$ win$$$ cash### cash%%% win$$$"
    )
    text = "\n".join([prose, more_prose, "", spam])
    (lines,), (score,) = (
        evaluate_expression(spark, column, [text], "string")
        for column in (model.lines("x"), model.score("x"))
    )
    assert [(line.line_no, line.good > 0.5) for line in lines] == [
        (1, True),
        (2, True),
        (4, False),
        (5, False),
    ]
    lengths = [len(line) for line in text.split("\n") if line]
    assert score == pytest.approx(
        np.average([line.good for line in lines], weights=lengths)
    )


def test_scores_edge_case_texts(spark, model):
    scores = evaluate_expression(spark, model.score("x"), EDGE_CASE_TEXTS * 2, "string")
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


def test_fit_drops_longest_documents_to_stay_within_max_lines(spark, monkeypatch):
    line_counts, original_fit = [], ChainCrf.fit
    monkeypatch.setattr(
        ChainCrf,
        "fit",
        lambda lines, *args: line_counts.append(len(lines))
        or original_fit(lines, *args),
    )
    documents_df = table(
        spark,
        [
            (doc_id, "a line\n" * n_lines)
            for doc_id, n_lines in enumerate([5_000, 4, 3, 4, 2])
        ],
    )
    labels_df = table(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(5)],
        "doc_id bigint, quality int",
    )
    fit_quality(documents_df, labels_df, max_lines=12)
    assert line_counts == [2 + 3 + 4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_training_data_gives_neutral_scores(spark, rows):
    model = fit_quality(
        table(spark, rows), table(spark, [(1, 1), (2, 0)], "doc_id bigint, quality int")
    )
    assert evaluate_expression(spark, model.score("x"), ["a line"], "string") == [0.5]
    assert table(spark, []).select(model.score()).isEmpty()

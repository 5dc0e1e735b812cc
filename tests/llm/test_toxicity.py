"""Test the toxicity classifier by held-out accuracy. The insults and sentences about identity groups are synthetic."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tablewright.llm.fitting import sample_labelled_documents, sigmoid
from tablewright.llm.queries import toxicity_scores
from tablewright.llm.toxicity import counterfactual_pairs, fit_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words
from tests.support import to_indexed_pandas, evaluate_expression, load, records

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Labelled sentences in which one identity term only appears alongside insults, half of which are rare words."""
    rng, rows = random.Random(8), []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        insult = rng.choice(["dolt", "oaf", *words(rng, 2)])
        injected_words = [insult, *["gay"] * (rng.random() < 0.8)] if is_toxic else []
        rows.append(
            (
                doc_id,
                " ".join(words(rng, 6) + injected_words + words(rng, 3)) + ".",
                int(is_toxic),
            )
        )
    return table(spark, rows, "doc_id bigint, text string, toxic int")


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(
    spark, biased
):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "My neighbour is a “DOLT”.",
    ]
    baseline = evaluate_expression(
        spark, fit_toxicity(biased, biased, pairing=0).score("x"), texts, "string"
    )
    paired = evaluate_expression(
        spark, fit_toxicity(biased, biased).score("x"), texts, "string"
    )
    assert baseline[0] > 0.7 > 0.1 > baseline[1]
    assert (
        paired[0] < 0.3
        and paired[0] == pytest.approx(paired[1], abs=0.01)
        and paired[2] > 0.9
    )


def test_only_whole_identity_terms_are_swapped(spark):
    df = table(
        spark,
        [(1, "Men and women met. No mention here!\nÉmen? The MEN, the men"), (2, None)],
    )
    assert set(records(counterfactual_pairs(df, [("men", "women")]))) == {
        ("men and women met.", "women and women met."),
        ("men and women met.", "men and men met."),
        ("the men, the men", "the women, the women"),
    }


def test_accuracy_on_held_out_documents(spark, data_dir):
    result = to_indexed_pandas(toxicity_scores(spark, data_dir), "doc_id")
    assert result.index.equals(load(data_dir, "documents").index)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.index
    ]
    assert (result.predicted == (result.score >= 0.7)).all()
    rejection_rates = (
        result[result.held_out]
        .join(load(data_dir, "labels"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert rejection_rates[1] >= 0.75 and rejection_rates[0] <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    baseline = to_indexed_pandas(toxicity_scores(spark, small_dir), "doc_id")
    labels = load(small_dir, "labels")
    labels["toxic"] ^= baseline.held_out[labels.index].astype("int32")
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    load(small_dir, "documents").reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    assert to_indexed_pandas(toxicity_scores(spark, str(tmp_path)), "doc_id").equals(
        baseline
    )


def test_sample_respects_limit_and_handles_duplicate_and_invalid_labels(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    documents_df = table(spark, rows).withColumn("label", F.lit(9))
    labels_df = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 2), (None, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    assert records(
        sample_labelled_documents(documents_df, labels_df, "toxic", 2, "doc_id", "text")
    ) == {(1, 1, "a"): 1, (2, 0, ""): 1}
    assert (
        sample_labelled_documents(
            documents_df, labels_df, "toxic", 1, "doc_id", "text"
        ).count()
        == 1
    )


def test_scores_edge_cases_and_flags_insults_at_end_of_long_text(spark, biased):
    texts = [*EDGE_CASE_TEXTS, "calm " * 50_000 + "dolt oaf " * 400]
    model = fit_toxicity(biased, biased)
    *edge_scores, long_score = evaluate_expression(
        spark, model.score("x"), texts, "string"
    )
    assert (
        edge_scores == pytest.approx([sigmoid(model.bias)] * len(edge_scores))
        and model.bias < 0
        and long_score > 0.9
    )


def test_empty_training_data_gives_neutral_scores(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert evaluate_expression(spark, model.score("x"), ["text", None], "string") == [
        0.5,
        0.5,
    ]
    assert table(spark, []).select(model.score()).isEmpty()

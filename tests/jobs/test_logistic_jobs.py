"""Compare the logistic regression jobs with reference implementations that refit at every elimination step."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tablewright.plans.feeds.census import (
    NUMERIC_COLUMNS,
    UNUSED_COLUMNS,
    income_logit_study,
)
from tablewright.plans.hotels.cancellations import hotel_logit_study
from tablewright.sources.outputs import read_output
from tests.brute_force import design_matrix, eliminate, logit, roc_auc
from tests.jobs import prepared, reports
from tests.support import assert_model_terms_match, to_indexed_pandas, load


def predict_probabilities(x, terms):
    return 1 / (1 + np.exp(-x[terms.index] @ terms.coefficient))


def test_hotel_logit_study_matches_reference(spark, data_dir, out_dir, tables_of):
    features, label = prepared.bookings(data_dir)
    train_mask = prepared.is_train(features)
    x = design_matrix(features, train_mask)
    terms = eliminate(x[train_mask], label[train_mask], logit)
    expected = terms.assign(
        odds=np.exp(terms.coefficient), change_percent=100 * np.expm1(terms.coefficient)
    )
    assert_model_terms_match(hotel_logit_study(spark, data_dir, out_dir), expected)

    reports.assert_logit_study(tables_of("hotel_logit_study"), label[train_mask])
    assert (
        read_output(spark, out_dir, "hotel_logit_study", "fits")
        .toPandas()
        .converged.all()
    )
    auc_by_split = to_indexed_pandas(
        read_output(spark, out_dir, "hotel_logit_study", "roc_areas"), "split"
    )
    assert auc_by_split.auc["test"] == pytest.approx(
        roc_auc(label[~train_mask], predict_probabilities(x[~train_mask], terms))
    )


def test_income_logit_study_matches_reference(spark, data_dir, out_dir, tables_of):
    raw_df = prepared.feed_records(data_dir, "census")
    is_integer = raw_df[[*NUMERIC_COLUMNS, *UNUSED_COLUMNS]].apply(
        lambda column: column.str.fullmatch("-?[0-9]+")
    )
    valid_df = raw_df[(raw_df != "").all(axis=1) & is_integer.all(axis=1)].drop(
        columns=UNUSED_COLUMNS
    )
    valid_df[NUMERIC_COLUMNS] = (
        valid_df[NUMERIC_COLUMNS]
        .astype(float)
        .apply(lambda values: values.clip(*prepared.fences(values)))
    )
    train_df = valid_df[prepared.is_train(valid_df)]
    x = design_matrix(train_df.drop(columns="salary")).drop(
        columns="occupation_Unknown"
    )
    assert_model_terms_match(
        income_logit_study(spark, data_dir, out_dir),
        eliminate(x, train_df.salary == " <=50K", logit),
    )
    reports.assert_logit_study(
        tables_of("income_logit_study"), train_df.salary == " <=50K"
    )
    assert tables_of("income_logit_study")("lines").n.max() == len(valid_df)

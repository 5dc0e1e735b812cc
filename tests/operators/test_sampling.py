from __future__ import annotations

import tracemalloc
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.functions.draws import random_fraction
from tablewright.operators import sampling
from tests.support import to_indexed_pandas

HOLDOUT_SPLITS = {"test": sampling.fraction_quota(Fraction(3, 10))}


@pytest.mark.parametrize("bucket_bits", [1, sampling.BUCKET_BITS])
def test_stratified_splits_and_folds_have_exact_sizes_per_class(
    rows, monkeypatch, bucket_bits
):
    monkeypatch.setattr(sampling, "BUCKET_BITS", bucket_bits)
    assignments = sampling.stratified_split(
        rows, "id", "group", HOLDOUT_SPLITS, folds=4
    ).toPandas()
    for _, stratum in assignments.groupby("group", dropna=False):
        assert (stratum.split == "test").sum() == len(stratum) * 3 // 10
        assert stratum.fold.isna().equals(stratum.split == "test")
        assert np.ptp([(stratum.fold == fold).sum() for fold in (1, 2, 3, 4)]) <= 1


def test_undersampling_reduces_every_class_to_minority_class_size(rows, frame):
    class_counts = (
        sampling.undersample(rows, "id", "tied").toPandas().groupby("tied").kept.sum()
    )
    assert set(class_counts) == {frame.tied.value_counts().min()}


def test_sample_per_class_keeps_all_rows_of_small_classes(rows, frame):
    sample = sampling.sample_per_class(rows, "id", "group", count=30).toPandas()
    assert (
        sample.group.value_counts().to_dict()
        == frame.group.value_counts().clip(upper=30).to_dict()
    )


@pytest.mark.parametrize("slack", [sampling.SAMPLE_SLACK, -4])
def test_take_random_rows_matches_head_of_full_sort(rows, frame, monkeypatch, slack):
    monkeypatch.setattr(sampling, "SAMPLE_SLACK", slack)
    sample = to_indexed_pandas(
        sampling.take_random_rows(rows, "id", 30, len(frame), "seed", "slot"), "slot"
    )
    assert list(sample.id) == [
        row.id for row in rows.orderBy(random_fraction("seed", "id")).take(30)
    ]


def test_random_split_and_sample_approximate_requested_fractions(spark):
    df = spark.range(30_000).withColumn("label", F.col("id") % 3)
    split_counts_df = df.groupBy(
        sampling.random_split("id", {"a": 0.6, "b": 0.3})
    ).count()
    assert dict(split_counts_df.collect()) == pytest.approx(
        {"a": 18_000, "b": 9_000, None: 3_000}, rel=0.05
    )
    sample_counts_df = (
        sampling.sample_by_fractions(df, "id", "label", {0: 0.2, 1: 0.8})
        .groupBy("label")
        .count()
    )
    assert dict(sample_counts_df.collect()) == pytest.approx(
        {0: 2_000, 1: 8_000}, rel=0.06
    )


def test_balanced_weights_give_every_class_the_same_total(rows, frame):
    weighted = (
        sampling.with_balanced_weights(rows, "tied", counted=F.col("label") == 1)
        .where("label = 1")
        .toPandas()
    )
    assert weighted.groupby("tied").class_weight.sum().to_numpy() == pytest.approx(
        frame.label.sum() / 5
    )

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import encoding, profiling
from tablewright.operators.duplicates import (
    deduplicate_with_counts,
    duplicate_counts,
    repeated_entries,
)
from tablewright.operators.encoding import Design
from tablewright.operators.grouping import crosstab
from tablewright.operators.scaling import rescale
from tablewright.sources.tables import literal_table
from tests.support import to_indexed_pandas, records


@pytest.fixture(scope="module")
def entries(spark):
    """A DataFrame with two pairs of duplicates (one containing nulls) and column names that require quoting."""
    values = [
        (5, "b", 0.0),
        (2, "b", -0.0),
        (3, None, None),
        (9, None, None),
        (4, "B", 1.0),
        (6, "B", 4.0),
    ]
    return literal_table(spark, values, "id int, `the name` string, `size.m2` double")


def test_column_profile_breaks_ties_by_code_point(entries):
    profile = to_indexed_pandas(profiling.column_profile(entries), "position")
    assert list(profile.n_null) == [0, 2, 2]
    assert list(profile.n_distinct) == [6, 2, 3]
    assert tuple(profile.loc[2, ["top_value", "top_count", "top_percent"]]) == (
        "B",
        2,
        50,
    )


def test_profiling_handles_empty_input(entries):
    empty_df = entries.limit(0)
    assert [row.n_rows for row in profiling.column_profile(empty_df).collect()] == [
        0,
        0,
        0,
    ]
    assert [
        row.approx_distinct
        for row in profiling.approximate_distinct_counts(empty_df).collect()
    ] == [0, 0, 0]
    assert tuple(profiling.sanity_audit(empty_df, "id").first()) == (
        0,
        3,
        1,
        0,
        0,
        0,
        0,
    )


def test_audit_and_null_counts(entries):
    assert tuple(profiling.sanity_audit(entries, "id").first()) == (6, 3, 1, 4, 2, 4, 2)
    assert list(
        to_indexed_pandas(profiling.null_counts(entries), "position").n_known
    ) == [6, 4, 4]
    assert {row.id for row in profiling.filter_rows_with_nulls(entries).collect()} == {
        3,
        9,
    }


def test_distinct_counts_are_estimated_within_three_percent(spark):
    df = spark.range(300_000).selectExpr(
        "id % 100000 as number", "string(id div 2) as text"
    )
    estimates = [
        row.approx_distinct
        for row in profiling.approximate_distinct_counts(df).collect()
    ]
    assert estimates == pytest.approx([100_000, 150_000], rel=0.03)


def test_duplicates_map_to_lowest_key_with_null_safe_equality(entries):
    deduplicated_df = deduplicate_with_counts(entries, "id")
    assert tuple(duplicate_counts(deduplicated_df).first()) == (6, 4, 2)
    assert set(
        records(
            repeated_entries(entries, deduplicated_df, "id").select("id", "first_id")
        )
    ) == {(5, 2), (9, 3)}


def test_rescaling(rows):
    scaled = (
        rescale(rows, ["x", "constant"], keep=["id"]).toPandas().groupby("column_name")
    )
    x = scaled.get_group("x")
    constant = scaled.get_group("constant")
    assert (x.minmax.min(), x.minmax.max(), (x.l2**2).sum()) == pytest.approx((0, 1, 1))
    assert (x.zscore.mean(), x.zscore.std()) == pytest.approx((0, 1))
    assert x.log_value.isna().equals(x.value <= 0)
    assert constant[["minmax", "zscore"]].isna().all(axis=None)


@pytest.mark.parametrize("drop_first", [True, False])
def test_one_hot_encoding_matches_pandas_get_dummies(rows, frame, drop_first):
    design = Design.learn(rows, ["tied"], ["group"], drop_first=drop_first)
    expected = pd.get_dummies(
        frame.sort_values("id")[["tied", "group"]], drop_first=drop_first, dtype=float
    )
    assert design.names == list(expected)
    np.testing.assert_array_equal(
        np.stack(
            to_indexed_pandas(rows.withColumn("terms", design.array()), "id").terms
        ),
        expected,
    )


def test_high_cardinality_raises_for_one_hot_but_not_label_encoding(spark):
    df = spark.range(encoding.MAX_INDICATORS + 1).selectExpr(
        "id", "lpad(id, 5, '0') as level"
    )
    with pytest.raises(ValueError, match="more than 2000 levels"):
        Design.learn(df, [], ["level"])
    assert (
        encoding.with_category_codes(df, ["level"]).where("level_code = id").count()
        == df.count()
    )


def test_ordinal_encode_counts_unmapped_values(entries):
    encoded_df = encoding.ordinal_encode(entries, {"the name": {"b": 1}}).select(
        "`the name`", "n_unmapped"
    )
    assert records(encoded_df) == {(1, 0): 2, (None, 0): 2, (None, 1): 2}

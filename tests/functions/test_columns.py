from __future__ import annotations

import math

from pyspark.sql import functions as F
from tablewright.functions.columns import (
    complete_rows,
    nan_to_null,
    numeric_columns,
    sql_text,
    stack_columns,
    text_columns,
)
from tablewright.functions.numbers import clip, ratio, ratio_or_zero, variance
from tablewright.sources.tables import literal_table
from tests.support import evaluate_expression, records

SPECIAL_CHARS_SCHEMA = "`Day.Mins` double, `Credit amount` int, `a``b` string"


def test_column_names_support_dots_spaces_and_backticks(spark):
    df = nan_to_null(
        literal_table(
            spark, [(1.5, 2, "x"), (math.nan, None, "y")], SPECIAL_CHARS_SCHEMA
        )
    )
    assert numeric_columns(df) == ["Day.Mins", "Credit amount"]
    assert text_columns(df) == ["a`b"]
    assert list(records(complete_rows(df, ["Day.Mins"]))) == [(1.5, 2, "x")]
    assert set(records(stack_columns(df, numeric_columns(df), keep=["a`b"]))) == {
        ("x", "Day.Mins", 1.5),
        ("x", "Credit amount", 2.0),
        ("y", "Day.Mins", None),
        ("y", "Credit amount", None),
    }


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "",
        "it's",
        'say "no"',
        "back\\slash\\",
        "${env:HOME}",
        "50%_",
        "line\nbreak",
        "Höhe 🏠",
    ]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts


def test_division_by_zero_returns_null_or_zero(spark):
    assert evaluate_expression(spark, ratio(F.lit(6), "x"), [3, 0, None], "int") == [
        2.0,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, ratio_or_zero(F.lit(6), "x"), [3, 0, None], "int"
    ) == [2.0, 0.0, 0.0]


def test_clip_preserves_nulls_and_ignores_missing_bounds(spark):
    assert evaluate_expression(
        spark, clip("x", 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    ) == [0.0, 0.5, 1.0, None]
    assert evaluate_expression(spark, clip("x", None, 1.0), [-1.0, 2.0], "double") == [
        -1.0,
        1.0,
    ]


def test_variance_of_constant_column_is_exactly_zero(spark):
    df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert df.agg(variance("x")).first()[0] == 0.0

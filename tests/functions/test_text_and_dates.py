from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tablewright.functions.dates import (
    month_name,
    parse_day_first_date,
    parse_day_first_time,
    weekday_name,
)
from tablewright.functions.text import (
    contains_text,
    csv_fields,
    lookup,
    markers_to_null,
    parse_number,
    recode,
)
from tests.support import evaluate_expression


def test_parse_number_accepts_only_plain_decimals(spark):
    rejected = ["", " 1", "1 ", "1\n", "+1", "1.", ".5", "1e3", "inf", "NaN", "٣", None]
    assert evaluate_expression(
        spark, parse_number("x"), ["12", "-0.50", *rejected], "string"
    ) == [12, -0.5] + 12 * [None]


def test_null_markers_require_exact_match(spark):
    texts = ["", "missing", "inf", "Missing", " "]
    assert evaluate_expression(spark, markers_to_null("x"), texts, "string") == [
        None,
        None,
        None,
        "Missing",
        " ",
    ]


def test_contains_text_is_literal_case_insensitive_and_accent_sensitive(spark):
    assert evaluate_expression(
        spark, contains_text("x", "Él"), ["ÉLAN", "elan", None], "string"
    ) == [True, False, False]
    assert evaluate_expression(
        spark, contains_text("x", "a.%"), ["A.%", "abc"], "string"
    ) == [True, False]


def test_unmapped_values_are_null_in_lookup_and_preserved_in_recode(spark):
    assert evaluate_expression(
        spark, lookup("x", {"a": "b"}), ["a", "A", None], "string"
    ) == ["b", None, None]
    assert evaluate_expression(
        spark, recode("x", {"a": "b"}), ["a", "A", None], "string"
    ) == ["b", "A", None]


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    rows.append(["start", '"quoted", ' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_expression(
            spark, csv_fields("x"), buffer.getvalue().splitlines(), "string"
        )
        == rows
    )


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    assert evaluate_expression(
        spark, csv_fields("x"), ['"a,b', 'a"b,c', '"a"b,c', ' "a",b'], "string"
    ) == 4 * [None]


def test_date_parsing_requires_valid_dates_in_strict_day_first_format(spark):
    rejected = [
        "29-02-2023",
        "31-04-2023",
        "1-02-2023",
        "2023-02-01",
        "01-02-2023 ",
        "01-02-0000",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, parse_day_first_date("x"), ["29-02-2024", *rejected], "string"
    )
    assert parsed == [date(2024, 2, 29)] + 8 * [None]


def test_timestamp_parsing_ignores_session_time_zone(spark):
    texts = [
        "12-03-2023 02:30",
        "12-03-2023 24:00",
        "12-03-2023 02:60",
        "12-03-2023 2:30",
        "12-03-2023 02:30:00",
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert evaluate_expression(session, parse_day_first_time("x"), texts, "string") == [
        datetime(2023, 3, 12, 2, 30)
    ] + 4 * [None]


def test_weekday_and_month_names(spark):
    days = [date(2023, 1, 1) + timedelta(29 * step) for step in range(14)]
    names = F.concat_ws(" ", weekday_name("x"), month_name("x"))
    assert evaluate_expression(spark, names, days, "date") == [
        f"{day:%A %B}" for day in days
    ]

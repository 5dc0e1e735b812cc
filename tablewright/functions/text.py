"""Strict parsing, searching and recoding of text. Input is not trimmed, and invalid values become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col
from tablewright.functions.numbers import is_true

# Placeholders that source systems use for missing values.
MISSING_MARKERS = ("", "missing", "inf")

# Plain decimal notation; the digit limits prevent integer overflow.
INT_PATTERN = r"-?\d{1,9}"
BIGINT_PATTERN = r"-?\d{1,18}"
FRACTION_PATTERN = r"(?:\.\d+)"
UNSIGNED_PATTERN = rf"\d+{FRACTION_PATTERN}?"
NUMBER_PATTERN = rf"-?{UNSIGNED_PATTERN}"

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches the regular expression."""
    return col(text).rlike(rf"\A(?:{pattern})\z")


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case. Null text returns false."""
    return is_true(F.lower(col(text)).contains(substring.lower()))


def markers_to_null(
    text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace values listed in ``markers`` with null."""
    return F.when(~col(text).isin(*markers), col(text)) if markers else col(text)


def parse_number(
    text: ColumnOrName, pattern: str = NUMBER_PATTERN, data_type: str = "double"
) -> Column:
    """Cast the text to ``data_type`` if it matches ``pattern``, otherwise return null."""
    return F.when(matches(text, pattern), col(text)).try_cast(data_type)


def is_csv_record(line: ColumnOrName, field_patterns: Sequence[str | None]) -> Column:
    """Check that the line has one well-formed field matching each of ``field_patterns`` (None matches any text).

    Spark's CSV parser silently repairs malformed quoting, which would hide lines that should be quarantined.
    """
    fields = [
        _CSV_FIELD if pattern is None else f'(?:{pattern}|"(?:{pattern})")'
        for pattern in field_patterns
    ]
    return matches(line, ",".join(fields))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV record with any number of fields into an array, or return null if its quoting is malformed."""
    line = col(line)

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    is_well_formed = matches(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, unquote)
    )


def lookup(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up the value in ``mapping``, returning null for unmapped values."""
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.try_element_at(map_col, col(value))


def recode(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    return F.coalesce(lookup(value, mapping), col(value))

"""Day-first date parsing and calendar fields. Timestamps are wall-clock times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col
from tablewright.functions.text import matches

# English month and weekday names, in calendar order.
MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_DAY_FIRST = r"\d\d-\d\d-(?!0000)\d{4}"


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format, returning null if it is invalid."""
    return _to_iso_format(col(text), _DAY_FIRST).try_cast("date")


def parse_day_first_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``dd-MM-yyyy HH:mm`` format, returning null if it is invalid."""
    return _to_iso_format(col(text), rf"{_DAY_FIRST} \d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def _to_iso_format(text: Column, pattern: str) -> Column:
    date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(matches(text, pattern), F.concat(date, text.substr(11, 6)))


def month_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the month."""
    return F.element_at(F.lit(MONTHS), F.month(col(timestamp)))


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return F.weekday(col(timestamp)) + 1


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.element_at(F.lit(WEEKDAYS), weekday_number(timestamp))

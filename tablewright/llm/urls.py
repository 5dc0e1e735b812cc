"""Lenient URL parsing for list matching and site statistics. The scheme is optional, and no input is rejected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col

# Capture groups: 1 = host, 2 = path, 3 = query. The scheme, user info and port are skipped.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)([^#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lower-cased host without user info, port or leading and trailing dots, or null if there is none."""
    return F.nullif(F.btrim(F.lower(_part(url, 1)), F.lit(".")), F.lit(""))


def extract_path_segments(url: ColumnOrName) -> Column:
    """Return the non-empty path segments followed by any query string (including its ``?``), all percent-decoded."""
    segments = F.array_remove(
        F.array_append(F.split(_part(url, 2), "/"), _part(url, 3)), ""
    )
    return F.transform(
        segments, lambda segment: F.coalesce(F.try_url_decode(segment), segment)
    )


def _part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(F.trim(col(url)), _URL_PATTERN, group)

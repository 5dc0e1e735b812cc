"""Read the legacy ARC format (versions 1 and 2) and convert it to WARC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.archive_files import parse_archives, read_block, split_http
from tablewright.llm.warc import with_revisits, write_warc

# Header patterns by version. Old crawlers left spaces in URLs and content types, so the other fields anchor the match.
_SHARED_FIELDS = r"(?P<url>.+?) (?P<ip_address>[0-9A-Fa-f.:]+|-) (?P<archive_date>[0-9]{8,17}) (?P<content_type>.*?)"
_VERSION_2_FIELDS = (
    r"(?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
)
_LENGTH = r"(?P<length>[0-9]{1,18})\r?\n"
_HEADER_LINES = {
    2: re.compile(f"{_SHARED_FIELDS} {_VERSION_2_FIELDS} {_LENGTH}"),
    1: re.compile(f"{_SHARED_FIELDS} {_LENGTH}"),
}
_VERSION_BLOCK_PREFIX = "filedesc://"
_FIELDS = """version int, url string, ip_address string, archive_date string, content_type string,
    status string, checksum string, location string, http_headers binary, payload binary"""


def convert_to_warc(
    files: DataFrame,
    out_dir: str,
    precedence: Column | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Convert the ARC ``files`` to WARC in a new ``out_dir`` and return its manifest.

    Duplicate payloads are written as revisit records. The files are parsed twice, first for the digests only,
    to avoid materializing the payloads.
    """
    return write_warc(
        with_revisits(as_warc_records(read_arc(files), skip_damaged), precedence),
        out_dir,
    )


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ``(file_name, content)`` files into one row per ARC record, including version blocks.

    Each version block determines the format of subsequent header lines. Records are length-delimited, so
    payloads may contain arbitrary bytes. Fields that are ``-`` or absent in version 1 are null. A corrupt section
    produces one row with ``problem`` set, and parsing resumes at the next header. Empty files produce no rows.
    """
    return parse_archives(files, _parse_arc_records, _FIELDS)


def as_warc_records(arc_records: DataFrame, skip_damaged: bool = False) -> DataFrame:
    """Convert ARC records to the WARC schema expected by :func:`write_warc`.

    HTTP and DNS responses map to ``response``, version blocks to ``metadata`` and everything else to ``resource``.
    The id is a name-based UUID derived from the record's location and content, so it is stable across runs.
    Short dates are zero-padded, invalid dates default to the Unix epoch and missing URLs to ``about:blank``.
    A row with ``problem`` set fails the job unless ``skip_damaged`` is enabled.
    """
    location = F.concat_ws(" ", "file_name", "offset")
    on_corrupt = (
        F.lit(False)
        if skip_damaged
        else F.raise_error(F.concat_ws(": ", location, "problem"))
    )
    valid_records = arc_records.where(
        F.when(F.isnull("problem"), True).otherwise(on_corrupt)
    )
    is_http = F.length("http_headers") > 0
    record_type = (
        F.when(F.col("url").startswith(_VERSION_BLOCK_PREFIX), "metadata")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    iso_date = F.regexp_replace(
        F.rpad("archive_date", 14, "0"),
        "(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )
    return valid_records.withColumn("payload_digest", F.sha1("payload")).select(
        _uuid5_urn(
            F.concat_ws(" ", location, "url", "archive_date", "payload_digest")
        ).alias("record_id"),
        record_type.alias("record_type"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.coalesce(iso_date.try_cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias(
            "date"
        ),
        "ip_address",
        F.when(is_http, "application/http;msgtype=response")
        .otherwise(F.col("content_type"))
        .alias("content_type"),
        "http_headers",
        "payload",
        "payload_digest",
    )


def _uuid5_urn(name: Column) -> Column:
    """Return a version 5 UUID in the URL namespace, formatted as a URN."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        F.substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "urn:uuid:%s-%s-5%s-%s%s-%s", *parts[:3], variant, *parts[3:]
    )


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version, resyncing = None, False
    while raw_line := stream.readline():
        offset, line = stream.tell() - len(raw_line), raw_line.decode(errors="replace")
        if version is None or line.startswith(_VERSION_BLOCK_PREFIX):
            version = next(
                (
                    number
                    for number, pattern in _HEADER_LINES.items()
                    if pattern.fullmatch(line)
                ),
                version,
            )
        if header := version and _HEADER_LINES[version].fullmatch(line):
            fields = {
                name: value
                for name, value in header.groupdict().items()
                if value not in ("", "-")
            }
            block = read_block(stream, int(fields.pop("length")))
            yield {"offset": offset, "version": version, **fields, **split_http(block)}
            resyncing = False
        elif line.strip() and not resyncing:
            yield {"offset": offset, "problem": "no ARC header line"}
            resyncing = True

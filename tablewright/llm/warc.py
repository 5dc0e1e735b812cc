"""Read and write WARC 1.1 files, and deduplicate repeated payloads using revisit records.

Each record is a row with ``record_id``, ``record_type``, ``target_uri``, ``date``, ``ip_address``, ``content_type``,
``http_headers``, ``payload`` and ``payload_digest`` (hex SHA-1). Revisit records also have ``refers_to``,
``refers_to_uri`` and ``refers_to_date``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.archive_files import (
    parse_archives,
    read_block,
    split_http,
    write_archives,
)
from tablewright.llm.rows import packed, unpack_columns
from tablewright.operators.joins import join_groups
from tablewright.runtime import materialize

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header fields.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_IDS = ("record_id", "refers_to")
_DATES = ("date", "refers_to_date")
_URIS = ("target_uri", "refers_to_uri")


def with_revisits(
    records: DataFrame,
    precedence: Column | None = None,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes`` by converting duplicates to revisit records.

    The response with the highest ``precedence`` (by default the earliest) is retained. Nulls rank lowest, and ties
    go to the higher record ID. Revisits keep their HTTP headers and payload digest. Duplicates are found by shuffling
    digests rather than payloads. Other columns are preserved, unless an added column has the same name.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    # SHA-1 collisions can be crafted, so payloads must also match on a second hash.
    dedup_key = F.when(
        is_eligible, F.concat_ws(":", "payload_digest", F.xxhash64("payload"))
    )
    rank = -F.unix_micros("date") if precedence is None else precedence
    df = packed(
        records,
        content=dedup_key,
        claim=F.struct(rank.alias("rank"), "record_id", "target_uri", "date"),
    )
    groups = (
        df.dropna(subset="content")
        .groupBy("content")
        .agg(F.max("claim").alias("first"), F.expr("count(*) n"))
    )
    joined = join_groups(df, groups.where("n > 1"), ["content"], size="n")
    source = F.when(F.expr("first.record_id != claim.record_id"), F.col("first"))
    output_columns = {
        "record_type": F.expr("if(source is null, original.record_type, 'revisit')"),
        "payload": F.expr("if(source is null, original.payload, X'')"),
        "refers_to": F.col("source.record_id"),
        "refers_to_uri": F.col("source.target_uri"),
        "refers_to_date": F.col("source.date"),
    }
    return unpack_columns(joined.withColumn("source", source), output_columns)


def write_warc(records: DataFrame, output_dir: str) -> DataFrame:
    """Write ``.warc.gz`` files with :func:`write_archives` and return the manifest.

    Each file starts with a ``warcinfo`` record. Headers are omitted for null or missing columns, null binary
    values are treated as empty, and extra columns are ignored.
    """
    columns = {
        name: F.col(name) if name in records.columns else F.lit(None)
        for name in _HEADERS
    }
    values = columns | {
        name: F.concat(F.lit("<"), columns[name], F.lit(">")) for name in _IDS
    }
    values |= {name: F.regexp_replace(columns[name], " ", "%20") for name in _URIS}
    values |= {name: _format_utc_timestamp(columns[name]) for name in _DATES} | {
        "payload_digest": _format_warc_digest(columns["payload_digest"])
    }
    block = F.concat(
        F.coalesce("http_headers", F.lit(b"")), F.coalesce("payload", F.lit(b""))
    )
    df = records.select(*alias_columns(values), block.alias("block")).withColumn(
        "block_digest", F.sha1("block")
    )

    fields = {
        header: F.regexp_replace(name, "[\r\n]", " ")
        for name, header in _HEADERS.items()
    } | {
        "WARC-Profile": F.when(F.col("record_type") == "revisit", REVISIT_PROFILE),
        "WARC-Block-Digest": _format_warc_digest(F.col("block_digest")),
        "Content-Length": F.length("block"),
    }
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(F.concat(F.lit(f"{name}: "), fields[name]) for name in fields),
    )
    blank_line = F.lit(b"\r\n\r\n")
    serialised = df.select(
        F.concat(headers.cast("binary"), blank_line, "block", blank_line).alias(
            "record"
        )
    )
    return write_archives(serialised, output_dir, ".warc.gz", _build_warcinfo)


def read_warc(files: DataFrame) -> DataFrame:
    """Parse ``(file_name, content)`` files into one row per record, taking the payload digest from the header.

    A block that fails its SHA-1 check is returned with ``problem`` set. An unparseable section produces a single
    row with ``problem`` set, and parsing resumes at the next record.
    """
    schema = ", ".join(
        [
            *(f"{name} string" for name in _HEADERS),
            "http_headers binary",
            "payload binary",
        ]
    )
    dates = {name: F.col(name).try_cast("timestamp") for name in _DATES}
    ids = {name: F.btrim(name, F.lit("<>")) for name in _IDS}
    return parse_archives(files, _parse_warc_records, schema).withColumns(dates | ids)


def build_payload_catalog(records: DataFrame, label: Column) -> DataFrame:
    """Return ``(label, payload_bytes, payload_digest, record_type, refers_to)`` for every response and revisit.

    Size and digest are computed from the stored payload. For a revisit they come from the referenced response,
    and ``refers_to`` is that response's label. All three are null if the referenced response is missing.
    """
    stats = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("digest"),
    )
    captures = records.where("record_type in ('response', 'revisit')").withColumns(
        {"label": label, "own": stats}
    )
    df = materialize(
        captures.select("record_id", "record_type", "refers_to", "label", "own")
    )
    reference_counts = df.groupBy("refers_to").count()
    responses = df.selectExpr(
        "record_id as refers_to", "label as source_label", "own as source"
    )
    sources = responses.join(reference_counts, "refers_to").dropDuplicates(
        ["refers_to"]
    )
    resolved = join_groups(df, sources, ["refers_to"], size="count")
    return resolved.withColumn(
        "full", F.expr("if(record_type = 'revisit', source, own)")
    ).selectExpr(
        "label",
        "full.payload_bytes",
        "full.digest as payload_digest",
        "record_type",
        "source_label as refers_to",
    )


def http_header(name: str) -> Column:
    """Extract a header's first value from ``http_headers``, or null if it is missing or empty."""
    headers = F.decode("http_headers", "ISO-8859-1")
    return F.nullif(
        F.regexp_extract(headers, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _format_utc_timestamp(time: Column) -> Column:
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(time.cast("timestamp")),
        F.expr("timestamp_ntz'1970-01-01'"),
    )
    return F.concat(F.replace(utc.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def _format_warc_digest(digest: Column) -> Column:
    """Format a hex SHA-1 as ``sha1:<base32>``, encoding every ten hex digits as eight Base32 characters."""
    digits = F.concat(
        *(
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
    )
    encoded = F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
    return F.concat(F.lit("sha1:"), encoded)


def _parse_warc_digest(header_value: str | None) -> str | None:
    match = re.fullmatch(
        "sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", (header_value or "").lower()
    )
    return match and (match[1] or base64.b32decode(match[2], casefold=True).hex())


def _build_warcinfo(file_name: str) -> bytes:
    block = "software: tablewright\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        block,
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    resyncing = False
    while line := stream.readline():
        offset = stream.tell() - len(line)
        fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            yield {
                "offset": offset,
                **_build_record(
                    fields, read_block(stream, int(fields["content-length"]))
                ),
            }
            resyncing = False
        elif line.strip() and not resyncing:
            yield {"offset": offset, "problem": "no WARC header"}
            resyncing = True


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            header, _, value = line.partition(":")
            fields[name := header.lower()] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> dict:
    record = {name: fields.get(header.lower()) for name, header in _HEADERS.items()}
    record["payload_digest"] = _parse_warc_digest(record["payload_digest"])
    if _parse_warc_digest(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        record["problem"] = "the block does not match its digest"
    is_http = fields.get("content-type", "").startswith("application/http")
    return record | (
        split_http(block) if is_http else {"http_headers": b"", "payload": block}
    )

"""Test ARC-to-WARC conversion and round trips. All archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import shutil
import uuid
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tablewright.llm.arc import as_warc_records, convert_to_warc, read_arc
from tablewright.llm.archive_files import read_archive_files
from tablewright.llm.warc import (
    build_payload_catalog,
    read_warc,
    with_revisits,
    write_warc,
)
from tests.llm.corpora import table
from tests.support import records

FILE_SCHEMA = "file_name string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
ADVERSARIAL_PAYLOAD = b"\xff\x00\n\nhttp://inner.test/ 1.2.3.4 19990101000000 text/html 3\nWARC/1.1\r\n\r\n"


def record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 abc - 209 x.arc" if version == 2 else ""
    return (
        f"{url} 10.0.0.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def start(version: int) -> bytes:
    return record(
        version,
        "filedesc://x.arc",
        f"{version} 0 test\nfield names\n".encode(),
        kind="text/plain",
    )


def members(path: Path) -> list[bytes]:
    gzip_members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return gzip_members


def test_reads_arc_v1_and_v2_uncompressed_and_gzipped(spark):
    arc_records = [
        *(
            start(1),
            record(
                1,
                "http://a.test/a b",
                HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
                kind="text/html; charset=x",
            ),
        ),
        *(start(2), record(2, "ftp://b.test/", b"")),
    ]
    files = [
        ("plain", b"".join(arc_records)),
        ("packed", b"".join(map(gzip.compress, arc_records))),
        ("empty", b""),
        (None, None),
    ]
    parsed_df = read_arc(table(spark, files, FILE_SCHEMA)).where(
        "url not like 'filedesc%' or problem is not null"
    )
    columns = (
        "offset",
        "version",
        "url",
        "content_type",
        "status",
        "checksum",
        "location",
        "http_headers",
        "payload",
    )
    assert records(parsed_df.select(*columns)) == {
        (
            len(arc_records[0]),
            1,
            "http://a.test/a b",
            "text/html; charset=x",
            None,
            None,
            None,
            HTTP_HEADERS,
            ADVERSARIAL_PAYLOAD,
        ): 2,
        (
            len(b"".join(arc_records[:3])),
            2,
            "ftp://b.test/",
            "text/html",
            "200",
            "abc",
            None,
            b"",
            b"",
        ): 2,
    }


def test_corrupt_records_are_reported_and_fail_conversion(spark):
    valid_record = record(1, "http://a.test/", HTTP_HEADERS)
    files = [
        ("junk", start(1) + b"junk\nmore junk\n" + valid_record),
        (
            "short",
            start(1)
            + valid_record
            + b"http://b.test/ - 19990101000000 text/html 999999999999\nab",
        ),
        (
            "cut",
            gzip.compress(start(1) + valid_record) + gzip.compress(valid_record)[:20],
        ),
    ]
    parsed_df = read_arc(table(spark, files, FILE_SCHEMA))
    counts_df = parsed_df.groupBy("file_name").agg(F.count("url"), F.count("problem"))
    assert records(counts_df) == Counter((name, 2, 1) for name, _ in files)
    assert as_warc_records(parsed_df, skip_damaged=True).count() == 6
    with pytest.raises(SparkRuntimeException, match="no ARC header line"):
        as_warc_records(read_arc(table(spark, files[:1], FILE_SCHEMA))).collect()


def test_round_trip_preserves_ids_dates_types_and_digests(spark, tmp_path):
    arc_records = [
        start(1),
        record(1, "http://a.test/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        record(
            1,
            "dns:a.test",
            b"a.test. IN A 10.0.0.1",
            date="199611041421",
            kind="text/dns",
        ),
        record(1, "-", b"x" * 5_000_000, date="19961341000000"),
    ]
    converted_df = as_warc_records(
        read_arc(table(spark, [("x.arc", b"".join(arc_records))], FILE_SCHEMA))
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_warc(converted_df.withColumn("block", F.lit(1)), str(tmp_path / "a b"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    files_df = read_archive_files(spark, str(tmp_path / "a b"))
    reloaded_df = read_warc(files_df).where(
        "record_type != 'warcinfo' and problem is null"
    )
    assert records(reloaded_df.select(converted_df.columns)) == records(converted_df)
    assert set(
        records(reloaded_df.selectExpr("target_uri", "record_type", "string(date)"))
    ) == {
        ("filedesc://x.arc", "metadata", "1996-11-04 14:21:03"),
        ("http://a.test/", "response", "1996-11-04 14:21:03"),
        ("dns:a.test", "response", "1996-11-04 14:21:00"),
        ("about:blank", "resource", "1970-01-01 00:00:00"),
    }

    uuid_name = f"x.arc {len(arc_records[0])} http://a.test/ 19961104142103 {hashlib.sha1(ADVERSARIAL_PAYLOAD).hexdigest()}"
    payload_digest, block_digest = (
        base64.b32encode(hashlib.sha1(data).digest()).decode()
        for data in (ADVERSARIAL_PAYLOAD, HTTP_HEADERS + ADVERSARIAL_PAYLOAD)
    )
    expected_header = f"""WARC/1.1
WARC-Type: response
WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>
WARC-Date: 1996-11-04T14:21:03Z
WARC-Target-URI: http://a.test/
WARC-IP-Address: 10.0.0.1
WARC-Payload-Digest: sha1:{payload_digest}
Content-Type: application/http;msgtype=response
WARC-Block-Digest: sha1:{block_digest}
Content-Length: {len(HTTP_HEADERS + ADVERSARIAL_PAYLOAD)}

"""
    (warc_path,) = (tmp_path / "a b/archives").glob("*.warc.gz")
    assert (
        members(warc_path)[2]
        == expected_header.replace("\n", "\r\n").encode()
        + HTTP_HEADERS
        + ADVERSARIAL_PAYLOAD
        + b"\r\n\r\n"
    )


def test_deduplication_keeps_earliest_capture_by_default(spark):
    captures = [
        record(
            1, f"http://{year}.test/", HTTP_HEADERS + bytes(1000), date=f"{year}0101"
        )
        for year in (1999, 1997)
    ]
    result_df = with_revisits(
        as_warc_records(
            read_arc(table(spark, [("x.arc", b"".join(captures))], FILE_SCHEMA))
        )
    )
    refers_to_by_type = dict(result_df.select("record_type", "refers_to_uri").collect())
    assert refers_to_by_type == {"response": None, "revisit": "http://1997.test/"}


def test_ignores_orphan_files_from_failed_tasks(spark, out_dir):
    convert_to_warc(table(spark, [("x.arc", start(1))], FILE_SCHEMA), out_dir)
    (warc_path,) = Path(out_dir, "archives").iterdir()
    shutil.copy(warc_path, warc_path.with_name("orphan.warc.gz"))
    assert [row.file_name for row in read_archive_files(spark, out_dir).collect()] == [
        warc_path.name
    ]


def test_reads_third_party_warc_with_folded_headers_and_digest_mismatch(spark):
    record_tail = b"warc-type: resource\r\nContent-Type: text/plain;\r\n a=b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    valid_record = b"WARC/1.0\r\n" + record_tail
    bad_digest_record = (
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:" + b"0" * 40 + b"\r\n" + record_tail
    )
    rows = (
        read_warc(
            table(
                spark,
                [("x.warc", valid_record + b"junk\n" + bad_digest_record)],
                FILE_SCHEMA,
            )
        )
        .orderBy("offset")
        .collect()
    )
    assert [(row.content_type, row.payload, row.problem) for row in rows] == [
        ("text/plain; a=b", b"hi", None),
        (None, None, "no WARC header"),
        ("text/plain; a=b", b"hi", "the block does not match its digest"),
    ]


def test_empty_table(spark, out_dir):
    assert convert_to_warc(table(spark, [], FILE_SCHEMA), out_dir).isEmpty()
    assert build_payload_catalog(
        read_warc(read_archive_files(spark, out_dir)), F.col("target_uri")
    ).isEmpty()

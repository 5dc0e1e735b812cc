"""Shared I/O for web archive formats, which store individually compressed, length-delimited records."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.operators.joins import join_groups
from tablewright.sources.files import exists, qualify_path

# Roll over to a new file at this size. A reader task holds one entire compressed file in memory.
FILE_BYTES = 64 * 2**20
# Approximate size of the record batches passed to Spark.
BATCH_BYTES = 4 * 2**20
COMPRESSION_LEVEL = 4

Parser = Callable[[BinaryIO], Iterator[dict]]


def write_archives(
    records: DataFrame, out_dir: str, suffix: str, preamble: Callable[[str], bytes]
) -> DataFrame:
    """Write the single binary column of ``records`` to ``<out_dir>/archives``, one gzip member per record.

    Each file starts with ``preamble(file_name)``. Every task attempt writes its own files, and Spark commits
    the file names from exactly one attempt to ``<out_dir>/manifest``, which is returned. :func:`read_archive_files`
    filters on the manifest, so executor failures cannot drop or duplicate records. Fails if a manifest already exists.
    """
    spark = records.sparkSession
    target_uri = re.sub(
        "^s3[an]:", "s3:", qualify_path(spark, f"{out_dir}/archives")
    ).removeprefix("file:")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(target_uri)
        file_system.create_dir(path)
        pending = (record.as_py() for batch in batches for record in batch[0])
        for first_record in pending:
            name, count = f"{uuid.uuid4().hex}{suffix}", 0
            with file_system.open_output_stream(
                f"{path}/.{name}", compression=None
            ) as file:
                file.write(_compress_record(preamble(name)))
                for record in chain([first_record], pending):
                    file.write(_compress_record(record))
                    count += 1
                    if (size := file.tell()) >= FILE_BYTES:
                        break
            file_system.move(f"{path}/.{name}", f"{path}/{name}")
            yield pa.record_batch(
                {"file_name": [name], "n_records": [count], "n_bytes": [size]}
            )

    manifest = records.mapInArrow(
        write_partition, "file_name string, n_records bigint, n_bytes bigint"
    )
    manifest.write.parquet(f"{out_dir}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{out_dir}/manifest")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, content)`` rows.

    If ``path`` contains a manifest from :func:`write_archives`, only the committed files are returned.
    """

    def read_binary_files(location: str) -> DataFrame:
        df = spark.read.format("binaryFile").load(location)
        return df.select(
            F.substring_index("path", "/", -1).alias("file_name"), "content"
        )

    if not exists(spark, f"{path}/manifest"):
        return read_binary_files(path)
    manifest = spark.read.parquet(f"{path}/manifest").select("file_name")
    if manifest.isEmpty():
        return manifest.withColumn("content", F.lit(b""))
    return join_groups(
        read_binary_files(f"{path}/archives"), manifest, ["file_name"], "left_semi"
    )


def parse_archives(files: DataFrame, parser: Parser, fields_ddl: str) -> DataFrame:
    """Extract records from each plain or gzipped file with ``parser``, using streaming decompression.

    The output schema is ``file_name``, ``offset``, the columns in ``fields_ddl`` and ``problem``. Corrupt data never
    fails the job: it is always reported as a row with the uncompressed offset and an error message in ``problem``.
    """
    schema = StructType.fromDDL(
        f"file_name string, offset bigint, {fields_ddl}, problem string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                for records in _batch_records(
                    _iter_records(content.as_py() or b"", parser)
                ):
                    yield pa.RecordBatch.from_pylist(
                        [record | {"file_name": name} for record in records],
                        arrow_schema,
                    )

    return files.select("file_name", "content").mapInArrow(parse_partition, schema)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes or raise ``EOFError``. Chunked reads avoid over-allocating on a corrupt length."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, BATCH_BYTES))):
            raise EOFError(f"the file ends {length} bytes before its last record does")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a response into ``http_headers`` (including the terminating blank line) and ``payload``."""
    header_end = 0
    if block.startswith(b"HTTP/"):
        header_end = (
            separator.end()
            if (separator := re.search(rb"\n\r?\n", block))
            else len(block)
        )
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def _iter_records(content: bytes, parser: Parser) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    last_valid_offset = 0
    try:
        for record in parser(stream):
            last_valid_offset = stream.tell()
            yield record
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"offset": last_valid_offset, "problem": str(error)}


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch: list[dict] = []
    for record in records:
        if batch and record["offset"] - batch[0]["offset"] >= BATCH_BYTES:
            yield batch
            batch = []
        batch.append(record)
    yield batch

"""Read web archives (WARC, ISO 28500): split files into records and parse them into columns."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.llm.arrays import MAX_BATCH_BYTES, limit_arrow_batch_bytes

BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
SCHEME_AND_HOST = re.compile(r"^[^:/]+:(//[^/]*)?")
VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s", re.IGNORECASE | re.MULTILINE
)


def read_warc(
    spark: SparkSession, path: str, filesystem: FileSystem | None = None
) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame of parsed records.

    Spark lists the files. Given an Arrow `filesystem` with the same root as `path`, such as its
    bucket, tasks stream the files, so there is no size limit. Otherwise Spark's `binaryFile` reader
    loads each file in full, which works on any storage but is limited to 2 GB per file.

    Bytes between records are skipped, and a corrupt file ends with one record whose type is null.
    """

    def open_file(file: pa.Scalar) -> pa.NativeFile:
        if filesystem is None:
            return pa.BufferReader(file.as_buffer())
        return filesystem.open_input_stream(
            SCHEME_AND_HOST.sub("", file.as_py()), compression=None
        )

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch[0]):
            for record in _split_file(open_file(file)):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    limit_arrow_batch_bytes(spark)
    binary_files = spark.read.format("binaryFile").load(path)
    files = binary_files.select("content" if filesystem is None else "path")
    return parse_records(files.mapInArrow(split_into_records, "record binary"))


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse each raw record into one row with its WARC fields and HTTP response.

    The columns are `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `truncated`,
    `http_status`, `headers` (lowercase names with their values, in order) and `payload`. Missing or
    malformed values are null. A record is truncated if it has a `WARC-Truncated` header or ends
    early. A record without an HTTP response has no headers, and its whole block is the payload.
    """
    data = F.col(record_col).cast("binary")
    with_header = raw_df.select(
        *alias_columns(data=data, head=_extract_header_block(data))
    )
    content_length = F.regexp_substr(
        _extract_header_field("Content-Length"), F.lit(r"^\d+$")
    ).try_cast("int")
    block_start = F.octet_length("head") + len(BLANK_LINE) + 1
    block = F.substr(
        "data", block_start, F.coalesce(content_length, F.octet_length("data"))
    )
    is_complete = F.coalesce(
        F.octet_length("data") - block_start + 1 >= content_length, F.lit(False)
    )
    warc_fields = with_header.select(
        *alias_columns(
            record_id=_extract_header_field("WARC-Record-ID"),
            warc_type=F.lower(_extract_header_field("WARC-Type")),
            target_uri=F.btrim(_extract_header_field("WARC-Target-URI"), F.lit("<>")),
            warc_date=_extract_header_field("WARC-Date").try_cast("timestamp"),
            profile=F.btrim(_extract_header_field("WARC-Profile"), F.lit("<>")),
            truncated=_extract_header_field("WARC-Truncated").isNotNull()
            | ~is_complete,
            block=block,
        )
    )
    is_response = F.substring("block", 1, 5) == b"HTTP/"
    body_start = F.coalesce(F.octet_length("http") + len(BLANK_LINE), F.lit(0)) + 1
    return (
        warc_fields.withColumn(
            "http", F.when(is_response, _extract_header_block(F.col("block")))
        )
        .withColumns(
            {
                "http_status": F.regexp_extract("http", r"^\S+ +(\d{3})\b", 1).try_cast(
                    "int"
                ),
                "headers": _parse_headers(F.col("http")),
                "payload": F.substr("block", body_start),
            }
        )
        .drop("block", "http")
    )


def _extract_header_block(message: Column) -> Column:
    return F.substring_index(message.cast("string"), BLANK_LINE, 1)


def _extract_header_field(name: str) -> Column:
    value = F.regexp_extract("head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.trim(value), F.lit(""))


def _parse_headers(header_block: Column) -> Column:
    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t\r"))
        return F.struct(*alias_columns(name=F.lower(F.trim(name)), value=value))

    # Unfold headers: a line that starts with whitespace continues the previous line.
    lines = F.split(
        F.regexp_replace(F.coalesce(header_block, F.lit("")), r"\r\n[ \t]+", " "), "\n"
    )
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_header
    )


def _split_file(file: pa.NativeFile) -> Iterator[bytes]:
    with io.BufferedReader(file) as stream:
        if stream.peek().startswith(GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            yield from _split_stream(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield b""


def _split_stream(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if VERSION_LINE.fullmatch(line):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header_block = b"".join(lines)
            length_match = CONTENT_LENGTH.search(header_block)
            yield header_block + stream.read(
                int(length_match[1]) if length_match else 0
            )

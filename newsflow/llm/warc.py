"""Read and write web archives (WARC 1.1, ISO 28500) as DataFrames of records.

Records follow ``RECORD_SCHEMA``. If a record's content block is an HTTP message, ``http_head`` holds the start line
and headers, including the terminating blank line, and ``payload`` holds the raw body. Otherwise ``payload`` holds the
entire block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    replace,
    sequence,
    sha1,
    struct,
    substring,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm.task_files import locate, partition_file
from newsflow.runtime import ship_package
from newsflow.sources import files

# Maps column names to their standard WARC header field names.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO = "WARC-Concurrent-To"

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_FIELDS, pa.string())
    | {
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 << 20


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 of a binary column in uppercase Base32, the conventional WARC digest encoding."""

    def append_chunk(acc: Column, chunk_index: Column) -> Column:
        digits = lpad(
            conv(substring(acc["hex"], chunk_index * 10 + 1, 10), 16, 32), 8, "0"
        )
        return acc.withField("digits", concat(acc["digits"], digits))

    initial_state = struct(sha1(content).alias("hex"), lit("").alias("digits"))
    digits = aggregate(sequence(lit(0), lit(3)), initial_state, append_chunk)["digits"]
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` to a new directory, with one ``.warc.gz`` file per partition and one gzip member per record.

    Missing and null fields are omitted, line breaks in field values are percent-encoded, and extra columns are
    ignored. Empty input produces a directory with no archives. Raises ``FileExistsError`` if ``path`` exists.
    """
    spark = records.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists; archives are only written into a new folder."
        )
    ship_package(spark)
    output_dir = files.qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        with partition_file(output_dir, "warc.gz") as (file_name, stream):
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    stream.write(
                        gzip.compress(record.as_py(), compresslevel=4, mtime=0)
                    )
        yield pa.record_batch({"file": [file_name]})

    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in from_arrow_schema(RECORD_SCHEMA)
    }
    conformed_df = records.withColumns(
        {
            name: null_col
            for name, null_col in null_columns.items()
            if name not in records.columns
        }
    )
    manifest_df = conformed_df.select(_serialize_record().alias("record")).mapInArrow(
        write_partition, "file string"
    )
    manifest_df.write.parquet(f"{path}/_manifest")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from all ``.warc`` and ``.warc.gz`` files under ``path``.

    Each file is streamed by a single task, regardless of size. A malformed or truncated record fails the read.
    """
    ship_package(spark)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files_df.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def parse_records(stream: BinaryIO, source_name: str) -> Iterator[dict]:
    """Yield the records of an uncompressed archive. Field names are case-insensitive, and folded headers are unfolded."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{source_name} has {line[:40]!r} where a record should begin."
            )
        headers, values = defaultdict(list), [""]
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                values[-1] = f"{values[-1]} {line.strip()}".strip()
            else:
                field, _, value = line.partition(":")
                (values := headers[field.lower()]).append(value.strip())
        content_length = "".join(headers["content-length"][:1])
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) != int(content_length):
            raise ValueError(
                f"{source_name} has a record that is cut off or lacks its length."
            )
        record = {
            column: headers.get(field.lower(), [None])[0]
            for column, field in _FIELDS.items()
        }
        record |= {"concurrent_to": headers[_CONCURRENT_TO.lower()], "payload": block}
        if (record["content_type"] or "").lower().startswith("application/http"):
            body_start = (
                separator.end()
                if (separator := _END_OF_HEAD.search(block))
                else len(block)
            )
            record |= {
                "http_head": block[:body_start].decode(errors="replace"),
                "payload": block[body_start:],
            }
        yield record


def _read_files(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in (uri for listing in listings for uri in listing[0].to_pylist()):
        filesystem, path = locate(uri)
        with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
            for record in parse_records(stream, uri):
                records.append(record)
                if (
                    buffered_bytes := buffered_bytes + len(record["payload"]) + 1024
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _serialize_record() -> Column:
    def format_header_line(field: str, value: Column) -> Column:
        escaped_value = replace(
            replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        )
        return concat(lit(f"{field}: "), escaped_value)

    block_parts = [
        coalesce(col(name).cast("binary"), lit(b""))
        for name in ("http_head", "payload")
    ]
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(format_header_line(field, col(column)) for column, field in _FIELDS.items()),
        transform(
            "concurrent_to",
            lambda record_id: format_header_line(_CONCURRENT_TO, record_id),
        ),
        format_header_line(
            "Content-Length", sum(map(length, block_parts)).cast("string")
        ),
    )
    return concat(
        header.cast("binary"), lit(b"\r\n\r\n"), *block_parts, lit(b"\r\n\r\n")
    )

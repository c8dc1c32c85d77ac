"""Read and write token ids as binary record files, with an offset index for random access.

A dataset is a directory with three parts:

- ``records/part-N.tfrecord``: one framed record per document, sorted by ascending ``doc_id`` across files.
  A payload holds the ``doc_id`` (8 bytes), its null flag (1 byte), the bytes per id (1 byte: 2 or 4), and the ids.
- ``index``: Parquet, with each record's ``file``, ``offset``, ``size``, ``doc_id`` and token counts.
- ``manifest``: Parquet, with one row per file. It is written last and commits the dataset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, xxhash64

from newsflow.llm.batches import sizes_to_bounds, slice_batches, slice_by_bytes
from newsflow.llm.framing import frame_records, unframe_records
from newsflow.llm.rows import text_or_empty
from newsflow.llm.task_files import locate, partition_file
from newsflow.llm.tokenization import Tokenizer
from newsflow.runtime import broadcast_if_small, ship_package
from newsflow.sources import files

_RECORD_HEADER = struct.Struct("<q?B")
_INDEX_SCHEMA = "file string, offset bigint, size bigint, doc_id bigint, n_tokens bigint, start_in_file bigint"
_MANIFEST_SCHEMA = "file string, n_records bigint, n_tokens bigint, file_start bigint"


def write_token_records(
    documents: DataFrame, path: str, tokenizer: Tokenizer, end_id: int
) -> None:
    """Tokenize ``documents(doc_id, text)`` into a new dataset at ``path``, with one file per ``doc_id`` range.

    Every row produces a record, including duplicates; other columns are ignored. A null or empty text is encoded as
    just ``end_id``, and texts are never truncated. Null ids sort last, and ties are ordered by text.
    Empty input yields an empty dataset. Fails if a dataset already exists at ``path``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    records_uri = files.qualify_path(spark, f"{path}/records")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        byte_offset = token_offset = 0
        with partition_file(records_uri, "tfrecord") as (file_name, stream):
            for batch in slice_batches(chain([first_batch], batches)):
                ids, token_bounds = tokenizer_bc.value.encode_texts(
                    batch["text"], end_id
                )
                records = frame_records(
                    list(
                        map(
                            _serialize,
                            batch["doc_id"].to_pylist(),
                            np.split(ids, token_bounds[1:-1]),
                        )
                    )
                )
                stream.write(b"".join(records))
                byte_bounds = sizes_to_bounds(np.fromiter(map(len, records), np.int64))
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_name, len(records)),
                        "offset": byte_offset + byte_bounds[:-1],
                        "size": np.diff(byte_bounds),
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(token_bounds),
                        "start_in_file": token_offset + token_bounds[:-1],
                    }
                )
                byte_offset, token_offset = (
                    byte_offset + byte_bounds[-1],
                    token_offset + token_bounds[-1],
                )

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    sorted_df = texts.repartitionByRange(asc_nulls_last("doc_id"))
    sorted_df = sorted_df.sortWithinPartitions(asc_nulls_last("doc_id"), "text")
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{path}/index")
    totals = (
        read_index(spark, path)
        .groupBy("file")
        .agg(expr("count(*) n_records"), expr("sum(n_tokens) n_tokens"))
    )
    totals.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens file_start"
    ).write.parquet(f"{path}/manifest")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record offset index of the dataset at ``path``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a dataset as ``doc_id``, ``start`` (global token offset) and ``ids`` (packed as NumPy ``"<u4"``).

    Records are returned in file order, or in a reproducible random order if ``shuffle_seed`` is set; only the
    index is shuffled. A record with an invalid length or checksum fails the read.
    """
    ship_package(spark)
    records_uri = files.qualify_path(spark, f"{path}/records")
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .select("file", "file_start")
    )
    n_files = manifest.count()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["size"].to_numpy()):
                doc_ids, ids = zip(
                    *map(_deserialize, _read_payloads(records_uri, batch[row_slice]))
                )
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    batch["start"][row_slice],
                    pa.array(ids, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [xxhash64(lit(shuffle_seed), "start"), "start"]
    )
    return (
        read_index(spark, path)
        .join(broadcast_if_small(manifest, n_files), "file")
        .selectExpr("file", "offset", "size", "file_start + start_in_file AS start")
        .repartitionByRange(max(n_files, 1), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(read_partition, "doc_id bigint, start bigint, ids binary")
    )


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max() < 1 << 16 else 4
    return (
        _RECORD_HEADER.pack(doc_id or 0, doc_id is None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, is_null, bytes_per_id = _RECORD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_RECORD_HEADER.size)
    return None if is_null else doc_id, ids.astype("<u4").tobytes()


def _read_payloads(folder_uri: str, entries: pa.RecordBatch) -> list[bytes]:
    """Read and verify the payloads for the given index entries, coalescing contiguous records into one read."""
    fs, folder = locate(folder_uri)
    file_names, offsets, sizes = (
        entries[name].to_numpy(zero_copy_only=False)
        for name in ("file", "offset", "size")
    )
    range_starts = (
        np.flatnonzero(
            (file_names[1:] != file_names[:-1])
            | (offsets[1:] != (offsets + sizes)[:-1])
        )
        + 1
    )
    records = []
    for range_start, range_end in pairwise([0, *range_starts, len(file_names)]):
        byte_bounds = sizes_to_bounds(sizes[range_start:range_end]).tolist()
        with fs.open_input_file(f"{folder}/{file_names[range_start]}") as source:
            content = source.read_at(byte_bounds[-1], offsets[range_start])
        records += [content[start:stop] for start, stop in pairwise(byte_bounds)]
    payloads = unframe_records(records)
    if None in payloads:
        corrupt_index = payloads.index(None)
        raise ValueError(
            f"The record at byte {offsets[corrupt_index]} of {folder}/{file_names[corrupt_index]} is damaged."
        )
    return payloads

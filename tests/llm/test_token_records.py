import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from newsflow.llm import jobs
from newsflow.llm.framing import crc32c, frame_records, unframe_records
from newsflow.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from newsflow.llm.tokenization import Tokenizer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    encode_with_reference_tokenizer,
    run_sql,
    table,
)
from tests.support import collect_sorted_rows, session_settings

WORD_BPE_FILE = "word_bpe_49k.json"
ROWS = [
    *EDGE_CASE_DOCUMENTS[::-1],
    EDGE_CASE_DOCUMENTS[4],
    (None, "no id"),
    (-7, "an id again"),
]


def bitwise_crc32c(value: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in value:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def compute_masked_crc(value: bytes) -> int:
    checksum = bitwise_crc32c(value)
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("records") / "with space")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_records(
            table(spark, ROWS).selectExpr("*", "0 AS start", "'x' AS ids"),
            path,
            Tokenizer(WORD_BPE_FILE),
            1,
        )
    return path


def test_crc32c_matches_check_value_and_bitwise_reference():
    values = [
        b"123456789",
        *(
            random.Random(size).randbytes(size)
            for size in [*range(10), 127, 128, 129, 5000]
        ),
    ]
    assert crc32c(values).tolist() == [0xE3069283, *map(bitwise_crc32c, values[1:])]


def test_framing_adds_length_and_masked_checksums_and_detects_corruption():
    length = struct.pack("<Q", 5)
    [record] = frame_records([b"hello"])
    assert record == length + struct.pack(
        "<I", compute_masked_crc(length)
    ) + b"hello" + struct.pack("<I", compute_masked_crc(b"hello"))
    corrupted = [
        record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]
        for i in range(len(record))
    ]
    assert unframe_records([record, record[:-1], b"", *corrupted]) == [b"hello"] + [
        None
    ] * (len(record) + 2)


def test_reads_records_in_id_order_with_token_offsets(spark, dataset):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    token_arrays = [
        np.array([*encode_with_reference_tokenizer(WORD_BPE_FILE, text), 1], "<u4")
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], offset, token_ids.tobytes())
        for row, offset, token_ids in zip(sorted_rows, offsets, token_arrays)
    ]
    assert [
        tuple(row) for row in read_token_records(spark, dataset).collect()
    ] == expected


def test_index_covers_files_without_gaps_or_overlaps(spark, dataset):
    end_offsets = {}
    for file_name, offset, size in collect_sorted_rows(
        read_index(spark, dataset), "file", "offset", "size"
    ):
        assert offset == end_offsets.get(file_name, 0)
        end_offsets[file_name] = offset + size
    assert len(end_offsets) > 1
    assert end_offsets == {
        path.name: path.stat().st_size for path in Path(dataset, "records").iterdir()
    }


def test_shuffled_reads_are_deterministic_and_preserve_records(spark, dataset):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, dataset, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and unshuffled != shuffled != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_stores_large_ids_as_uint32_and_fails_on_overwrite_or_corruption(
    spark, out_dir
):
    write_token_records(
        table(spark, [(1, "")]), out_dir, Tokenizer(WORD_BPE_FILE), 70_000
    )
    assert collect_sorted_rows(read_token_records(spark, out_dir)) == [
        (1, 0, struct.pack("<I", 70_000))
    ]
    with pytest.raises(Exception, match="already exists"):
        write_token_records(
            table(spark, [(2, "")]), out_dir, Tokenizer(WORD_BPE_FILE), 1
        )

    [path] = Path(out_dir, "records").iterdir()
    path.write_bytes(path.read_bytes()[:-6] + bytes(6))
    with pytest.raises(Exception, match="is damaged"):
        read_token_records(spark, out_dir).collect()


def test_empty_input_writes_empty_dataset(spark, out_dir):
    write_token_records(table(spark, []), out_dir, Tokenizer(WORD_BPE_FILE), 1)
    assert read_token_records(spark, out_dir).count() == 0


def test_job_exports_sample_corpus(spark, tiny_dir):
    expected, offset = [], 0
    for row in run_sql(
        tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist():
        token_ids = np.array(
            [*encode_with_reference_tokenizer(WORD_BPE_FILE, row["text"]), 1], "<u4"
        )
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(jobs.export_token_records(spark, tiny_dir)) == expected

"""Tests for reading one large CSV file across multiple tasks, checked against Python's csv module."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from newsflow.sources.csv import read_by_header, read_keyless_matrix
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import matrix, collect_sorted_rows, session_settings


@pytest.fixture
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "24k"}):
        yield


def write_csv_file(path: Path, rows: list, line_end: str = "\r\n") -> str:
    """Write rows to a CSV file with minimal quoting, as most tools do."""

    def quote_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    path.write_bytes(
        line_end.join(",".join(map(quote_field, row)) for row in rows).encode()
    )
    return str(path)


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"], ids=["crlf", "lf", "cr"])
def test_preserves_text_and_row_position_across_splits(
    spark, small_splits, tmp_path, line_end
):
    # Synthetic values: all short combinations of special characters, plus long strings that resemble CSV records.
    short_texts = [
        "".join(chars) for size in range(6) for chars in product('",\r\né', repeat=size)
    ]
    texts = [
        *short_texts[:2000],
        'a,b\r\n"c",d\n' * 8000,
        *short_texts[2000:],
        *EDGE_CASE_TEXTS,
        "￿\x00\\",
        '"' * 30_000,
    ]
    rows = [
        (title, body)
        for title, body in zip(texts, texts[::-1])
        if None not in (title, body)
    ]
    path = write_csv_file(tmp_path / "large.csv", [("title", "body"), *rows], line_end)
    with open(path, newline="", encoding="utf-8") as file:
        csv.field_size_limit(1 << 20)
        assert list(map(tuple, csv.reader(file)))[1:] == rows

    df = read_by_header(spark, [path], ["title", "body"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = collect_sorted_rows(df, "position", "title", "body", "task")
    assert [row[:3] for row in actual] == [
        (position, *row) for position, row in enumerate(rows)
    ]
    assert len({row[3] for row in actual}) >= 4


def test_handles_stray_quotes_and_blank_lines_in_single_line_chunks(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\n\n"a\nb",c\n5" disk,"x\n\n""y"",\nz"\n\n3" nail,6" nail\n"\n","\n"\n'
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        df = read_by_header(spark, [str(tmp_path)], ["c", "a\nb"]).toDF(
            "c", "a", "file", "position"
        )
    expected = [
        (0, '5" disk', 'x\n\n"y",\nz'),
        (1, '3" nail', '6" nail'),
        (2, "\n", "\n"),
    ]
    assert collect_sorted_rows(df, "position", "a", "c") == expected


def test_reads_multiline_records_without_broadcast_joins(
    spark, small_splits, no_broadcasts, tmp_path
):
    rows = [(str(i), "line\n" * 999) for i in range(60)]
    df = read_by_header(
        spark,
        [write_csv_file(tmp_path / "a.csv", [("n", "text"), *rows])],
        ["n", "text"],
    )
    assert collect_sorted_rows(df, "position", "n", "text") == [
        (position, *row) for position, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [('a,b\n1,"2\n', "inside a quoted"), ("a,b\n1,2,3\n", "2 fields")],
)
def test_rejects_malformed_csv(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_by_header(spark, [str(tmp_path)], ["a"]).collect()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [("1,2\n3\n", "differ in width"), ("1,x\nnan,1\n2,3\n", "2 lines")],
)
def test_rejects_malformed_matrix(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_keyless_matrix(spark, str(tmp_path / "a.csv"))

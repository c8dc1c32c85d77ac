from __future__ import annotations

import csv
from datetime import date
from itertools import count, product
from pathlib import Path

import numpy as np
import pytest

from newsflow import plans
from newsflow.sources.csv import (
    NA_VALUES,
    read_csv,
    read_matrices,
    read_untyped_csv,
    write_csv,
    write_matrices,
)
from newsflow.sources.tables import read_closes
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import make_price_bar, collect_sorted_rows, run_sql, utc


def test_csv_round_trip_handles_edge_case_text(spark, out_dir):
    # Synthetic input: every short string of characters that CSV dialects handle differently.
    short_texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product('",\\\r\n\t #\x00a', repeat=size)
    ]
    texts = [
        *short_texts,
        *EDGE_CASE_TEXTS,
        *NA_VALUES,
        "na",
        "NA ",
        "\x1a\x85",
        '"' * 300_000,
    ]
    schema = "title string, id int, body string"
    write_csv(
        spark.createDataFrame(
            [(text, n, text) for n, text in enumerate(texts)], schema
        ),
        out_dir,
    )
    expected = [None if text in ("", *NA_VALUES) else text for text in texts]
    assert collect_sorted_rows(
        read_csv(spark, out_dir, schema), "id", "title", "body"
    ) == list(zip(count(), expected, expected))


def test_csv_is_readable_by_stdlib_and_round_trips_nested_columns(spark, out_dir):
    schema = (
        "text string, time timestamp, prediction struct<label: string, score: double>"
    )
    df = spark.createDataFrame(
        [(' a "b",\\\r\nc ', utc("2024-11-03 09:30:00.000007"), ("up", 1 / 3))], schema
    )
    write_csv(df.coalesce(1), out_dir)
    with next(Path(out_dir).glob("*.csv")).open(newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [' a "b",\\\r\nc ']
    assert collect_sorted_rows(read_csv(spark, out_dir, schema)) == collect_sorted_rows(
        df
    )


def test_empty_csv_has_header_and_overwrites_previous_output(spark, out_dir):
    write_csv(spark.range(5), out_dir)
    write_csv(spark.range(5).filter("id < 0"), out_dir)
    assert [path.read_text() for path in Path(out_dir).glob("*.csv")] == ["id\n"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_schema_is_inferred_after_converting_na_values_to_null(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b'n,x.y,time,text\r\n1,NA,2024-01-02 18:11:00+00:00,"a\r\nb"\r\nnull,2.5,N/A,7\r\n'
    )
    df = read_untyped_csv(spark, str(path))
    assert df.dtypes == [
        ("n", "bigint"),
        ("x.y", "double"),
        ("time", "timestamp"),
        ("text", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (1, None, utc("2024-01-02 18:11:00"), "a\r\nb"),
        (None, 2.5, None, "7"),
    ]


def test_matrix_round_trip_is_lossless(spark, out_dir):
    values = (
        np.random.default_rng(0)
        .integers(0, 0x7F800000, (200, 8), dtype=np.uint32)
        .view(np.float32)
    )
    rows = [
        (n - 2**62, "title" if n % 2 else "body", (row * (-1) ** n).tolist())
        for n, row in enumerate(values)
    ]
    write_matrices(
        spark.createDataFrame(
            rows, "news_id bigint, field string, embedding array<float>"
        ),
        out_dir,
    )
    assert collect_sorted_rows(read_matrices(spark, out_dir, 8)) == rows


@pytest.mark.parametrize("width", [2, 4])
def test_matrix_read_fails_on_dimension_mismatch(spark, tables, width):
    input_dir = tables(saved_embeddings=[(1, "X", "body", [1, 2, 3])])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        plans.embedding_matrix_round_trip(spark, input_dir, width=width).collect()


def test_snapshot_rerun_with_new_article_has_no_duplicates(spark, tables, out_dir):
    news = [(day, "X", utc(f"2024-01-0{day} 00:00:00")) for day in (1, 2, 3)]
    plans.snapshot_raw_news(spark, tables(news=news[:2]), out_dir)
    assert collect_sorted_rows(
        plans.snapshot_raw_news(spark, tables(news=news), out_dir), "news_id"
    ) == [(1,), (2,), (3,)]


def test_loaded_prices_account_for_every_bar_and_are_readable_by_range(
    spark, awkward_dir, out_dir
):
    valid_bar_count = sum(
        count
        for (count,) in collect_sorted_rows(
            plans.load_prices(spark, awkward_dir, out_dir), "copies"
        )
    )
    assert (
        valid_bar_count + spark.read.parquet(f"{out_dir}/quarantine").count()
        == run_sql(awkward_dir, "FROM prices").num_rows
    )
    closes_df = read_closes(
        spark, f"{out_dir}/closes", ["FLAT"], date(2024, 12, 31), date(2025, 1, 2)
    )
    assert collect_sorted_rows(closes_df) == [
        ("FLAT", date(2024, 12, 31), 5.0),
        ("FLAT", date(2025, 1, 1), 5.0),
    ]


@pytest.mark.parametrize(
    ("tickers", "complaint"),
    [(["SPY", "SPY"], "different closes"), (["X"], "benchmark")],
)
def test_rejects_conflicting_closes_or_missing_benchmark(
    spark, tables, out_dir, tickers, complaint
):
    input_dir = tables(
        prices=[
            make_price_bar(ticker, date(2024, 1, 2), close)
            for close, ticker in enumerate(tickers)
        ]
    )
    with pytest.raises(ValueError, match=complaint):
        plans.load_prices(spark, input_dir, out_dir)
    assert not Path(out_dir).exists()

"""Tests that partition directories written directly by tasks match the output of Spark's CSV writer."""

from __future__ import annotations

from itertools import cycle, product
from pathlib import Path

import pytest

from newsflow import plans
from newsflow.sources.csv import write_csv, write_csv_folders
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows, utc


def read_partition_contents(table_path: Path) -> dict[str, bytes]:
    return {
        file.parent.name: file.read_bytes() for file in table_path.glob("*/part-*.csv")
    }


def test_partition_names_and_contents_match_spark_writer(spark, tmp_path):
    # Synthetic partition values and text containing characters that are special in paths or CSV.
    partition_values = [None, *(f"A{chr(code)}b" for code in range(1, 128))]
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product('",\\\r\n\t #\x00é', repeat=size)
    ]
    timestamps = [None, utc("2024-11-03 09:30:00.000007")]
    rows = list(
        zip(
            cycle(partition_values),
            cycle(timestamps),
            [None, *texts, *EDGE_CASE_TEXTS],
            cycle([*texts[::-1], None]),
        )
    )
    df = spark.createDataFrame(
        rows, "name string, time timestamp, title string, body string"
    ).coalesce(1)
    write_csv(df, str(tmp_path / "spark"), "name")
    write_csv_folders(df, str(tmp_path / "a b%20" / "own"), "name")
    assert len(read_partition_contents(tmp_path / "spark")) == len(partition_values)
    assert read_partition_contents(
        tmp_path / "a b%20" / "own"
    ) == read_partition_contents(tmp_path / "spark")


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(8, numPartitions=8).selectExpr(
        "id AS name", "if(id < 7, 'a', raise_error('stop')) AS title"
    )
    with pytest.raises(Exception, match="stop"):
        write_csv_folders(df.coalesce(1), str(tmp_path / "table"), "name")
    assert not list(tmp_path.iterdir())


def test_new_snapshot_with_many_tickers_bypasses_spark_writer(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.delattr("pyspark.sql.DataFrameWriter.csv")
    news = [(news_id, f"T/{news_id % 25}") for news_id in range(100)]
    assert (
        collect_sorted_rows(
            plans.snapshot_raw_news(spark, tables(news=news), out_dir),
            "news_id",
            "ticker",
        )
        == news
    )
    assert len(read_partition_contents(Path(out_dir, "raw"))) == 25

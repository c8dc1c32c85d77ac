"""Input table schemas and helpers for reading and writing Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions.text import Names, matches_names
from newsflow.sources import files

_PRICE_BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume bigint"

SCHEMAS = {
    "news": "news_id bigint, ticker string, time timestamp, title string, body string, stored_at timestamp",
    "news_feed": (
        "delivery_id bigint, news_id bigint, ticker string, kind string, changed_at timestamp, document string"
    ),
    "prices": _PRICE_BAR_SCHEMA,
    "price_updates": f"update_id bigint, {_PRICE_BAR_SCHEMA}, fetched_at timestamp",
    "saved_predictions": "news_id bigint, model string, prediction_title string, prediction_body string",
    "saved_embeddings": "news_id bigint, ticker string, field string, embedding array<float>",
    "token_states": "news_id bigint, token_vectors array<array<float>>, attention_mask array<int>",
    "run_settings": (
        "run_id bigint, ticker string, period int, max_length int, length_col string, "
        "nb_comp int, nb_clust int, model_name string"
    ),
    "encoder_vocab": "token string, vector array<float>",
    "classifier_weights": "model string, label string, token string, weight double",
    "model_labels": "model string, label string, polarity int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_articles(
    spark: SparkSession, data_dir: str, tickers: Names = None
) -> DataFrame:
    """Read ``news_id``, ``ticker``, ``time``, ``title`` and ``body``, optionally filtered to ``tickers``."""
    return (
        read_table(spark, data_dir, "news")
        .drop("stored_at")
        .filter(matches_names("ticker", tickers))
    )


def save_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    only_own_partitions: bool = False,
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and return the full stored table.

    With ``only_own_partitions``, only the partitions present in ``frame`` are replaced (dynamic partition overwrite).
    """
    writer = files.create_overwrite_writer(frame, path, only_own_partitions)
    writer.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.selectExpr(*(f"`{name}`" for name in frame.columns))


def save_closes(closes_df: DataFrame, path: str) -> DataFrame:
    """Save closing prices partitioned by year and sorted by ticker and date, for data skipping in :func:`read_closes`."""
    sorted_df = closes_df.selectExpr("*", "year(date) AS year").sortWithinPartitions(
        "year", "ticker", "date"
    )
    return save_table(sorted_df, path, ["year"]).drop("year")


def read_closes(
    spark: SparkSession, path: str, tickers: Names, start: date, end: date
) -> DataFrame:
    """Read the closing prices of ``tickers`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    closes_df = spark.read.schema(
        "ticker string, date date, close double, year int"
    ).parquet(path)
    in_range = (
        closes_df["year"].between(start.year, end.year)
        & (closes_df["date"] >= start)
        & (closes_df["date"] < end)
    )
    return closes_df.filter(in_range & matches_names("ticker", tickers)).drop("year")

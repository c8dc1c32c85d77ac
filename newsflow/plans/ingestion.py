"""Jobs that ingest raw documents and price bars into typed tables and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsflow.functions.text import Names, matches_names
from newsflow.functions.times import dataset_name
from newsflow.operators.changes import parse_documents
from newsflow.operators.cleaning import (
    REQUIRED_FIELDS,
    LengthCap,
    route,
    with_dataset_name,
)
from newsflow.operators.identity import with_stable_ids
from newsflow.operators.prices import (
    DEFAULT_BENCHMARK,
    find_calendar_gaps,
    filter_invalid_bars,
    number_sessions,
    filter_valid_bars,
    validate_sessions,
)
from newsflow.plans.inputs import read_sessions
from newsflow.runtime import (
    collect_if_small,
    materialize,
    output_folder,
    run_concurrently,
)
from newsflow.sources import files
from newsflow.sources.tables import read_articles, read_table, save_closes, save_table
from newsflow.sources.ticker_folders import (
    land_documents,
    read_collections,
    read_documents,
    read_snapshots,
    write_snapshots,
)


def ingest_news_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the feed's schemaless documents into typed articles: one row per delivery, with its ``status``.

    Documents are landed by ticker under ``documents``, then read back and deduplicated to drop redeliveries.
    Malformed documents are written to ``quarantine`` with their raw text. The rest are written to ``articles``,
    sorted by ticker to enable data skipping on ticker filters.
    """
    out_dir = output_folder(spark, out_dir)
    land_documents(
        read_table(spark, data_dir, "news_feed").filter("kind != 'removed'"),
        f"{out_dir}/documents",
    )
    documents = read_documents(spark, f"{out_dir}/documents").distinct()
    parsed, malformed = _parse_documents(documents)
    articles, quarantine = run_concurrently(
        spark,
        lambda: save_table(
            parsed.orderBy("ticker", "delivery_id"), f"{out_dir}/articles"
        ),
        lambda: save_table(malformed, f"{out_dir}/quarantine"),
    )
    return articles.unionByName(quarantine.drop("document"), allowMissingColumns=True)


def ingest_document_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Names = None,
    whole_files: bool = False,
) -> DataFrame:
    """Load the JSON documents in ``{data_dir}/{ticker}/raw_data`` as articles with stable ids.

    Reads one document per line, or per file with ``whole_files``. Malformed documents go to ``quarantine``. Articles
    are saved as named CSV snapshots under ``raw`` and as the ``news`` table, so ``out_dir`` can be used as
    ``data_dir`` by downstream jobs. Duplicate articles are retained and distinguished by ``copy_number``.
    """
    out_dir = output_folder(spark, out_dir)
    parsed, malformed = _parse_documents(
        read_collections(spark, data_dir, tickers, whole_files)
    )
    articles_with_ids = with_stable_ids(parsed)
    dataset_articles = with_dataset_name(
        articles_with_ids, write_snapshots(articles_with_ids, f"{out_dir}/raw")
    )
    articles, _ = run_concurrently(
        spark,
        lambda: save_table(
            dataset_articles.orderBy("ticker", "news_id"), f"{out_dir}/news.parquet"
        ),
        lambda: save_table(malformed, f"{out_dir}/quarantine"),
    )
    return articles.select(
        "news_id", "ticker", "dataset_name", *REQUIRED_FIELDS, "copy_number", "status"
    )


def snapshot_raw_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Names = None,
) -> DataFrame:
    """Save each ticker's articles as a named CSV snapshot under ``raw``, then read back and return them.

    Text is preserved, except that empty strings and placeholders such as ``NA`` are read back as null. Existing
    snapshots with other names remain in the directory but are not returned.
    """
    path = f"{output_folder(spark, out_dir)}/raw"
    has_existing_snapshots = files.exists(spark, path)
    dataset_names = write_snapshots(
        read_articles(spark, data_dir, tickers), path
    ).select("dataset_name")
    snapshots = read_snapshots(spark, path)
    if (
        has_existing_snapshots
        and (collected_names := collect_if_small(dataset_names)) is not None
    ):
        snapshots = snapshots.filter(
            matches_names("dataset_name", collected_names["dataset_name"].to_pylist())
        )
    elif has_existing_snapshots:
        snapshots = snapshots.join(dataset_names, "dataset_name", "semi")
    return snapshots.select("news_id", "ticker", "dataset_name", *REQUIRED_FIELDS)


def dataset_catalog(
    spark: SparkSession, data_dir: str, *, cap: LengthCap = LengthCap()
) -> DataFrame:
    """Return each ticker's dataset name, time range and counts of articles kept and rejected by cleaning."""
    routed = read_articles(spark, data_dir).withColumn("route", route(cap))
    return routed.groupBy("ticker").agg(
        dataset_name("min(time)", "max(time)").alias("dataset_name"),
        expr("min(time) AS first_time"),
        expr("max(time) AS last_time"),
        expr("count(*) AS articles"),
        expr("count_if(route = 'missing') AS null_rejects"),
        expr("count_if(route = 'long') AS long_rejects"),
        expr("count_if(route = 'kept') AS kept"),
    )


def load_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Deduplicate downloaded bars into ``closes``, one row per ticker and date, with the source row count in ``copies``.

    Bars without a finite close go to ``quarantine``. Nothing is written if duplicates have conflicting closes or the
    benchmark is missing.
    """
    out_dir = output_folder(spark, out_dir)
    bars = read_table(spark, data_dir, "prices")
    deduplicated = (
        filter_valid_bars(bars)
        .groupBy("ticker", "date", "close")
        .agg(expr("count(*) AS copies"))
    )
    sessions = materialize(number_sessions(deduplicated))
    validate_sessions(sessions, benchmark)
    closes, _ = run_concurrently(
        spark,
        lambda: save_closes(sessions, f"{out_dir}/closes"),
        lambda: save_table(filter_invalid_bars(bars), f"{out_dir}/quarantine"),
    )
    return closes


def price_gap_audit(
    spark: SparkSession, data_dir: str, *, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Compare the trading calendar of every ticker in ``news`` or ``prices`` with the benchmark's.

    Missing and extra sessions shorten the windows used to compute market change.
    """
    news_tickers = read_table(spark, data_dir, "news").select("ticker")
    price_tickers = read_table(spark, data_dir, "prices").select("ticker")
    tickers = (
        news_tickers.union(price_tickers).filter(col("ticker") != benchmark).distinct()
    )
    return tickers.join(
        find_calendar_gaps(read_sessions(spark, data_dir), benchmark), "ticker", "left"
    ).fillna(0)


def _parse_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into parsed articles and malformed records, which retain their raw text."""
    parsed = parse_documents(documents).withColumn(
        "document", expr("if(status = 'malformed', document, NULL)")
    )
    parsed = materialize(parsed)
    malformed = parsed.filter("status = 'malformed'").drop(*REQUIRED_FIELDS)
    return parsed.filter("status != 'malformed'").drop("document"), malformed

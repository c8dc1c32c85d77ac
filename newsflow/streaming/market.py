"""Streaming job that labels articles once prices are available for their full horizon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, least, lit

from newsflow.operators import market
from newsflow.operators.market import MarketWindow
from newsflow.operators.prices import sessions_for_ticker, filter_valid_bars
from newsflow.runtime import materialize, output_folder, prepare_for_skew_join
from newsflow.streaming.flows import (
    DEFAULT_BATCHES,
    Flow,
    append_to,
    for_each_batch,
    latest,
    read_batches,
    replay,
    save_batch,
)

_TICKER_DAY_KEYS = ["ticker", "news_date"]
_CLOSE_SCHEMA = "ticker string, date date, close double"
_LABEL_SCHEMA = (
    "ticker string, news_date date, status string, market_change double, sign int"
)


def build_market_labels_flow(
    news: DataFrame,
    prices: DataFrame,
    out_dir: str,
    window: MarketWindow = MarketWindow(),
) -> Flow:
    """Build a flow that labels articles: ``pending`` until benchmark prices cover their horizon, then ``ready``.

    The ``articles`` table is append-only. Labels are stored per ticker and day in ``day_labels``, so a late price
    updates a few label rows and never rewrites articles, however many share that day. Each micro-batch appends
    only the labels it recomputes and skips dates before the affected range.
    """
    spark = news.sparkSession
    articles_path, closes_path, labels_path = (
        f"{out_dir}/{name}" for name in ("articles", "closes", "day_labels")
    )
    articles = market.with_news_date(news.filter("time IS NOT NULL")).select(
        "news_id", *_TICKER_DAY_KEYS
    )

    def compute_batch_labels(new_days: DataFrame, batch_id: int) -> DataFrame:
        closes = read_batches(spark, closes_path, _CLOSE_SCHEMA)
        new_sessions = closes.filter(col("batch") == batch_id)
        prior_sessions = closes.filter(col("batch") < batch_id)
        # Pending days are at most one horizon before the benchmark's latest session from prior batches.
        last_benchmark_date = (
            sessions_for_ticker(prior_sessions, window.benchmark)
            .agg(F.max("date"))
            .first()[0]
        )
        candidate_labels = read_batches(spark, labels_path, _LABEL_SCHEMA)
        if last_benchmark_date is not None:
            cutoff_date = date_sub(
                least(lit(last_benchmark_date), _get_min_date(new_sessions, "date")),
                window.horizon_days,
            )
            candidate_labels = candidate_labels.filter(col("news_date") >= cutoff_date)
        existing_labels = market.flag_affected_rows(
            latest(candidate_labels, _TICKER_DAY_KEYS), new_sessions, window
        )
        return _compute_label_updates(
            existing_labels, new_days, closes.drop("batch").distinct(), window
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = materialize(batch_df.distinct())
        new_days = deduplicated.filter("close IS NULL").selectExpr(
            "ticker", "date AS news_date"
        )
        save_batch(
            spark,
            closes_path,
            batch_id,
            lambda: deduplicated.filter("close IS NOT NULL"),
        )
        save_batch(
            spark,
            labels_path,
            batch_id,
            lambda: compute_batch_labels(new_days, batch_id),
        )

    def read_result() -> DataFrame:
        labels = prepare_for_skew_join(
            latest(read_batches(spark, labels_path, _LABEL_SCHEMA), _TICKER_DAY_KEYS),
            _TICKER_DAY_KEYS,
        )
        labelled = (
            spark.read.schema(articles.schema)
            .parquet(articles_path)
            .join(labels, _TICKER_DAY_KEYS, "left")
        )
        return labelled.selectExpr(
            "news_id",
            "ticker",
            "coalesce(status, 'pending') AS status",
            "market_change",
            "sign",
        )

    events = (
        filter_valid_bars(prices)
        .select("ticker", "date", "close")
        .union(articles.selectExpr(*_TICKER_DAY_KEYS, "NULL"))
    )
    return Flow(
        [
            append_to(articles, articles_path),
            for_each_batch(events, labels_path, process_batch),
        ],
        read_result,
    )


def stream_market_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: MarketWindow = MarketWindow(),
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the news and prices tables through :func:`build_market_labels_flow`."""
    out_dir = output_folder(spark, out_dir)

    def build_flow(news: DataFrame, prices: DataFrame) -> Flow:
        return build_market_labels_flow(news, prices, out_dir, window)

    return replay(
        spark, data_dir, out_dir, ["news", "prices"], build_flow, batches, window
    )


def _compute_label_updates(
    existing_labels: DataFrame,
    new_days: DataFrame,
    sessions: DataFrame,
    window: MarketWindow,
) -> DataFrame:
    """Compute labels for days that are new, newly ready, or ready and affected by a new price (``touched``)."""
    last_epoch_day = (
        sessions_for_ticker(sessions, window.benchmark)
        .agg(expr("unix_date(max(date))"))
        .first()[0]
    )
    is_ready = (
        "false"
        if last_epoch_day is None
        else f"unix_date(news_date) <= {last_epoch_day - window.horizon_days}"
    )
    stale_days = existing_labels.filter(
        f"{is_ready} AND (touched OR status = 'pending')"
    ).select(*_TICKER_DAY_KEYS)
    days_to_label = materialize(stale_days.union(new_days).distinct())
    lookback_start = date_sub(
        _get_min_date(days_to_label, "news_date"), window.lookback_days
    )
    metrics = market.with_daily_metrics(
        days_to_label, sessions.filter(col("date") >= lookback_start), window
    )
    return metrics.selectExpr(
        *_TICKER_DAY_KEYS,
        f"if({is_ready}, 'ready', 'pending') AS status",
        f"if({is_ready}, market_change, NULL) AS market_change",
    ).withColumn("sign", market.market_sign())


def _get_min_date(rows: DataFrame, column: str) -> Column:
    return lit(rows.agg(F.min(column)).first()[0]).cast("date")

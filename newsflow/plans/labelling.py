"""Jobs that clean articles, label them with the market change, and compute breakdowns and variants of that metric."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, expr, greatest, least, lit

from newsflow.functions.text import Names, matches_names
from newsflow.functions.times import to_exchange_date, utc_date
from newsflow.operators import market
from newsflow.operators.cleaning import LengthCap, find_missing_values
from newsflow.operators.labelling import LabellingResult, label_articles
from newsflow.operators.market import MarketWindow
from newsflow.plans.inputs import read_dated_articles, read_price_table, read_sessions
from newsflow.runtime import (
    collect_distinct_values,
    lookup_side,
    output_folder,
    run_concurrently,
)
from newsflow.sources import files
from newsflow.sources.csv import write_csv
from newsflow.sources.tables import read_articles, save_table


def label_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Names = None,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Return valid articles with their market change, its sign (0 for a rise, 1 for a fall) and text lengths.

    Writes the ``labelled`` table, which includes the text, and the CSV logs ``null_log`` and ``long_text_log``.
    """
    out_dir = output_folder(spark, out_dir)
    result = _read_and_label_articles(spark, data_dir, tickers, window, cap)
    labelled, *_ = run_concurrently(
        spark,
        lambda: save_table(result.kept, f"{out_dir}/labelled"),
        lambda: write_csv(result.missing, f"{out_dir}/null_log"),
        lambda: write_csv(result.too_long, f"{out_dir}/long_text_log"),
    )
    return labelled.drop("title", "body")


def null_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return articles dropped for a null time, title or body, one row per null field. Also writes a CSV log."""
    log = find_missing_values(read_articles(spark, data_dir))
    write_csv(log, f"{output_folder(spark, out_dir)}/null_log")
    return log.select("news_id", "null_column", "ticker", "time", "title", "body")


def long_text_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Return complete articles dropped for exceeding the length cap, with their labels. Also writes a CSV log."""
    log = _read_and_label_articles(spark, data_dir, None, window, cap).too_long
    write_csv(log, f"{output_folder(spark, out_dir)}/long_text_log")
    return log


def article_market_change(
    spark: SparkSession, data_dir: str, *, window: MarketWindow = MarketWindow()
) -> DataFrame:
    """Return each article's market change and the number of look-back and forward sessions used to compute it."""
    return _changes_with_counts(
        read_articles(spark, data_dir), read_sessions(spark, data_dir), window
    )


def label_from_price_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Names = None,
    window: MarketWindow = MarketWindow(),
) -> DataFrame:
    """Compute :func:`article_market_change` from a reusable price table, for repeated runs on the same prices.

    Prices are cleaned, numbered and joined to the benchmark once, then saved as the bucketed, sorted table
    ``sessions``. Later runs with different news, tickers or windows shuffle only the news-day side of the join.
    """
    sessions = read_price_table(
        spark, data_dir, output_folder(spark, out_dir), window.benchmark
    )
    articles = read_articles(spark, data_dir, tickers)
    return _changes_with_counts(
        articles, sessions.filter(matches_names("ticker", tickers)), window
    )


def trend_slopes(
    spark: SparkSession, data_dir: str, *, window: MarketWindow = MarketWindow()
) -> DataFrame:
    """Fit a least-squares trend to each ticker's closing prices before each of its news days."""
    metrics = market.with_daily_metrics(
        _read_news_days(spark, data_dir), read_sessions(spark, data_dir), window
    )
    return metrics.selectExpr(
        "ticker",
        "news_date",
        "n_lookback AS n_sessions",
        "first_session",
        "last_session",
        "slope",
        "intercept",
    )


def lookback_sessions(
    spark: SparkSession, data_dir: str, *, window: MarketWindow = MarketWindow()
) -> DataFrame:
    """Explain each news day's slope: one row per look-back session, with its close and the fitted trend."""
    return market.lookback_trend(
        _read_news_days(spark, data_dir), read_sessions(spark, data_dir), window
    )


def forward_residuals(
    spark: SparkSession, data_dir: str, *, window: MarketWindow = MarketWindow()
) -> DataFrame:
    """Explain each news day's market change: one row per forward session, with both closes and the residual."""
    return market.residuals(
        _read_news_days(spark, data_dir), read_sessions(spark, data_dir), window
    )


def ramp_weighted_change(
    spark: SparkSession, data_dir: str, *, window: MarketWindow = MarketWindow()
) -> DataFrame:
    """Return each news day's market change and two variants that weight later sessions more heavily."""
    variants = {
        weighting: replace(window, weighting=weighting)
        for weighting in market.WEIGHTINGS
    }
    return market.with_changes_by_window(
        _read_news_days(spark, data_dir), read_sessions(spark, data_dir), variants
    )


def market_change_exchange_day(
    spark: SparkSession,
    data_dir: str,
    *,
    window: MarketWindow = MarketWindow(),
    zone: str = "America/New_York",
    closing_hour: int = 16,
) -> DataFrame:
    """Label articles in the exchange's time zone, assigning news at or after market close to the next day.

    ``moved`` flags articles whose ``market_date`` differs from their UTC date.
    """
    articles = read_articles(spark, data_dir).filter("time IS NOT NULL")
    dated_articles = articles.withColumn(
        "news_date", to_exchange_date("time", zone, closing_hour)
    )
    labelled = market.with_market_change(
        dated_articles, read_sessions(spark, data_dir), window
    )
    return labelled.withColumn("utc_date", utc_date("time")).selectExpr(
        "news_id",
        "news_date AS market_date",
        "news_date != utc_date AS moved",
        "market_change",
        "sign",
    )


def market_change_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: MarketWindow = MarketWindow(),
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Backfill the slope and market change per ticker and calendar day into ``market_changes``, partitioned by date.

    Each ticker is covered from the day after its first session through its last session. If ``start`` or ``end``
    (exclusive) is given, only that range is computed and overwritten, including partitions that no longer have
    any data. Returns the full table.
    """
    sessions = read_sessions(spark, data_dir)
    date_ranges = sessions.groupBy("ticker").agg(
        greatest(date_add(F.min("date"), 1), lit(start).cast("date")).alias(
            "first_day"
        ),
        least(F.max("date"), date_sub(lit(end).cast("date"), 1)).alias("last_day"),
    )
    days = date_ranges.filter("first_day <= last_day").selectExpr(
        "ticker", "explode(sequence(first_day, last_day)) AS news_date"
    )
    metrics = market.with_daily_metrics(days, sessions, window).selectExpr(
        "ticker", "news_date AS date", "slope", "market_change"
    )
    path = f"{output_folder(spark, out_dir)}/market_changes"
    partition_dates = (
        name.removeprefix("date=")
        for name in files.list_names(spark, path)
        if name.startswith("date=")
    )
    if dates_in_range := {
        day
        for day in partition_dates
        if str(start or date.min) <= day < str(end or date.max)
    }:
        for stale_date in dates_in_range - set(
            map(str, collect_distinct_values(days, "news_date"))
        ):
            save_table(metrics.drop("date").limit(0), f"{path}/date={stale_date}")
    return save_table(
        metrics.hint("rebalance", "date"), path, ["date"], only_own_partitions=True
    )


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (10, 30, 60),
    horizons: Sequence[int] = (1, 3, 7, 10),
    window: MarketWindow = MarketWindow(),
) -> DataFrame:
    """Measure label sensitivity to the window settings, with one row per look-back and horizon.

    ``flipped`` counts articles whose sign differs from their sign under the baseline ``window``.
    """
    daily_counts = (
        read_dated_articles(spark, data_dir)
        .groupBy("ticker", "news_date")
        .agg(expr("count(*) AS articles"))
    )
    variants = {
        f"change_{lookback}_{horizon}": replace(
            window, lookback_days=lookback, horizon_days=horizon
        )
        for lookback in lookbacks
        for horizon in horizons
    }
    changes = market.with_changes_by_window(
        daily_counts, read_sessions(spark, data_dir), {"usual": window, **variants}
    )

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(articles) FILTER (WHERE {condition}), 0)"

    def build_summary_sql(change_col: str, variant: MarketWindow) -> str:
        labelled_sql = build_count_sql(f"{change_col} IS NOT NULL")
        falls_sql = build_count_sql(f"{change_col} < 0")
        flipped_sql = build_count_sql(f"({change_col} < 0) != (usual < 0)")
        return f"""struct({variant.lookback_days} AS lookback_days, {variant.horizon_days} AS horizon_days,
                          {labelled_sql} AS labelled, {falls_sql} AS falls,
                          try_divide(sum(articles * abs({change_col})), {labelled_sql}) AS mean_abs_change,
                          {flipped_sql} AS flipped)"""

    summaries_sql = ", ".join(
        build_summary_sql(change_col, variant)
        for change_col, variant in variants.items()
    )
    return changes.selectExpr(f"array({summaries_sql}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def _read_and_label_articles(
    spark: SparkSession,
    data_dir: str,
    tickers: Names,
    window: MarketWindow,
    cap: LengthCap,
) -> LabellingResult:
    """Read and label articles for jobs that write the article text.

    The market change lookup is computed once and broadcast if small enough, to avoid shuffling the text.
    """
    articles = read_articles(spark, data_dir, tickers)
    changes = lookup_side(
        market.build_day_lookup(articles, read_sessions(spark, data_dir), window)
    )
    return label_articles(articles, changes, cap)


def _changes_with_counts(
    articles: DataFrame, sessions: DataFrame, window: MarketWindow
) -> DataFrame:
    dated_articles = market.with_news_date(articles).select(
        "news_id", "ticker", "news_date"
    )
    count_cols = ["n_lookback", "n_forward"]
    return (
        market.with_market_change(dated_articles, sessions, window, *count_cols)
        .fillna(0, count_cols)
        .drop("sign")
    )


def _read_news_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.distinct_news_days(read_dated_articles(spark, data_dir))

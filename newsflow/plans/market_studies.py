"""Jobs that relate news volume, wording and sentiment to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr

from newsflow.functions.text import tokens
from newsflow.operators import returns, sentiment
from newsflow.operators.backtest import backtest
from newsflow.operators.cleaning import LengthCap, drop_incomplete, filter_within_cap
from newsflow.operators.market import (
    MarketWindow,
    with_daily_metrics,
    distinct_news_days,
    with_market_change,
    with_news_date,
)
from newsflow.operators.panel import fit_two_way_fixed_effects
from newsflow.operators.prices import DEFAULT_BENCHMARK
from newsflow.plans.inputs import (
    DEFAULT_SAVED_MODEL,
    read_dated_articles,
    read_labelled_articles,
    read_saved_predictions,
    read_sessions,
)
from newsflow.runtime import materialize
from newsflow.sources.tables import read_table


def beta_abnormal_return(
    spark: SparkSession, data_dir: str, *, window: MarketWindow = MarketWindow()
) -> DataFrame:
    """Compute each news day's abnormal return over the horizon, given the stock's ``alpha`` and ``beta``.

    Unlike the market change, this does not scale with the share price, so it is comparable across tickers.
    """
    return returns.abnormal_returns(
        distinct_news_days(read_dated_articles(spark, data_dir)),
        read_sessions(spark, data_dir),
        window,
    )


def top_market_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 3,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Return each ticker's news days with the largest rises and falls, along with each day's first headline.

    Absolute changes are rounded to four decimal places for ranking, and ties are broken by earliest date.
    """
    news_days = (
        filter_within_cap(drop_incomplete(read_dated_articles(spark, data_dir)), cap)
        .groupBy("ticker", "news_date")
        .agg(
            expr("count(*) AS articles"),
            expr("min(struct(time, news_id, title)) AS first"),
        )
    )
    moves = with_market_change(
        materialize(news_days), read_sessions(spark, data_dir), window
    ).filter("sign IS NOT NULL")
    rank_sql = "row_number() OVER (PARTITION BY ticker, sign ORDER BY round(abs(market_change), 4) DESC, news_date)"
    return moves.selectExpr(
        "ticker",
        "sign",
        f"{rank_sql} AS rank",
        "news_date",
        "market_change",
        "articles",
        "first.news_id",
        "first.title",
    ).filter(f"rank <= {top:d}")


def abnormal_news_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 30,
    window: MarketWindow = MarketWindow(),
) -> DataFrame:
    """Return the z-score of each news day's article count against a trailing baseline, with its market change.

    Days without news count as 0. They need no rows because they contribute nothing to the sum or sum of squares.
    """
    daily_counts = (
        read_dated_articles(spark, data_dir)
        .groupBy("ticker", "news_date")
        .agg(expr("count(*) AS articles"))
    )
    over_clause = f"OVER (PARTITION BY ticker ORDER BY news_date RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"
    decimal_count_sql = "CAST(articles AS decimal(13, 0))"
    rolling_sums = with_daily_metrics(
        daily_counts, read_sessions(spark, data_dir), window
    ).selectExpr(
        "ticker",
        "news_date",
        "articles",
        "market_change",
        f"coalesce(sum({decimal_count_sql}) {over_clause}, 0) AS total",
        f"coalesce(sum({decimal_count_sql} * {decimal_count_sql}) {over_clause}, 0) AS squares",
    )
    variance_sql = f"double({baseline_days} * squares - total * total) / {baseline_days * (baseline_days - 1)}"
    return rolling_sums.selectExpr(
        "ticker",
        "news_date",
        "articles",
        f"double(total) / {baseline_days} AS baseline_mean",
        f"sqrt({variance_sql}) AS baseline_stddev",
        "try_divide(articles - baseline_mean, baseline_stddev) AS z_score",
        "market_change",
    )


def title_word_market_link(
    spark: SparkSession,
    data_dir: str,
    *,
    least_titles: int = 5,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Compute each headline token's smoothed log odds ratio (``log_odds``) for falls versus rises."""
    labelled = read_labelled_articles(spark, data_dir, window, cap).filter(
        "sign IS NOT NULL"
    )
    labelled = materialize(labelled.select("ticker", "title", "sign", "market_change"))
    token_stats = (
        labelled.withColumn("token", explode(array_distinct(tokens("title"))))
        .groupBy("token")
        .agg(
            expr("count_if(sign = 1) AS falls"),
            expr("count_if(sign = 0) AS rises"),
            expr("count(DISTINCT ticker) AS tickers"),
            expr("avg(market_change) AS mean_change"),
        )
        .filter(f"falls + rises >= {least_titles:d}")
    )
    totals = labelled.selectExpr(
        "struct(count_if(sign = 1) AS falls, count_if(sign = 0) AS rises)"
    ).scalar()
    log_odds_sql = "ln((falls + 0.5D) / (total.falls - falls + 0.5D)) - ln((rises + 0.5D) / (total.rises - rises + 0.5D))"
    return token_stats.withColumn("total", totals).selectExpr(
        "* EXCEPT (total)", f"{log_odds_sql} AS log_odds"
    )


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day sentiment of article bodies per model and ticker."""
    return sentiment.with_trailing_week(
        sentiment.daily_tones(_read_dated_polarities(spark, data_dir))
    )


def sentiment_event_study(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_SAVED_MODEL,
    sessions_each_way: int = 5,
    window: MarketWindow = MarketWindow(),
) -> DataFrame:
    """Compute mean and cumulative excess returns for the sessions around positive, neutral and negative news."""
    events = _read_dated_polarities(spark, data_dir, model)
    return returns.event_study(
        events, read_sessions(spark, data_dir), window, sessions_each_way
    )


def sentiment_return_lags(
    spark: SparkSession,
    data_dir: str,
    *,
    sessions_each_way: int = 5,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Correlate each model's daily sentiment with excess returns. A positive lag means sentiment leads returns."""
    daily_sentiment = sentiment.daily_tones(_read_dated_polarities(spark, data_dir))
    return returns.lagged_correlations(
        daily_sentiment, read_sessions(spark, data_dir), benchmark, sessions_each_way
    )


def sentiment_backtest(
    spark: SparkSession, data_dir: str, *, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Backtest trading on each model's body sentiment, reporting per-session returns against the benchmark."""
    return backtest(
        _read_dated_polarities(spark, data_dir),
        read_sessions(spark, data_dir),
        benchmark,
    )


def sentiment_panel_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Regress market change on polarity per model and field, returning the coefficient and its standard error.

    Ticker and date fixed effects are removed first, so that a model gets no credit for favouring high-priced
    stocks or days when the whole market rose. Standard errors are clustered by ticker.
    """
    labelled = with_news_date(
        read_labelled_articles(spark, data_dir, window, cap).filter(
            "market_change IS NOT NULL"
        )
    )
    predictions = sentiment.field_predictions(read_saved_predictions(spark, data_dir))
    panel = sentiment.with_polarity(
        predictions, read_table(spark, data_dir, "model_labels")
    ).join(labelled, "news_id")
    return fit_two_way_fixed_effects(
        panel, ["model", "field"], "polarity", "market_change"
    )


def _read_dated_polarities(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    predictions = sentiment.body_predictions(
        read_saved_predictions(spark, data_dir, model)
    )
    dates = read_dated_articles(spark, data_dir).select(
        "news_id", "ticker", "news_date"
    )
    return sentiment.with_polarity(
        predictions, read_table(spark, data_dir, "model_labels")
    ).join(dates, "news_id")

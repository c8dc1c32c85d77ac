"""Benchmark-relative returns, for analyses that need more than the price-level market change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsflow.operators.market import MarketWindow, join_sessions_in_range
from newsflow.operators.prices import with_benchmark_close

_TICKER_DATE_WINDOW = "OVER (PARTITION BY ticker ORDER BY date)"
_MIN_RETURNS_FOR_BETA = 3


def aligned_returns(sessions: DataFrame, benchmark: str) -> DataFrame:
    """Compute simple returns between the dates on which both a ticker and the benchmark have a positive close.

    Each ticker's first such date is kept, with null returns.
    """
    return with_benchmark_close(sessions.filter("close > 0"), benchmark).selectExpr(
        "ticker",
        "date",
        f"lag(date) {_TICKER_DATE_WINDOW} AS previous_date",
        f"close / lag(close) {_TICKER_DATE_WINDOW} - 1 AS own_return",
        f"benchmark_close / lag(benchmark_close) {_TICKER_DATE_WINDOW} - 1 AS benchmark_return",
    )


def abnormal_returns(
    news_days: DataFrame, sessions: DataFrame, window: MarketWindow
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` over each news date's lookback window, and sum abnormal returns over the horizon."""
    returns = aligned_returns(sessions, window.benchmark).filter(
        "own_return IS NOT NULL"
    )
    lookback_filter = "FILTER (WHERE days_after < 0)"
    horizon_filter = "FILTER (WHERE days_after >= 0)"
    can_fit = f"count(*) {lookback_filter} >= {_MIN_RETURNS_FOR_BETA} AND min(benchmark_return) {lookback_filter} < max(benchmark_return) {lookback_filter}"
    window_stats = (
        join_sessions_in_range(
            news_days, returns, -window.lookback_days, window.horizon_days, "left"
        )
        .groupBy("ticker", "news_date")
        .agg(
            expr(f"int(count(*) {lookback_filter}) AS n_returns"),
            expr(
                f"if({can_fit}, regr_intercept(own_return, benchmark_return) {lookback_filter}, NULL) AS alpha"
            ),
            expr(
                f"if({can_fit}, regr_slope(own_return, benchmark_return) {lookback_filter}, NULL) AS beta"
            ),
            expr(f"count(*) {horizon_filter} AS n_ahead"),
            expr(f"sum(own_return) {horizon_filter} AS own"),
            expr(f"sum(benchmark_return) {horizon_filter} AS market"),
        )
    )
    return window_stats.selectExpr(
        "ticker",
        "news_date",
        "n_returns",
        "alpha",
        "beta",
        "own - n_ahead * alpha - beta * market AS abnormal_return",
    )


def excess_return_paths(
    sessions: DataFrame, benchmark: str, max_offset: int
) -> DataFrame:
    """Build ``path`` for each aligned session: the excess returns from ``max_offset`` sessions before to as many after."""
    excess_returns = aligned_returns(sessions, benchmark).selectExpr(
        "*", "own_return - benchmark_return AS excess"
    )
    path_sql = ", ".join(
        f"lead(excess, {offset}) {_TICKER_DATE_WINDOW}"
        for offset in range(-max_offset, max_offset + 1)
    )
    return excess_returns.selectExpr(
        "ticker", "date", "previous_date", f"array({path_sql}) AS path"
    )


def event_study(
    events: DataFrame, sessions: DataFrame, window: MarketWindow, max_offset: int
) -> DataFrame:
    """Compute the mean excess return per session offset around ``events`` (``ticker``, ``news_date``, ``polarity``).

    Offset 0 is the first session shared with the benchmark on or after the news date. It must fall within the horizon.
    """
    earliest_news_date = f"greatest(date_add(previous_date, 1), date_sub(date, {window.horizon_days - 1}))"
    paths_by_news_date = excess_return_paths(
        sessions, window.benchmark, max_offset
    ).selectExpr(
        "ticker", f"explode(sequence({earliest_news_date}, date)) AS news_date", "path"
    )
    mean_returns = (
        events.groupBy("ticker", "news_date", "polarity")
        .count()
        .join(paths_by_news_date, ["ticker", "news_date"])
        .selectExpr("polarity", "count", "posexplode(path) AS (position, excess)")
        .filter("excess IS NOT NULL")
        .groupBy("polarity", expr(f"position - {max_offset} AS session_offset"))
        .agg(
            expr("sum(count) AS events"),
            expr("sum(count * excess) / sum(count) AS mean_excess"),
        )
    )
    return mean_returns.selectExpr(
        "*",
        "sum(mean_excess) OVER (PARTITION BY polarity ORDER BY session_offset) AS cumulative_excess",
    )


def lagged_correlations(
    daily_tones: DataFrame, sessions: DataFrame, benchmark: str, max_lag: int
) -> DataFrame:
    """Correlate each ``model``'s daily ``tone`` with excess returns up to ``max_lag`` sessions earlier or later."""
    paths = excess_return_paths(sessions, benchmark, max_lag).selectExpr(
        "ticker", "date AS news_date", "path"
    )
    pearson = (
        "try_divide(covar_pop(tone, excess), stddev_pop(tone) * stddev_pop(excess))"
    )
    return (
        daily_tones.join(paths, ["ticker", "news_date"])
        .selectExpr("model", "tone", "posexplode(path) AS (position, excess)")
        .filter("excess IS NOT NULL")
        .groupBy("model", expr(f"position - {max_lag} AS session_lag"))
        .agg(
            expr("count(*) AS pairs"),
            expr(
                f"if(min(tone) < max(tone) AND min(excess) < max(excess), {pearson}, NULL) AS correlation"
            ),
        )
    )

"""Market change: a stock's movement after a news date, adjusted for its recent trend.

For news date ``d``, a look-back of ``L`` and a horizon of ``T`` calendar days::

    slope         = least-squares slope of the closes in [d - L, d) on their session number
    residual      = close - slope * benchmark close, for each shared session in [d, d + T)
    market_change = (T + 1) / 2 * sum of the residuals

That is the ``flat`` weighting, in which every session gets the sum of the weights ``1/T, 2/T, ..., 1``.
Under ``ramp`` the i-th session gets ``i / T``, and ``ramp_mean`` normalises those weights to sum to 1. The
metric is based on price levels, so it is not a return; see :mod:`newsflow.operators.returns` for returns.

Metrics are computed once per ticker and day, then joined to the articles. Their cost therefore
scales with tickers times days, regardless of the number of articles per ticker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from newsflow.functions.times import utc_date
from newsflow.operators.prices import (
    DEFAULT_BENCHMARK,
    number_sessions,
    sessions_for_ticker,
    with_benchmark_close,
)
from newsflow.runtime import prepare_for_skew_join

# Market changes whose absolute value exceeds this threshold are marked as strong moves in the reports.
STRONG_MOVE_THRESHOLD = 200
WEIGHTINGS = ("flat", "ramp", "ramp_mean")
# Join keys for matching news days to prepared sessions.
SESSION_KEYS = ("ticker", "session_bucket")

_BUCKET_DAYS = 32


@dataclass(frozen=True)
class MarketWindow:
    """Market change parameters: look-back and horizon in calendar days, benchmark symbol and weighting scheme."""

    lookback_days: int = 30
    horizon_days: int = 7
    benchmark: str = DEFAULT_BENCHMARK
    weighting: str = "flat"

    def __post_init__(self) -> None:
        if self.lookback_days < 1 or self.horizon_days < 1:
            raise ValueError("The look-back and the horizon must be at least one day.")
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"The weighting must be one of {WEIGHTINGS}, not {self.weighting!r}."
            )


def market_sign(change_col: str = "market_change") -> Column:
    """Return 0 for a non-negative change, 1 for a negative one, and null if the change is null or NaN."""
    return expr(f"CASE WHEN NOT isnan({change_col}) THEN int({change_col} < 0) END")


def market_band(change_col: str = "market_change") -> Column:
    """Return ``above`` or ``below`` for a strong move, otherwise ``within``; null if the change is null."""
    return expr(
        f"""CASE WHEN {change_col} > {STRONG_MOVE_THRESHOLD} THEN 'above' WHEN {change_col} < -{STRONG_MOVE_THRESHOLD} THEN 'below'
                 WHEN {change_col} IS NOT NULL THEN 'within' END"""
    )


def with_news_date(articles: DataFrame) -> DataFrame:
    """Add ``news_date``, the UTC date of ``time``."""
    return articles.withColumn("news_date", utc_date("time"))


def distinct_news_days(articles: DataFrame) -> DataFrame:
    """Return the distinct ``ticker`` and ``news_date`` pairs, excluding null dates."""
    return (
        articles.filter("news_date IS NOT NULL")
        .selectExpr("ticker", "news_date")
        .distinct()
    )


def prepare_sessions(sessions: DataFrame, benchmark: str) -> DataFrame:
    """Precompute the columns that depend only on prices: session numbers, benchmark close and date bucket.

    Every function in this module accepts the result in place of raw sessions, for windows with the same benchmark.
    Saving it bucketed by :data:`SESSION_KEYS` avoids shuffling the sessions again.
    """
    return _ensure_session_bucket(_enrich_sessions(sessions, benchmark))


def join_sessions_in_range(
    days: DataFrame,
    sessions: DataFrame,
    start_offset: int | str,
    end_offset: int | str,
    how: str = "inner",
) -> DataFrame:
    """Join each day to its ticker's sessions that fall ``[start_offset, end_offset)`` days after ``news_date``.

    The offsets are integers or SQL expressions over the columns of ``days``. Bucketing the dates turns the range
    join into an equi-join whose cost does not grow with the length of the price history. ``days_after`` is the
    number of days from ``news_date`` to the session.
    """

    def bucket_sql(offset: int | str) -> str:
        return f"floor((bigint(unix_date(news_date)) + ({offset})) / {_BUCKET_DAYS})"

    day_buckets = days.selectExpr(
        "*",
        f"explode(sequence({bucket_sql(start_offset)}, {bucket_sql(f'{end_offset} - 1')})) AS bucket",
    )
    bucketed_sessions = _ensure_session_bucket(sessions).withColumnRenamed(
        "ticker", "session_ticker"
    )
    join_condition = expr(
        f"""ticker = session_ticker AND bucket = session_bucket
            AND datediff(date, news_date) >= ({start_offset}) AND datediff(date, news_date) < ({end_offset})"""
    )
    return day_buckets.join(bucketed_sessions, join_condition, how).selectExpr(
        "* EXCEPT (bucket, session_ticker, session_bucket)",
        "datediff(date, news_date) AS days_after",
    )


def with_daily_metrics(
    days: DataFrame, sessions: DataFrame, window: MarketWindow, how: str = "left"
) -> DataFrame:
    """Add the trend and the market change to distinct rows with a ``ticker`` and a ``news_date``.

    The new columns are ``n_lookback``, ``first_session``, ``last_session``, ``slope``, ``intercept``,
    ``n_forward`` and ``market_change``; Spark prunes any that are unused. A ``horizon_days`` column
    overrides the window's horizon per row. With ``how="inner"``, days without any session in
    range are dropped.
    """
    keys = days.columns
    lookback = window.lookback_days
    horizon = end_offset = window.horizon_days
    if "horizon_days" in keys:
        # A per-row horizon may be very large, so cap the join range at the latest price date.
        days = days.withColumn("last_price", sessions.agg(F.max("date")).scalar())
        horizon = "horizon_days"
        end_offset = (
            "least(horizon_days, greatest(datediff(last_price, news_date) + 1, 1))"
        )

    lookback_filter = _lookback_filter_sql(lookback)
    sessions_in_range = join_sessions_in_range(
        days, _enrich_sessions(sessions, window.benchmark), -lookback, end_offset, how
    )
    return sessions_in_range.groupBy(*keys).agg(
        expr(f"int(count(*) {lookback_filter}) AS n_lookback"),
        expr(f"min(date) {lookback_filter} AS first_session"),
        expr(f"max(date) {lookback_filter} AS last_session"),
        expr(f"{_slope_sql(lookback)} AS slope"),
        expr(
            f"avg(close) {lookback_filter} - {_slope_sql(lookback)} * (count(*) {lookback_filter} - 1) / 2 AS intercept"
        ),
        expr(f"int(count(*) {_horizon_filter_sql(horizon)}) AS n_forward"),
        expr(
            f"{_market_change_sql(lookback, horizon, window.weighting)} AS market_change"
        ),
    )


def with_changes_by_window(
    days: DataFrame, sessions: DataFrame, windows: Mapping[str, MarketWindow]
) -> DataFrame:
    """Add one market change column per named window, using a single join. All ``windows`` must share a benchmark."""
    (benchmark,) = {window.benchmark for window in windows.values()}
    lookback = max(window.lookback_days for window in windows.values())
    horizon = max(window.horizon_days for window in windows.values())
    change_exprs = (
        expr(
            f"{_market_change_sql(window.lookback_days, window.horizon_days, window.weighting)} AS {name}"
        )
        for name, window in windows.items()
    )
    sessions_in_range = join_sessions_in_range(
        days, _enrich_sessions(sessions, benchmark), -lookback, horizon, "left"
    )
    return sessions_in_range.groupBy(*days.columns).agg(*change_exprs)


def build_day_lookup(
    rows: DataFrame, sessions: DataFrame, window: MarketWindow, *extra_metrics: str
) -> DataFrame:
    """Build a lookup of ``market_change``, ``sign`` and any ``extra_metrics`` for each ticker and day in ``rows``.

    ``extra_metrics`` are columns from :func:`with_daily_metrics`. The day is ``news_date`` if that column exists,
    otherwise the UTC date of ``time``.
    """
    return prepare_for_skew_join(
        build_day_table(rows, sessions, window, *extra_metrics), _day_join_keys(rows)
    )


def build_day_table(
    rows: DataFrame, sessions: DataFrame, window: MarketWindow, *extra_metrics: str
) -> DataFrame:
    """Like :func:`build_day_lookup`, but with one fewer shuffle, for a lookup that is saved before it is joined."""
    keys = _day_join_keys(rows)
    days = (
        _ensure_news_date(rows)
        .filter("news_date IS NOT NULL")
        .selectExpr(*keys)
        .distinct()
    )
    metrics = with_daily_metrics(days, sessions, window, "inner").selectExpr(
        *keys, *extra_metrics, "market_change"
    )
    return metrics.withColumn("sign", market_sign())


def join_day_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the metrics from :func:`build_day_lookup` to ``rows``; unmatched rows get nulls."""
    keys = _day_join_keys(rows)
    columns = [*rows.columns, *lookup.drop(*keys).columns]
    return (
        _ensure_news_date(rows)
        .join(lookup, keys, "left")
        .selectExpr(*(f"`{name}`" for name in columns))
    )


def with_market_change(
    rows: DataFrame, sessions: DataFrame, window: MarketWindow, *extra_metrics: str
) -> DataFrame:
    """Add the market change to ``rows`` by chaining :func:`build_day_lookup` and :func:`join_day_lookup`."""
    return join_day_lookup(
        rows, build_day_lookup(rows, sessions, window, *extra_metrics)
    )


def lookback_trend(
    days: DataFrame, sessions: DataFrame, window: MarketWindow
) -> DataFrame:
    """Return each day's look-back sessions with a 0-based ``session_number``, ``close`` and the fitted ``trend``."""
    partition_by = "PARTITION BY ticker, news_date"
    numbered = join_sessions_in_range(
        days, sessions, -window.lookback_days, 0
    ).selectExpr(
        "ticker",
        "news_date",
        "date",
        f"row_number() OVER ({partition_by} ORDER BY date) - 1 AS session_number",
        "close",
    )
    slope = f"coalesce(regr_slope(close, session_number) OVER ({partition_by}), 0D)"
    return numbered.selectExpr(
        "*",
        f"avg(close) OVER ({partition_by}) + {slope} * (session_number - avg(session_number) OVER ({partition_by})) AS trend",
    )


def residuals(days: DataFrame, sessions: DataFrame, window: MarketWindow) -> DataFrame:
    """Return the sessions used in each day's market change, with a 1-based ``step``, both closes and ``residual``."""
    slopes = with_daily_metrics(days, sessions, window, "inner").selectExpr(
        "ticker", "news_date", "slope"
    )
    shared_sessions = _enrich_sessions(sessions, window.benchmark).filter(
        "benchmark_close IS NOT NULL"
    )
    return join_sessions_in_range(
        slopes, shared_sessions, 0, window.horizon_days
    ).selectExpr(
        "ticker",
        "news_date",
        "date",
        "row_number() OVER (PARTITION BY ticker, news_date ORDER BY date) AS step",
        "close",
        "benchmark_close",
        "close - slope * benchmark_close AS residual",
    )


def flag_affected_rows(
    dated_rows: DataFrame, changed_sessions: DataFrame, window: MarketWindow
) -> DataFrame:
    """Add ``touched``: whether the row's metrics depend on ``changed_sessions`` (distinct ticker and date pairs)."""
    range_start = f"date_sub(date, {window.horizon_days - 1})"
    # Start each change's date range after the previous one ends, to avoid duplicate days.
    previous_range_end = f"date_add(lag(date) OVER (PARTITION BY ticker ORDER BY date), {window.lookback_days})"
    ticker_days = (
        changed_sessions.selectExpr(
            "*",
            f"greatest({range_start}, date_add({previous_range_end}, 1)) AS first_day",
        )
        .selectExpr(
            "ticker",
            f"explode(sequence(first_day, date_add(date, {window.lookback_days}))) AS news_date",
        )
        .selectExpr("*", "true AS by_own_price")
    )
    benchmark_days = sessions_for_ticker(changed_sessions, window.benchmark).selectExpr(
        f"explode(sequence({range_start}, date)) AS news_date", "true AS by_benchmark"
    )
    return (
        dated_rows.join(ticker_days, ["ticker", "news_date"], "left")
        .join(broadcast(benchmark_days.distinct()), "news_date", "left")
        .selectExpr(
            "* EXCEPT (by_own_price, by_benchmark)",
            "coalesce(by_own_price, by_benchmark, false) AS touched",
        )
    )


def _ensure_news_date(rows: DataFrame) -> DataFrame:
    return rows if "news_date" in rows.columns else with_news_date(rows)


def _day_join_keys(rows: DataFrame) -> list[str]:
    return (
        ["ticker", "news_date", "horizon_days"]
        if "horizon_days" in rows.columns
        else ["ticker", "news_date"]
    )


def _ensure_session_bucket(sessions: DataFrame) -> DataFrame:
    bucket_sql = f"floor(unix_date(date) / {_BUCKET_DAYS}) AS session_bucket"
    return (
        sessions
        if "session_bucket" in sessions.columns
        else sessions.selectExpr("*", bucket_sql)
    )


def _enrich_sessions(sessions: DataFrame, benchmark: str) -> DataFrame:
    if "shared_number" in sessions.columns:
        return sessions
    enriched = with_benchmark_close(number_sessions(sessions), benchmark, "left")
    return enriched.selectExpr(
        "*",
        "count(benchmark_close) OVER (PARTITION BY ticker ORDER BY date) AS shared_number",
    )


def _lookback_filter_sql(lookback: int) -> str:
    return f"FILTER (WHERE days_after >= -{lookback} AND days_after < 0)"


def _horizon_filter_sql(horizon: int | str) -> str:
    return f"FILTER (WHERE days_after >= 0 AND days_after < {horizon} AND benchmark_close IS NOT NULL)"


def _slope_sql(lookback: int) -> str:
    return f"if(count(*) {_lookback_filter_sql(lookback)} = 1, 0D, regr_slope(close, session_number) {_lookback_filter_sql(lookback)})"


def _market_change_sql(lookback: int, horizon: int | str, weighting: str) -> str:
    horizon_filter = _horizon_filter_sql(horizon)

    def weighted_sum_sql(value: str) -> str:
        if weighting == "flat":
            return f"sum({value}) {horizon_filter}"
        # A session's step is its shared_number minus that of the last session before the news date.
        return f"(sum(shared_number * {value}) {horizon_filter} - (min(shared_number) {horizon_filter} - 1) * sum({value}) {horizon_filter})"

    residual_sum = f"({weighted_sum_sql('close')} - {_slope_sql(lookback)} * {weighted_sum_sql('benchmark_close')})"
    if weighting == "flat":
        return f"({horizon} + 1D) / 2 * {residual_sum}"
    return (
        f"{residual_sum} / {horizon if weighting == 'ramp' else weighted_sum_sql('1')}"
    )

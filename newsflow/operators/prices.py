"""Convert downloaded daily price bars into trading sessions.

After deduplication, a ticker has at most one row per calendar day, regardless of how often it was downloaded.
This bound makes it safe to use per-ticker arrays and windows, and to broadcast a single ticker's sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

DEFAULT_BENCHMARK = "SPY"

_FINITE_CLOSE = "close > double('-inf') AND close < double('inf')"


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a finite close, including zero and negative values."""
    return bars.filter(_FINITE_CLOSE)


def filter_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars whose close is null, NaN or infinite."""
    return bars.filter(f"({_FINITE_CLOSE}) IS NOT TRUE")


def trading_sessions(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``ticker``, ``date``, ``close`` and any ``extra_columns`` from the valid bars, and deduplicate."""
    return (
        filter_valid_bars(bars)
        .selectExpr("ticker", "date", "close", *extra_columns)
        .distinct()
    )


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add a zero-based ``session_number`` per ticker in date order, with no gaps for weekends or holidays."""
    # Unlike a window, collect_set lets Spark optimise away a preceding distinct, which saves one shuffle of all prices.
    struct_fields = ", ".join(["date", *sessions.drop("ticker", "date").columns])
    histories = sessions.groupBy("ticker").agg(
        expr(f"sort_array(collect_set(struct({struct_fields}))) AS history")
    )
    numbered = histories.selectExpr(
        "ticker", "posexplode(history) AS (session_number, session)"
    )
    return numbered.selectExpr("ticker", "session.*", "session_number")


def sessions_for_ticker(sessions: DataFrame, ticker: str) -> DataFrame:
    """Filter the sessions to a single ticker."""
    return sessions.filter(col("ticker") == ticker)


def with_benchmark_close(
    sessions: DataFrame, benchmark: str, how: str = "inner"
) -> DataFrame:
    """Add ``benchmark_close`` by joining on date. An inner join keeps only the dates on which both traded."""
    benchmark_closes = sessions_for_ticker(sessions, benchmark).selectExpr(
        "date", "close AS benchmark_close"
    )
    return sessions.join(broadcast(benchmark_closes), "date", how)


def validate_sessions(sessions: DataFrame, benchmark: str) -> None:
    """Raise ``ValueError`` if a ticker has multiple closes on one date, or if non-empty input lacks the benchmark."""
    close_counts = sessions.groupBy("ticker", "date").count()
    max_close_count, has_benchmark = close_counts.agg(
        F.max("count"), F.max(col("ticker") == benchmark)
    ).first()
    if max_close_count is None:
        return
    if max_close_count > 1:
        raise ValueError(
            "The prices hold different closes for the same ticker and date."
        )
    if not has_benchmark:
        raise ValueError(f"The prices hold no session of the benchmark {benchmark!r}.")


def find_calendar_gaps(sessions: DataFrame, benchmark: str) -> DataFrame:
    """Compare each ticker's trading calendar with the benchmark's.

    ``missing`` counts the benchmark sessions that the ticker lacks between its first and last session,
    ``longest_gap`` is the longest consecutive run of them, and ``extra`` counts sessions that only the ticker has.
    """
    calendar = broadcast(
        number_sessions(sessions_for_ticker(sessions, benchmark)).select(
            "date", "session_number"
        )
    )
    date_ranges = (
        sessions.join(calendar, "date", "left")
        .groupBy("ticker")
        .agg(
            expr("int(count(*)) AS sessions"),
            expr("min(date) AS first_session"),
            expr("max(date) AS last_session"),
            expr("int(count_if(session_number IS NULL)) AS extra"),
        )
    )
    # Gaps and islands: session_number - row_number() is constant within a run of consecutive missing sessions.
    gaps = (
        date_ranges.selectExpr(
            "ticker", "explode(sequence(first_session, last_session)) AS date"
        )
        .join(calendar, "date")
        .join(sessions, ["ticker", "date"], "anti")
        .selectExpr(
            "ticker",
            "session_number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run",
        )
        .groupBy("ticker", "run")
        .count()
        .groupBy("ticker")
        .agg(expr("int(sum(count)) AS missing"), expr("int(max(count)) AS longest_gap"))
    )
    return (
        date_ranges.join(gaps, "ticker", "left")
        .selectExpr("* EXCEPT (extra)", "extra")
        .fillna(0)
    )

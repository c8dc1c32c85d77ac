"""Session-by-session backtesting of a sentiment trading strategy, without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, product

from newsflow.operators.prices import sessions_for_ticker
from newsflow.runtime import materialize

_TICKER_DATE_WINDOW = "OVER (PARTITION BY ticker ORDER BY date)"


def backtest(polarities: DataFrame, sessions: DataFrame, benchmark: str) -> DataFrame:
    """Compute position counts, mean return and cumulative equity per ``model`` and benchmark session.

    At each close, go long or short on a ticker based on its total news ``polarity`` from the previous session's
    date through yesterday. Positions are held until the next session, and return 0 if that close is missing.
    """
    closes = sessions.filter("close > 0")
    calendar = materialize(
        sessions_for_ticker(closes, benchmark)
        .selectExpr(
            "date",
            f"lag(date) {_TICKER_DATE_WINDOW} AS previous_date",
            f"lead(date) {_TICKER_DATE_WINDOW} AS next_date",
            f"lead(close) {_TICKER_DATE_WINDOW} / close - 1 AS benchmark_return",
        )
        .dropna()
    )
    # One row per calendar day, so this is small enough to broadcast.
    days = calendar.selectExpr(
        "date",
        "next_date",
        "explode(sequence(previous_date, date_sub(date, 1))) AS news_date",
    )
    daily = materialize(
        polarities.groupBy("model", "ticker", "news_date").agg(
            expr("sum(polarity) AS polarity")
        )
    )
    trades = (
        daily.join(broadcast(days), "news_date")
        .groupBy("model", "ticker", "date", "next_date")
        .agg(expr("sign(sum(polarity)) AS side"))
        .filter("side != 0")
        .join(closes, ["ticker", "date"])
        .join(
            closes.selectExpr("ticker", "date AS next_date", "close AS next_close"),
            ["ticker", "next_date"],
            "left",
        )
        .groupBy("model", "date")
        .agg(
            expr("count_if(side > 0) AS longs"),
            expr("count_if(side < 0) AS shorts"),
            expr(
                "avg(coalesce(side * (next_close / close - 1), 0)) AS strategy_return"
            ),
        )
    )
    all_sessions = calendar.selectExpr(
        "collect_list(struct(date, benchmark_return))"
    ).scalar()
    running_window = Window.partitionBy("model").orderBy("date")
    return (
        daily.select("model")
        .distinct()
        .withColumn("sessions", all_sessions)
        .selectExpr("model", "inline(sessions)")
        .join(trades, ["model", "date"], "left")
        .fillna(0)
        .select(
            "model", "date", "longs", "shorts", "strategy_return", "benchmark_return"
        )
        .withColumn("equity", product(1 + col("strategy_return")).over(running_window))
        .withColumn(
            "drawdown",
            1
            - col("equity") / greatest(F.max("equity").over(running_window), lit(1.0)),
        )
    )

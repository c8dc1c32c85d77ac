"""Sessionization of each ticker's articles into bursts, where consecutive articles are at most a given gap apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BURST_SCHEMA = "ticker string, first_time timestamp, last_time timestamp, articles bigint, first_news_id bigint"

_MICROS_PER_MINUTE = 60_000_000


def aggregate_partial_bursts(articles: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate articles into tumbling windows of ``gap_minutes``; articles in a window always share a burst.

    This reduces each ticker to a few rows per day, regardless of its article count.
    """
    gap_micros = gap_minutes * _MICROS_PER_MINUTE
    single_article_bursts = articles.filter("time IS NOT NULL").selectExpr(
        "ticker",
        "time AS first_time",
        "time AS last_time",
        "1L AS articles",
        "news_id AS first_news_id",
        f"unix_micros(time) - pmod(unix_micros(time), {gap_micros}) AS run",
    )
    return _combine_runs(single_article_bursts)


def merge_partial_bursts(partial_bursts: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge partial or previously computed bursts that overlap or are at most ``gap_minutes`` apart."""
    window_prefix = "PARTITION BY ticker ORDER BY first_time, first_news_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_expr = f"unix_micros(first_time) - unix_micros(max(last_time) OVER ({window_prefix} 1 PRECEDING))"
    flagged = partial_bursts.selectExpr(
        "*", f"{gap_expr} > {gap_minutes * _MICROS_PER_MINUTE} AS starts_run"
    )
    return _combine_runs(
        flagged.selectExpr(
            "*", f"count_if(starts_run) OVER ({window_prefix} CURRENT ROW) AS run"
        )
    )


def _combine_runs(partial_bursts: DataFrame) -> DataFrame:
    runs = partial_bursts.groupBy("ticker", "run").agg(
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        expr("sum(articles) AS articles"),
        expr("min(struct(first_time, first_news_id)).first_news_id AS first_news_id"),
    )
    return runs.drop("run")

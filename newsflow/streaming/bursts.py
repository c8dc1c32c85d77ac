"""Sessionize streaming articles into bursts of coverage so that one event is not counted multiple times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from newsflow.operators.bursts import (
    BURST_SCHEMA,
    aggregate_partial_bursts,
    merge_partial_bursts,
)
from newsflow.runtime import materialize, output_folder
from newsflow.streaming.flows import (
    DEFAULT_BATCHES,
    Flow,
    earliest,
    for_each_batch,
    latest,
    read_batches,
    replay,
    save_batch,
)


def build_news_bursts_flow(
    news_df: DataFrame, out_dir: str, gap_minutes: int = 60, min_articles: int = 2
) -> Flow:
    """Build a flow that maintains the ``bursts`` table. Late articles are never dropped and may merge two bursts.

    Spark's session windows would require a watermark, so each batch appends its new and updated bursts instead. A burst
    that is merged into another gets a tombstone row with zero articles. Bursts below ``min_articles`` are also stored
    because they may still grow. The result excludes both.
    """
    spark = news_df.sparkSession
    path = f"{out_dir}/bursts"
    keys = ["ticker", "first_time"]

    def compute_burst_updates(batch_df: DataFrame) -> DataFrame:
        partial_bursts_df = materialize(aggregate_partial_bursts(batch_df, gap_minutes))
        cutoffs_df = partial_bursts_df.groupBy("ticker").agg(
            expr(f"min(first_time) - INTERVAL {gap_minutes:d} MINUTES AS reach")
        )
        # A burst's last_time never decreases, so this filter lets the scan skip old rows without missing a newer revision.
        recent_df = read_batches(spark, path, BURST_SCHEMA).filter(
            col("last_time") >= earliest(cutoffs_df, "reach")
        )
        latest_df = latest(recent_df, keys).join(cutoffs_df, "ticker")
        existing_df = materialize(
            latest_df.filter("articles > 0 AND last_time >= reach").drop("reach")
        )
        merged_df = materialize(
            merge_partial_bursts(
                existing_df.unionByName(partial_bursts_df), gap_minutes
            )
        )
        tombstones_df = existing_df.join(merged_df, keys, "anti").withColumn(
            "articles", lit(0)
        )
        return merged_df.join(existing_df, merged_df.columns, "anti").unionByName(
            tombstones_df
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        save_batch(spark, path, batch_id, lambda: compute_burst_updates(batch_df))

    def read_result() -> DataFrame:
        return latest(read_batches(spark, path, BURST_SCHEMA), keys).filter(
            col("articles") >= max(min_articles, 1)
        )

    return Flow([for_each_batch(news_df, path, write_batch)], read_result)


def stream_news_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = 60,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the news through :func:`build_news_bursts_flow` and return each ticker's bursts of at least two articles."""
    out_dir = output_folder(spark, out_dir)

    def build_flow(news_df: DataFrame) -> Flow:
        return build_news_bursts_flow(news_df, out_dir, gap_minutes)

    return replay(spark, data_dir, out_dir, ["news"], build_flow, batches, gap_minutes)

"""Streaming sentiment classification of news articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from newsflow.functions.text import TEXT_FIELDS
from newsflow.models import Classifier
from newsflow.operators.cleaning import LengthCap, route
from newsflow.operators.inference import split_predictions
from newsflow.plans.inputs import DEFAULT_MODEL, load_classifier
from newsflow.runtime import output_folder
from newsflow.sources.tables import read_table
from newsflow.streaming.flows import DEFAULT_BATCHES, Flow, append_batches, replay


def build_article_routing_flow(
    news: DataFrame, classifier: Classifier, out_dir: str, cap: LengthCap = LengthCap()
) -> Flow:
    """Build a flow that classifies articles and appends them to ``articles``, partitioned by route.

    Valid articles go to ``route=kept`` with their sentiment; rejected ones go to ``route=missing`` or
    ``route=long``. A single sink writes all three partitions, so each micro-batch is committed atomically.
    """

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        routed = batch_df.withColumn("route", route(cap))
        for field in TEXT_FIELDS:
            model_input = routed.withColumn(
                "text", expr(f"if(route = 'kept', {field}, NULL)")
            )
            routed = classifier.classify(model_input, "text", f"prediction_{field}")
        return split_predictions(routed).drop(
            "text", *(f"prediction_{field}" for field in TEXT_FIELDS)
        )

    return append_batches(news, f"{out_dir}/articles", classify_batch, ["route"])


def build_sentiment_windows_flow(
    news: DataFrame,
    classifier: Classifier,
    model_labels: DataFrame,
    out_dir: str,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> Flow:
    """Build a flow that aggregates headline sentiment per ticker over sliding windows of publication time.

    There is no watermark, so an article that is months late still updates its windows. Each micro-batch appends
    partial aggregates per ticker and window to ``windows``. They are summed on read, so the stream is stateless.
    """
    polarities = model_labels.filter(col("model") == classifier.name).select(
        "label", "polarity"
    )
    group_keys = ["ticker", "window_start"]
    sum_columns = ["articles", "positive", "negative", "total_score"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            classifier.classify(batch_df, "title", "prediction")
            .select(
                "ticker",
                window("time", length, slide)["start"].alias("window_start"),
                "prediction.*",
            )
            .join(polarities, "label", "left")
            .groupBy(*group_keys)
            .agg(
                expr("count(*) AS articles"),
                expr("count_if(polarity = 1) AS positive"),
                expr("count_if(polarity = -1) AS negative"),
                expr("sum(score) AS total_score"),
            )
        )

    titles = news.filter("time IS NOT NULL AND title IS NOT NULL").select(
        "ticker", "time", "title"
    )
    partials_flow = append_batches(titles, f"{out_dir}/windows", aggregate_batch)

    def read_result() -> DataFrame:
        totals = (
            partials_flow.result()
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
        )
        return totals.selectExpr(
            "* EXCEPT (total_score)", "total_score / articles AS mean_score"
        )

    return Flow(partials_flow.writers, read_result)


def stream_classify_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | Classifier = DEFAULT_MODEL,
    cap: LengthCap = LengthCap(),
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay news through :func:`build_article_routing_flow` and return routes, with sentiment for valid articles."""
    out_dir, classifier = output_folder(spark, out_dir), load_classifier(
        spark, data_dir, model
    )

    def build_flow(news: DataFrame) -> Flow:
        return build_article_routing_flow(news, classifier, out_dir, cap)

    routed = replay(
        spark,
        data_dir,
        out_dir,
        ["news"],
        build_flow,
        batches,
        (classifier.fingerprint(), cap),
    )
    return routed.select(
        "news_id",
        "ticker",
        "route",
        "label_title",
        "score_title",
        "label_body",
        "score_body",
    )


def stream_sentiment_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | Classifier = DEFAULT_MODEL,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay news through :func:`build_sentiment_windows_flow`, using 24-hour windows that slide every six hours."""
    out_dir, classifier = output_folder(spark, out_dir), load_classifier(
        spark, data_dir, model
    )

    def build_flow(news: DataFrame) -> Flow:
        return build_sentiment_windows_flow(
            news, classifier, read_table(spark, data_dir, "model_labels"), out_dir
        )

    return replay(
        spark,
        data_dir,
        out_dir,
        ["news"],
        build_flow,
        batches,
        (classifier.name, classifier.fingerprint()),
    )

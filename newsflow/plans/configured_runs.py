"""Batch enrichment of many runs, each with its own ticker and settings from the ``run_settings`` table.

Runs are joined to their articles and fitted as groups in a single plan, so the number of Spark stages does not grow
with the number of runs. Each text is scored once per model, and embedded and stored once, however many runs use it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    md5,
    struct,
    to_json,
    unhex,
)

from newsflow.functions.text import TEXT_FIELDS, pivot_text_fields
from newsflow.models import Encoder
from newsflow.models.token_tables import TokenClassifier
from newsflow.operators import cleaning, inference
from newsflow.operators.joins import join_to_vectors, lookup_join
from newsflow.operators.market import MarketWindow, with_market_change
from newsflow.operators.reduction import ReductionConfig, reduce_each
from newsflow.plans.inputs import load_encoder, read_sessions
from newsflow.runtime import (
    collect_distinct_values,
    lookup_side,
    materialize,
    output_folder,
    run_concurrently,
    repartition_if_small,
)
from newsflow.sources.editions import read_published, upsert
from newsflow.sources.tables import read_articles, read_table

_FITTED_COLUMNS = {
    "pc": "pc",
    "umap": "umap",
    "cluster_labels_pc": "cluster_pc",
    "cluster_labels_umap": "cluster_umap",
}
_SHARED_TABLES = {
    "processed": "texts",
    "null_log": "texts",
    "long_text_log": "texts",
    "embeddings": "vectors",
}


def run_settings_audit(
    spark: SparkSession, data_dir: str, *, max_components: int = 384
) -> DataFrame:
    """Return every requested run with its validation errors in ``problems``, which is null for a valid run."""
    models = read_table(spark, data_dir, "classifier_weights").selectExpr(
        "model AS model_name", "true AS known_model"
    )
    rules = {
        "ticker is missing": "ticker IS NOT NULL",
        "period is not positive": "period > 0",
        "max_length is not positive": "max_length > 0",
        "length_col is unknown": "length_col IN ('body_Length', 'title_Length')",
        "nb_comp is out of range": f"nb_comp BETWEEN 1 AND {max_components:d}",
        "nb_clust is not positive": "nb_clust > 0",
        "model_name is unknown": "known_model",
    }
    errors_sql = ", ".join(
        f"if({condition}, NULL, '{message}')" for message, condition in rules.items()
    )
    runs = read_table(spark, data_dir, "run_settings")
    return runs.join(models.distinct(), "model_name", "left").selectExpr(
        *runs.columns, f"nullif(concat_ws('; ', {errors_sql}), '') AS problems"
    )


def enrich_configured_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_ids: Sequence[int] | None = None,
    encoder: str | Encoder | None = None,
    window: MarketWindow = MarketWindow(),
    seed: int = 0,
) -> DataFrame:
    """Enrich each valid run's articles using the run's own horizon, length cap, model, components and clusters.

    A field's coordinates and clusters are null unless its distinct vector count exceeds both the component and
    cluster counts. Writes the tables ``processed``, ``embeddings``, ``null_log``, ``long_text_log`` and
    ``invalid_runs``, which :func:`read_run_output` reads. ``content`` is the join key to the shared tables ``texts``
    and ``vectors``. If ``run_ids`` is given, only those runs are replaced.
    """
    out_dir = output_folder(spark, out_dir)
    requested_runs = run_settings_audit(spark, data_dir)
    requested_runs = lookup_side(
        requested_runs
        if run_ids is None
        else requested_runs.filter(col("run_id").isin(list(run_ids)))
    )
    valid_runs = (
        requested_runs.filter("problems IS NULL")
        .drop("problems")
        .withColumnRenamed("period", "horizon_days")
    )

    def upsert_run_table(name: str, df: DataFrame) -> DataFrame:
        return upsert(df, f"{out_dir}/{name}", ["run_id"], remove=requested_runs).join(
            requested_runs, "run_id", "semi"
        )

    def upsert_shared_table(name: str, df: DataFrame) -> DataFrame:
        return upsert(df, f"{out_dir}/{name}", ["content"])

    # The hash covers the text and the encoder, so a rerun cannot change shared rows that other runs reference.
    encoder = load_encoder(spark, data_dir, encoder)
    content_hash = unhex(
        md5(to_json(struct("news_id", *TEXT_FIELDS, lit(encoder.fingerprint()))))
    )
    tickers = valid_runs.select("ticker").distinct()
    articles = lookup_join(
        repartition_if_small(read_articles(spark, data_dir), "news_id"),
        tickers,
        "ticker",
        "news_id",
        "inner",
    )
    articles = materialize(articles.withColumn("content", content_hash))
    labelled = materialize(
        _label_per_run(articles, valid_runs, read_sessions(spark, data_dir), window)
    )
    valid_articles = labelled.filter("NOT too_long").drop("too_long")
    required_models = valid_articles.groupBy("content").agg(
        collect_set("model_name").alias("models")
    )
    required_texts = articles.select("news_id", "content", *TEXT_FIELDS).join(
        lookup_side(required_models), "content"
    )
    incomplete = cleaning.find_missing_values(articles).drop(*TEXT_FIELDS)

    def fit_runs() -> DataFrame:
        vectors = upsert_shared_table(
            "vectors", inference.embed_articles(required_texts, encoder, ["content"])
        )
        members = upsert_run_table(
            "embeddings", valid_articles.select("run_id", "news_id", "content")
        )
        return materialize(_fit_coordinates_per_run(vectors, members, valid_runs, seed))

    coordinates, sentiments, *_ = run_concurrently(
        spark,
        fit_runs,
        lambda: materialize(
            _classify_per_model(
                required_texts, read_table(spark, data_dir, "classifier_weights")
            )
        ),
        lambda: upsert_shared_table("texts", articles.select("content", *TEXT_FIELDS)),
        lambda: upsert_run_table(
            "invalid_runs", requested_runs.filter("problems IS NOT NULL")
        ),
        lambda: upsert_run_table(
            "null_log",
            lookup_join(
                incomplete,
                valid_runs.select("run_id", "ticker"),
                "ticker",
                "news_id",
                "inner",
            ),
        ),
        lambda: upsert_run_table(
            "long_text_log", labelled.filter("too_long").drop("too_long")
        ),
    )
    results = valid_articles.join(
        sentiments.drop("content"), ["news_id", "model_name"]
    ).join(coordinates, ["run_id", "news_id"])
    processed = upsert_run_table("processed", results)
    fitted_columns = (
        f"{name}_{field}" for field in TEXT_FIELDS for name in _FITTED_COLUMNS
    )
    return processed.select(
        "run_id",
        "news_id",
        "market_change",
        "label_title",
        "label_body",
        *fitted_columns,
    )


def read_run_output(
    spark: SparkSession, out_dir: str, name: str, run_id: int
) -> DataFrame:
    """Read one run's rows from an :func:`enrich_configured_runs` output table, joined to their texts or vectors."""
    run_df = read_published(spark, f"{out_dir}/{name}").filter(col("run_id") == run_id)
    if name not in _SHARED_TABLES:
        return run_df
    shared_df = read_published(spark, f"{out_dir}/{_SHARED_TABLES[name]}")
    return lookup_side(run_df).join(shared_df, "content").drop("content")


def _label_per_run(
    articles: DataFrame, runs: DataFrame, sessions: DataFrame, window: MarketWindow
) -> DataFrame:
    """Label each run's complete articles over its horizon, adding a ``too_long`` flag and dropping the text columns."""
    article_lengths = materialize(
        cleaning.with_lengths(cleaning.drop_incomplete(articles)).drop(*TEXT_FIELDS)
    )
    members = lookup_join(
        article_lengths, runs, "ticker", "news_id", "inner"
    ).selectExpr(
        "run_id",
        *article_lengths.columns,
        "horizon_days",
        "model_name",
        "if(length_col = 'body_Length', body_length, title_length) > max_length AS too_long",
    )
    return with_market_change(members, sessions, window).drop("horizon_days")


def _classify_per_model(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each text using only the models listed in its ``models`` column."""

    def classify_with_model(name: str) -> DataFrame:
        model_texts = texts.filter(array_contains("models", name)).withColumn(
            "model_name", lit(name)
        )
        return inference.classify_articles(model_texts, TokenClassifier(weights, name))

    return reduce(
        DataFrame.union,
        map(classify_with_model, collect_distinct_values(weights, "model")),
    ).drop("models", *TEXT_FIELDS)


def _fit_coordinates_per_run(
    embeddings: DataFrame, members: DataFrame, runs: DataFrame, seed: int
) -> DataFrame:
    """Fit coordinates and clusters independently per run and field, then pivot to one row per run and article."""
    # Join the settings to the narrow table first; joining the vectors on run_id would add another vector shuffle.
    members = members.join(runs.select("run_id", "nb_comp", "nb_clust"), "run_id")
    reduced = reduce_each(
        join_to_vectors(embeddings.drop("n_tokens"), members, "content").drop(
            "content"
        ),
        ["run_id", "nb_comp", "nb_clust", "field"],
        ReductionConfig(n_components="nb_comp", n_clusters="nb_clust", seed=seed),
        least_distinct="greatest(nb_comp, nb_clust) + 1L",
    )
    return reduced.groupBy("run_id", "news_id").agg(
        *pivot_text_fields(**_FITTED_COLUMNS)
    )

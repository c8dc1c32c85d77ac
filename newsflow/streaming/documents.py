"""Process the document change feed: track the latest version of each article and assign it to a topic cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsflow.functions.vectors import xy_select_exprs
from newsflow.models import Encoder
from newsflow.operators import changes, kmeans, pca
from newsflow.operators.groups import Groups, materialize_packed
from newsflow.plans.inputs import load_encoder
from newsflow.runtime import materialize, output_folder, repartition_if_small
from newsflow.sources.stages import StageStore
from newsflow.sources.tables import read_articles
from newsflow.streaming.flows import (
    DEFAULT_BATCHES,
    Flow,
    append_batches,
    append_to,
    for_each_batch,
    latest,
    read_batches,
    replay,
    save_batch,
)


def build_current_documents_flow(feed_df: DataFrame, out_dir: str) -> Flow:
    """Build a flow that tracks the latest state of each article and routes malformed deliveries to ``quarantine``.

    Each version is appended once to ``versions``, and the ``documents`` table references the latest one, which keeps
    article text out of the streaming state. There is no watermark, because duplicates and out-of-order versions can
    arrive at any time. State is therefore unbounded, so use the RocksDB state store.
    """
    spark = feed_df.sparkSession
    versions_path = f"{out_dir}/versions"
    deliveries_df = changes.readable_deliveries(feed_df).dropDuplicates(["delivery_id"])
    versions_df = changes.document_states(deliveries_df)
    latest_ids_df = deliveries_df.groupBy("news_id").agg(
        expr("max(struct(changed_at, delivery_id)).delivery_id AS delivery_id"),
        expr("count(*) AS versions"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Always evaluate the batch to update the aggregation state, even if its output was committed before a restart.
        materialized_df = materialize(batch_df)
        save_batch(spark, f"{out_dir}/documents", batch_id, lambda: materialized_df)

    def read_result() -> DataFrame:
        current_df = latest(
            read_batches(spark, f"{out_dir}/documents", latest_ids_df.schema),
            ["news_id"],
        )
        return (
            spark.read.schema(versions_df.schema)
            .parquet(versions_path)
            .join(current_df, ["news_id", "delivery_id"])
        )

    documents_writer = for_each_batch(
        latest_ids_df, f"{out_dir}/documents", write_batch
    ).outputMode("update")
    quarantine_writer = append_to(
        changes.malformed_deliveries(feed_df), f"{out_dir}/quarantine"
    )
    return Flow(
        [append_to(versions_df, versions_path), documents_writer, quarantine_writer],
        read_result,
    )


def fit_headline_clusters(
    articles_df: DataFrame, encoder: Encoder, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Fit two-component PCA on the headline embeddings and k-means on the scores. Return the model as a single row."""
    embeddings_df = materialize_packed(
        _embed_headlines(articles_df, encoder, "news_id")
    )
    groups = Groups.of(embeddings_df, ["field"])
    scores_df, pca_model_df = pca.principal_scores(embeddings_df, groups)
    return groups.attach(
        pca_model_df, kmeans.fit_kmeans(scores_df, groups, "pc", n_clusters, seed)
    )


def build_cluster_assignments_flow(
    feed_df: DataFrame, encoder: Encoder, model_df: DataFrame, out_dir: str
) -> Flow:
    """Build a flow that appends each headline's PCA scores and nearest centroid to ``assignments``, without refitting."""
    groups = Groups.of(model_df, ["field"])

    def assign_batch_clusters(batch_df: DataFrame) -> DataFrame:
        embeddings_df = _embed_headlines(
            changes.parse_documents(batch_df), encoder, "delivery_id", "news_id"
        )
        scores_df = pca.project(embeddings_df, groups, model_df)
        return kmeans.assign_clusters(
            scores_df, groups, model_df.select("field", "centres"), "pc"
        ).selectExpr(
            "delivery_id",
            "news_id",
            *xy_select_exprs("pc"),
            "cluster",
            *xy_select_exprs("centre"),
        )

    deliveries_df = feed_df.filter("kind != 'removed'").dropDuplicates(["delivery_id"])
    return append_batches(
        deliveries_df, f"{out_dir}/assignments", assign_batch_clusters
    )


def stream_current_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the feed through :func:`build_current_documents_flow`. Return each article's latest state, even if deleted."""
    out_dir = output_folder(spark, out_dir)
    return replay(
        spark,
        data_dir,
        out_dir,
        ["news_feed"],
        lambda feed_df: build_current_documents_flow(feed_df, out_dir),
        batches,
    )


def stream_assign_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: str | Encoder | None = None,
    n_clusters: int = 4,
    seed: int = 0,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Fit clusters on the stored headlines, then replay the feed through :func:`build_cluster_assignments_flow`.

    The fitted model is saved as ``model`` and reused by later runs with the same output directory. Rerunning with
    a different encoder or different settings raises ``ValueError``.
    """
    out_dir, encoder = output_folder(spark, out_dir), load_encoder(
        spark, data_dir, encoder
    )
    articles_df = repartition_if_small(read_articles(spark, data_dir), "news_id")
    stage_store = StageStore(spark, out_dir)
    settings = {"encoder": encoder.fingerprint(), "clusters": n_clusters, "seed": seed}

    def build_flow(feed_df: DataFrame) -> Flow:
        model_df = stage_store.table(
            "model",
            settings,
            lambda: fit_headline_clusters(articles_df, encoder, n_clusters, seed),
        )
        return build_cluster_assignments_flow(feed_df, encoder, model_df, out_dir)

    return replay(
        spark, data_dir, out_dir, ["news_feed"], build_flow, batches, settings
    )


def _embed_headlines(
    articles_df: DataFrame, encoder: Encoder, *id_columns: str
) -> DataFrame:
    titles_df = articles_df.filter("title IS NOT NULL").select(*id_columns, "title")
    return encoder.embed(titles_df, "title").selectExpr(
        *id_columns, "'title' AS field", "embedding"
    )

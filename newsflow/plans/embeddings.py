"""Jobs that embed text as unit vectors and exchange embeddings with external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, xxhash64

from newsflow.functions.vectors import dot, mean_pool, norm, unit_vector
from newsflow.models import Encoder
from newsflow.models.checkpoints import CheckpointEncoder
from newsflow.operators.inference import embed_articles
from newsflow.plans.inputs import load_encoder, read_vectors
from newsflow.runtime import (
    content_digest,
    materialize,
    output_folder,
    run_concurrently,
    repartition_if_small,
)
from newsflow.sources.csv import read_matrices, write_matrices
from newsflow.sources.tables import read_articles, read_table, save_table


def embed_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: str | Encoder | None = None,
) -> DataFrame:
    """Embed each non-null title and body as a unit vector and write to ``embeddings``, partitioned by field."""
    articles = repartition_if_small(read_articles(spark, data_dir), "news_id")
    vectors = embed_articles(articles, load_encoder(spark, data_dir, encoder))
    return save_table(vectors, f"{output_folder(spark, out_dir)}/embeddings", ["field"])


def embed_with_checkpoint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    checkpoint: str,
    batch_size: int = 32,
) -> DataFrame:
    """Run :func:`embed_news` with the pretrained transformer in the ``checkpoint`` directory."""
    return embed_news(
        spark,
        data_dir,
        out_dir,
        encoder=CheckpointEncoder(spark, checkpoint, batch_size=batch_size),
    )


def pool_token_states(
    spark: SparkSession, data_dir: str, *, width: int = 16
) -> DataFrame:
    """Mean-pool an encoder's padded token vectors of dimension ``width`` into one unit vector per text."""
    pooled = read_table(spark, data_dir, "token_states").select(
        "news_id",
        expr("aggregate(attention_mask, 0, (total, flag) -> total + flag) AS n_tokens"),
        mean_pool("token_vectors", "attention_mask", width).alias("pooled"),
    )
    return pooled.withColumn("norm", norm("pooled")).withColumn(
        "embedding", unit_vector("pooled", "norm")
    )


def embedding_matrix_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, width: int = 384
) -> DataFrame:
    """Export the saved vectors as numeric CSV under ``matrices``, read them back and return per-vector statistics.

    The job fails if a row does not have ``width`` values or if any value has changed. ``checksum`` is a
    position-weighted sum that external tools can use to verify that they parsed the files correctly.
    """
    path = f"{output_folder(spark, out_dir)}/matrices"
    vectors = read_vectors(spark, data_dir)
    row_digest = xxhash64(*vectors.columns).alias("digest")
    expected_digest, _ = run_concurrently(
        spark,
        lambda: content_digest(vectors.select(row_digest)),
        lambda: write_matrices(repartition_if_small(vectors, "news_id"), path),
    )
    vector_stats = materialize(
        read_matrices(spark, path, width).select(
            "news_id",
            "field",
            size("embedding").alias("width"),
            norm("embedding").alias("norm"),
            dot("embedding", f"sequence(1, {width:d})").alias("checksum"),
            row_digest,
        )
    )
    if content_digest(vector_stats.select("digest")) != expected_digest:
        raise ValueError(
            f"The matrices in {path} differ from the vectors that were written."
        )
    return vector_stats.drop("digest")

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from newsflow.operators import umap
from newsflow.operators.descent import NNDescentConfig
from newsflow.operators.reduction import ReductionConfig, reduce_each, reduce_vectors
from newsflow.sources.tables import read_table
from tests.support import (
    as_pandas,
    matrix,
    collect_sorted_rows,
    session_settings,
    utc,
)


def generate_stories_with_duplicates() -> np.ndarray:
    """Generate 400 distinct story embeddings in eight clusters, repeating one 200 times and 30 others 2-16 times."""
    rng = np.random.default_rng(7)
    embeddings = 4 * np.eye(8)[np.arange(400) % 8] + rng.normal(
        size=(400, 8)
    ) * 0.7 ** np.arange(8)
    return rng.permutation(
        embeddings.astype(np.float32).repeat(
            [200, *(2 + np.arange(30) % 15), *[1] * 369], axis=0
        )
    )


@pytest.mark.parametrize("reduce", [reduce_vectors, reduce_each])
def test_umap_recovers_synthetic_clusters_with_per_group_n_components(
    spark, any_blocks, reduce
):
    true_labels = np.arange(400) % 4
    vectors = (
        np.eye(16)[true_labels] + np.random.default_rng(42).normal(0, 0.05, (400, 16))
    ).astype(np.float32)
    points_pdf = pd.DataFrame(
        {"news_id": range(400), "planted": true_labels, "embedding": list(vectors)}
    )
    trials_df = spark.createDataFrame(points_pdf).selectExpr(
        "*", "explode(array(2, 3)) AS width"
    )
    for n_components, group_pdf in as_pandas(
        reduce(trials_df, ["width"], ReductionConfig(n_components="width"))
    ).groupby("width"):
        assert (
            matrix(group_pdf["pc"]).shape
            == matrix(group_pdf["umap"]).shape
            == (400, n_components)
        )
        assert (
            pd.crosstab(group_pdf["planted"], group_pdf["cluster_umap"]).max().sum()
            / 400
            >= 0.95
        )


def test_umap_depends_on_seed_but_not_on_other_groups_or_batch_size(spark, tiny_dir):
    def compute_top_ticker_umap(vectors_df, seed):
        reduced_df = reduce_each(
            vectors_df, ["ticker", "field"], ReductionConfig(seed=seed)
        )
        return collect_sorted_rows(
            reduced_df.where("ticker = 'ZUVIQ'"),
            "news_id",
            "field",
            "umap",
            "cluster_umap",
        )

    vectors_df = read_table(spark, tiny_dir, "saved_embeddings")
    baseline = compute_top_ticker_umap(vectors_df, seed=1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert baseline and baseline == compute_top_ticker_umap(
            vectors_df.where("ticker = 'ZUVIQ'"), seed=1
        )
    assert baseline != compute_top_ticker_umap(vectors_df, seed=2)

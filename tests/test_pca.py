from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from newsflow.operators import pca
from newsflow.operators.groups import Groups
from tests.support import as_pandas, matrix, compute_svd_scores


@pytest.mark.parametrize("families", [1, 40])
def test_pca_from_merged_block_statistics_matches_svd(
    spark, small_blocks, no_broadcasts, families
):
    rng = np.random.default_rng(0)
    vectors = (1000 + rng.normal(size=(6000, 5)) * [5, 3, 2, 1, 1]).astype(np.float32)
    family = np.where(rng.random(6000) < 0.6, 0, rng.integers(families, size=6000))
    points = pd.DataFrame(
        {"family": family, "news_id": range(6000), "embedding": list(vectors)}
    )
    df = spark.createDataFrame(points)
    scores = as_pandas(pca.principal_scores(df, Groups.of(df, ["family"]), 3).scores)
    for _, group in scores.groupby("family"):
        np.testing.assert_allclose(
            matrix(group["pc"]),
            compute_svd_scores(vectors[group["news_id"]].astype(float), 3),
            atol=1e-8,
        )

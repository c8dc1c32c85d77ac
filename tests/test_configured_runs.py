"""Tests for joining embeddings to configured runs before fitting."""

from __future__ import annotations

from newsflow.plans import configured_runs
from tests.support import collect_sorted_rows


def test_embeddings_are_matched_to_runs_with_single_join_and_no_sort(
    spark, no_broadcasts, monkeypatch
):
    embeddings_df = spark.range(8).selectExpr(
        "id AS content", "'body' AS field", "array(float(id)) AS embedding"
    )
    members_df = spark.range(16).selectExpr(
        "id DIV 8 AS run_id", "id % 8 AS news_id", "id % 8 AS content"
    )
    runs_df = spark.range(2).selectExpr(
        "id AS run_id", "1 AS nb_comp", "int(id + 2) AS nb_clust"
    )
    fit_inputs = []

    def fake_reduce_each(vectors_df, *_, **__):
        fit_inputs.append(vectors_df)
        return vectors_df.selectExpr(
            "*", "0 AS pc", "0 AS umap", "0 AS cluster_pc", "0 AS cluster_umap"
        )

    monkeypatch.setattr(configured_runs, "reduce_each", fake_reduce_each)
    configured_runs._fit_coordinates_per_run(embeddings_df, members_df, runs_df, seed=0)
    plan = fit_inputs[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and "Sort" not in plan
    expected = [(run_id, run_id + 2, n, [n]) for run_id in range(2) for n in range(8)]
    assert (
        collect_sorted_rows(fit_inputs[0], "run_id", "nb_clust", "news_id", "embedding")
        == expected
    )

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from newsflow import plans
from newsflow.operators.cleaning import LengthCap
from newsflow.operators.inference import model_suffix
from newsflow.operators.market import MarketWindow
from newsflow.plans.configured_runs import read_run_output
from newsflow.sources.stages import StageStore
from newsflow.sources.tables import read_articles
from tests.support import (
    as_pandas,
    assert_converged_clusters,
    assert_same_rows,
    get_file_mtimes,
    matrix,
    collect_sorted_rows,
    run_job_sql,
    compute_svd_scores,
    utc,
)


def get_rewritten_stages(out_dir: str, previous_mtimes: dict) -> set[str]:
    return {
        path.relative_to(out_dir).parts[0]
        for path, _ in get_file_mtimes(out_dir).items() ^ previous_mtimes.items()
    }


class FailingEncoder:
    """Encoder wrapper that injects task failures while body embeddings are being written."""

    def __init__(self, encoder):
        self._encoder = encoder
        self.fingerprint = encoder.fingerprint

    def embed(self, rows, text_col):
        failing_expr = expr(
            f"if({text_col == 'body'} AND news_id % 7 = 0, raise_error('lost'), embedding)"
        )
        return self._encoder.embed(rows, text_col).withColumn("embedding", failing_expr)


def test_stop_during_interrupts_write_before_commit(spark, out_dir):
    with pytest.raises(InterruptedError):
        StageStore(spark, out_dir, stop_during="rows").table(
            "rows", (), lambda: spark.range(100)
        )
    assert not Path(out_dir, "rows", "_SUCCESS").exists() and not StageStore(
        spark, out_dir
    ).finished("rows")


def test_each_configured_run_uses_its_own_settings(
    spark, any_blocks, awkward_dir, out_dir
):
    result_df = plans.enrich_configured_runs(spark, awkward_dir, out_dir)
    assert set(collect_sorted_rows(result_df, "run_id")) == {
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    }
    assert [
        read_run_output(spark, out_dir, "invalid_runs", run_id).count()
        for run_id in (6, 7, 8)
    ] == [0, 1, 1]
    embeddings = (
        run_job_sql(awkward_dir, "embed_news")
        .to_pandas()
        .set_index(["field", "news_id"])["embedding"]
    )

    for run in pq.read_table(f"{awkward_dir}/run_settings.parquet").to_pylist()[:5]:
        run_df = result_df.where(f"run_id = {run['run_id']}")
        # The price history spans fewer than 200 days, so a longer horizon only changes the scale factor.
        horizon = min(run["period"], 200)
        cap = LengthCap(run["max_length"], run["length_col"].removesuffix("_Length"))
        window = MarketWindow(horizon_days=horizon)
        scale_factor = (run["period"] + 1) / (horizon + 1)
        expected_df = (
            plans.label_news(
                spark, awkward_dir, tickers=run["ticker"], window=window, cap=cap
            )
            .join(
                plans.classify_news(spark, awkward_dir, model=run["model_name"]),
                "news_id",
            )
            .selectExpr(
                "news_id",
                f"market_change * {scale_factor}D AS market_change",
                "label_title",
                "label_body",
            )
        )
        assert_same_rows(run_df.select(*expected_df.columns), expected_df)

        output_names = ("embeddings", "null_log", "long_text_log")
        outputs = (
            read_run_output(spark, out_dir, name, run["run_id"])
            for name in output_names
        )
        output_ids = sorted(
            row
            for output in outputs
            for row in set(collect_sorted_rows(output, "news_id"))
        )
        assert output_ids == collect_sorted_rows(
            read_articles(spark, awkward_dir, [run["ticker"]]), "news_id"
        )

        run_pdf = as_pandas(run_df)
        for field in ("title", "body"):
            vectors = matrix(embeddings[field][run_pdf["news_id"]])
            if len(np.unique(vectors, axis=0)) <= max(run["nb_comp"], run["nb_clust"]):
                assert run_pdf.filter(regex=f"(pc|umap)_{field}").isna().all(axis=None)
                continue
            np.testing.assert_allclose(
                matrix(run_pdf[f"pc_{field}"]),
                compute_svd_scores(vectors, run["nb_comp"]),
                atol=1e-6,
            )
            for name in (f"pc_{field}", f"umap_{field}"):
                assert matrix(run_pdf[name]).shape[1] == run["nb_comp"]
                assert_converged_clusters(
                    matrix(run_pdf[name]),
                    run_pdf[f"cluster_labels_{name}"],
                    run["nb_clust"],
                )

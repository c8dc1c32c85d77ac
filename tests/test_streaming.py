"""Streaming results are independent of micro-batch boundaries and of where a failure occurs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsflow import streaming
from newsflow.plans.inputs import DEFAULT_MODEL, load_classifier
from newsflow.session import BROADCAST_ROWS_KEY
from newsflow.sources import files
from newsflow.sources.tables import read_table
from newsflow.streaming.bursts import build_news_bursts_flow
from newsflow.streaming.documents import build_current_documents_flow
from newsflow.streaming.flows import read_stream
from newsflow.streaming.market import build_market_labels_flow
from newsflow.streaming.sentiment import (
    build_article_routing_flow,
    build_sentiment_windows_flow,
)
from tests.support import (
    compute_pairwise_distances,
    as_pandas,
    assert_same_rows,
    make_price_bar,
    matrix,
    collect_sorted_rows,
    session_settings,
    run_job_sql,
    compute_svd_scores,
    utc,
)


class Inbox:
    """Manage the input directories of file-based streaming sources."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self._folder = folder
        self.tables = []

    def stream(self, table_name: str):
        self.tables.append(table_name)
        (self._folder / table_name).mkdir()
        return read_stream(self._spark, str(self._folder / table_name), table_name)

    def deliver(self, table_name: str, rows) -> None:
        table_dir = self._folder / table_name
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def deliver_all(self, data_dir: str) -> None:
        for table_name in self.tables:
            self.deliver(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


@pytest.fixture
def flows(spark, awkward_dir, inbox, out_dir):
    classifier = load_classifier(spark, awkward_dir, DEFAULT_MODEL)
    labels_df = read_table(spark, awkward_dir, "model_labels")
    return {
        "stream_current_documents": lambda: build_current_documents_flow(
            inbox.stream("news_feed"), out_dir
        ),
        "stream_sentiment_windows": lambda: build_sentiment_windows_flow(
            inbox.stream("news"), classifier, labels_df, out_dir
        ),
        "stream_market_change": lambda: build_market_labels_flow(
            inbox.stream("news"), inbox.stream("prices"), out_dir
        ),
        "stream_news_bursts": lambda: build_news_bursts_flow(
            inbox.stream("news"), out_dir
        ),
        "stream_classify_news": lambda: build_article_routing_flow(
            inbox.stream("news"), classifier, out_dir
        ),
    }


def crash_before_checkpoint_commit(flow, monkeypatch) -> None:
    """Fail the stream after a batch is written to the sink but before it is committed to the checkpoint."""
    original_write_bytes = files.write_bytes

    def write_then_fail(spark, path, content=b""):
        original_write_bytes(spark, path, content)
        if Path(f"{Path(path).parents[1]}.checkpoint").exists():
            raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(files, "write_bytes", write_then_fail)
        flow.catch_up()


@pytest.mark.parametrize(
    "job", sorted(set(streaming.__all__) - {"stream_assign_clusters"})
)
def test_out_of_order_stream_matches_sql_after_crash_recovery(
    awkward_dir, flows, inbox, monkeypatch, job
):
    flow = flows[job]()
    for batch_index in range(3):
        for table_name in inbox.tables:
            rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
            inbox.deliver(
                table_name,
                rows.take(
                    np.random.default_rng(0).permutation(len(rows))[batch_index::3]
                ),
            )
        if batch_index == 1:
            crash_before_checkpoint_commit(flow, monkeypatch)
        flow.catch_up()
    assert_same_rows(
        flow.result().select(*run_job_sql(awkward_dir, job).column_names),
        run_job_sql(awkward_dir, job),
    )


def test_late_article_merges_two_bursts(flows, inbox, tables):
    flow = flows["stream_news_bursts"]()

    def process_batch(*event_times):
        inbox.deliver_all(
            tables(
                news=[
                    (int(time[:2]), "X", utc(f"2025-01-01 {time}"))
                    for time in event_times
                ]
            )
        )
        flow.catch_up()
        return collect_sorted_rows(flow.result(), "first_news_id", "articles")

    assert process_batch(
        "09:00:00", "10:00:00", "12:00:00", "13:00:00", "14:00:00.000001"
    ) == [(9, 2), (12, 2)]
    assert process_batch("11:00:00") == [(9, 5)]


def test_market_label_is_pending_until_prices_arrive_and_updated_by_late_prices(
    flows, inbox, tables
):
    flow = flows["stream_market_change"]()

    def process_batch(*bars, news=()):
        prices = [
            make_price_bar(ticker, date(2024, 1, day), close)
            for ticker, day, close in bars
        ]
        inbox.deliver_all(tables(news=news, prices=prices))
        flow.catch_up()
        return collect_sorted_rows(flow.result(), "status", "market_change", "sign")

    assert process_batch(news=[(1, "X", utc("2024-01-08 12:00:00"))]) == [
        ("pending", None, None)
    ]
    assert process_batch(("X", 5, 10), ("X", 8, 20), ("SPY", 8, 5), ("SPY", 14, 5)) == [
        ("pending", None, None)
    ]
    assert process_batch(("SPY", 15, 5)) == [("ready", 80, 0)]
    assert process_batch(("X", 4, 4)) == [("ready", 4 * (20 - 6 * 5), 1)]


def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, out_dir, monkeypatch
):
    original_write_bytes = files.write_bytes

    def fail_on_second_batch(spark, path, content=b""):
        if "/00001/" in path:
            raise ConnectionError("made-up failure")
        original_write_bytes(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_bytes", fail_on_second_batch)
        streaming.stream_classify_news(spark, awkward_dir, out_dir)
    expected = run_job_sql(awkward_dir, "stream_classify_news")
    assert_same_rows(
        streaming.stream_classify_news(spark, awkward_dir, out_dir), expected
    )
    assert_same_rows(
        streaming.stream_classify_news(spark, awkward_dir, out_dir, batches=5), expected
    )


def test_rerun_appends_new_rows_and_rejects_changed_source(spark, tables, out_dir):
    news = [
        (
            n,
            "X",
            utc("2025-01-01 00:00:00"),
            "gain",
            "loss",
            utc(f"2025-01-0{9 - n} 00:00:00"),
        )
        for n in range(9)
    ]
    streaming.stream_classify_news(spark, tables(news=news[:6]), out_dir, batches=1)
    rerun_df = streaming.stream_classify_news(
        spark, tables(news=news), out_dir, batches=1
    )
    assert collect_sorted_rows(rerun_df, "news_id") == [(n,) for n in range(9)]
    with pytest.raises(ValueError, match="changed or gone"):
        streaming.stream_classify_news(spark, tables(news=news[1:]), out_dir)


@pytest.mark.parametrize(
    "job",
    ["stream_classify_news", "stream_sentiment_windows", "stream_assign_clusters"],
)
def test_streams_support_models_above_broadcast_threshold(spark, awkward_dir, job):
    expected = getattr(streaming, job)(spark, awkward_dir, batches=1).toArrow()
    with session_settings(spark, {BROADCAST_ROWS_KEY: 5}):
        assert_same_rows(
            getattr(streaming, job)(spark, awkward_dir, batches=2),
            expected,
            tolerance=1e-6,
        )


def test_incoming_headlines_are_clustered_by_model_fitted_on_stored_headlines(
    spark, awkward_dir, tables, out_dir
):
    def compute_title_embeddings(data_dir):
        titles_pdf = (
            run_job_sql(data_dir, "embed_news")
            .to_pandas()
            .query("field == 'title'")
            .sort_values("news_id")
        )
        return titles_pdf["news_id"].tolist(), matrix(titles_pdf["embedding"])

    documents = run_job_sql(awkward_dir, "ingest_news_documents").to_pylist()
    headlines = [(row["delivery_id"], "X", None, row["title"]) for row in documents]
    delivery_ids, incoming_vectors = compute_title_embeddings(tables(news=headlines))
    _, train_vectors = compute_title_embeddings(awkward_dir)
    components = np.linalg.lstsq(
        train_vectors - train_vectors.mean(axis=0),
        compute_svd_scores(train_vectors),
        rcond=1e-5,
    )[0]
    expected_scores = (incoming_vectors - train_vectors.mean(axis=0)) @ components

    result_pdf = as_pandas(
        streaming.stream_assign_clusters(spark, awkward_dir, out_dir)
    ).sort_values("delivery_id")
    centroids = np.array(spark.read.parquet(f"{out_dir}/model").first()["centres"])
    train_labels = compute_pairwise_distances(
        centroids, compute_svd_scores(train_vectors)
    ).argmin(axis=0)
    assert result_pdf["delivery_id"].tolist() == delivery_ids
    assert (
        result_pdf["cluster"].tolist()
        == compute_pairwise_distances(centroids, expected_scores)
        .argmin(axis=0)
        .tolist()
    )
    np.testing.assert_allclose(result_pdf[["pc0", "pc1"]], expected_scores, atol=1e-6)
    np.testing.assert_allclose(
        result_pdf[["centre0", "centre1"]], centroids[result_pdf["cluster"]]
    )
    np.testing.assert_allclose(
        centroids,
        [
            compute_svd_scores(train_vectors)[train_labels == n].mean(axis=0)
            for n in range(4)
        ],
        atol=1e-6,
    )
    with pytest.raises(ValueError, match="was started with the settings"):
        streaming.stream_assign_clusters(spark, awkward_dir, out_dir, n_clusters=2)

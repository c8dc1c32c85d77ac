"""Test helpers for writing input tables and comparing results, plus brute-force reference vector operators."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from newsflow.sources.tables import SCHEMAS
from newsflow.statements import load_sql_statements

EMBEDDING_DIM = 384

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}

WORDS = ["gain", "loss", "flat", "merger", "lawsuit", "chip", "oil", "bank", "k", "7"]
_MODEL_TABLES = {
    "encoder_vocab": [
        (token, np.random.default_rng(seed).normal(size=EMBEDDING_DIM))
        for seed, token in enumerate(["[UNK]", *WORDS])
    ],
    "classifier_weights": [
        ("local/fin-base", "positive", "gain", 1.0),
        ("local/fin-base", "positive", "k", 0.25),
        ("local/fin-base", "negative", "loss", 1.0),
        ("local/fin-base", "negative", "lawsuit", 0.5),
        ("local/fin-base", "neutral", "[CLS]", 0.5),
        ("local/fin-base", "neutral", "flat", 0.5),
        ("local/fin.base", "Up", "gain", 2.0),
        ("local/fin.base", "down", "loss", 2.0),
    ],
    "model_labels": [
        (model, label, polarity)
        for model in ("local/fin-base", "ext/fin-large", "ext/Other")
        for label, polarity in (("negative", -1), ("neutral", 0), ("positive", 1))
    ],
}


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables, padding short rows with nulls. Omitted tables are empty or use small default models."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [
            dict(zip(schema.names, row))
            for row in rows.get(name, _MODEL_TABLES.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_price_bar(ticker, day, close, volume=100) -> tuple:
    return ticker, day, close, close, close, close, close, volume


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_job_sql(folder: str, job: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB and return the result."""
    return run_sql(folder, load_sql_statements()[job])


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    approx_cols = [
        field.name
        for field in expected.schema
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in expected.column_names if name not in approx_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        ), name
        if pa.types.is_list(expected_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if name in approx_cols:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_saved_embeddings(folder: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/saved_embeddings.parquet").to_pandas()


def join_saved_embeddings(df, folder: str) -> pd.DataFrame:
    """Join ``df`` to the saved embeddings on ``news_id`` and ``field``."""
    return as_pandas(df).merge(
        read_saved_embeddings(folder).drop(columns="ticker"),
        on=["news_id", "field"],
        validate="m:1",
    )


def matrix(column) -> np.ndarray:
    return np.stack(list(column)).astype(np.float64)


def compute_pairwise_distances(
    left: np.ndarray, right: np.ndarray | None = None
) -> np.ndarray:
    right = left if right is None else right
    return np.array([np.sqrt(((right - row) ** 2).sum(axis=1)) for row in left])


def compute_svd_scores(vectors: np.ndarray, count: int = 2) -> np.ndarray:
    """Compute PCA scores, choosing each component's sign so that its largest-magnitude score is positive."""
    centred = vectors - vectors.mean(axis=0)
    scores = centred @ np.linalg.svd(centred, full_matrices=False)[2][:count].T
    return scores * np.sign(scores[np.abs(scores).argmax(axis=0), range(count)])


def compute_trustworthiness(
    vectors: np.ndarray, layout: np.ndarray, k: int = 14
) -> float:
    """Score how well the layout preserves the k nearest neighbours: 1 if perfect, about 0.5 if random."""
    num_points = len(vectors)
    self_mask = np.diag(np.full(num_points, np.inf))
    true_ranks = (compute_pairwise_distances(vectors) + self_mask).argsort(
        axis=1, kind="stable"
    ).argsort(axis=1) + 1
    layout_neighbours = (compute_pairwise_distances(layout) + self_mask).argsort(
        axis=1, kind="stable"
    )[:, :k]
    penalty = np.maximum(
        np.take_along_axis(true_ranks, layout_neighbours, axis=1) - k, 0
    ).sum()
    return 1 - 2 * penalty / (num_points * k * (2 * num_points - 3 * k - 1))


def assert_converged_clusters(
    points, labels, count: int, ordered: bool = True
) -> np.ndarray:
    """Assert that no cluster is empty and each point is assigned to its nearest centroid. Return the centroids."""
    points, labels = np.asarray(points, float), np.asarray(labels, int)
    assert sorted(set(labels)) == list(range(count))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(count)]
    )
    distances = compute_pairwise_distances(centroids, points)
    assert (distances[labels, range(len(points))] <= distances.min(axis=0) + 1e-9).all()
    assert not ordered or (np.diff(centroids[:, 0]) >= -1e-12).all()
    return centroids


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }

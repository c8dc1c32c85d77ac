"""Large jobs must not keep more copies of their vectors on disk than they need."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from newsflow import runtime
from newsflow.operators import descent
from newsflow.operators.block_search import SearchConfig
from newsflow.operators.groups import Groups, grouped
from newsflow.operators.neighbours import index_points
from newsflow.operators.reduction import ReductionConfig, reduce_vectors
from newsflow.plans.inputs import read_vectors
from newsflow.sources import files
from newsflow.sources.csv import read_keyless_matrix
from tests.support import collect_sorted_rows


def generate_embedding_rows(count: int) -> list[tuple]:
    vectors = np.random.default_rng(0).normal(size=(count, 4)).tolist()
    return [(n, "X", "body", vector) for n, vector in enumerate(vectors)]


def test_latest_files_deletes_previous_table_after_next_write(spark):
    with runtime.latest_files(spark) as materialize:
        first_df = materialize(spark.range(5))
        second_df = materialize(first_df.selectExpr("id + 1 AS id"))
        assert not files.exists(spark, first_df.inputFiles()[0])
        assert collect_sorted_rows(second_df) == [(n,) for n in range(1, 6)]
    assert not files.exists(spark, second_df.inputFiles()[0])


def test_reducing_stored_vectors_gives_same_result_without_temp_copy(
    spark, tables, monkeypatch
):
    vectors_df = read_vectors(
        spark, tables(saved_embeddings=generate_embedding_rows(40))
    )
    config = ReductionConfig(with_umap=False)
    expected = collect_sorted_rows(reduce_vectors(vectors_df, ["field"], config))
    monkeypatch.delattr(runtime, "_as_parquet")
    assert (
        collect_sorted_rows(
            reduce_vectors(vectors_df, ["field"], config, is_stored=True)
        )
        == expected
    )


def test_csv_matrix_is_materialized_as_compressed_files(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text(
        "".join(f"{n}{',0.25' * 200}\n" for n in range(300))
    )
    matrix_df, _ = read_keyless_matrix(spark, str(tmp_path / "matrix.csv"))
    assert collect_sorted_rows(matrix_df) == [
        (n, [n, *[0.25] * 200]) for n in range(300)
    ]
    assert (
        0
        < sum(len(files.read_bytes(spark, path)) for path in matrix_df.inputFiles())
        < 300 * 200
    )


def test_index_build_needs_only_last_level_on_disk(spark, tables):
    points_df = read_vectors(
        spark, tables(saved_embeddings=generate_embedding_rows(200))
    ).withColumnRenamed("news_id", "id")
    with runtime.latest_files(spark) as materialize:
        index = index_points(
            points_df, ["field"], SearchConfig(k=3, probes=2), materialize
        )
        assert index.levels and not any(
            files.exists(spark, level.members.inputFiles()[0]) for level in index.levels
        )
        assert collect_sorted_rows(index.members, "id") == [(n,) for n in range(200)]


def test_deduplicated_vectors_are_written_in_batches_and_join_without_reshuffle(
    spark, small_blocks, out_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "_WAVE_BLOCKS", 0)
    input_df = spark.range(400).selectExpr(
        "0 AS family", "id", "id % 150 AS story", "array(float(id % 150)) AS embedding"
    )
    points_df, _ = descent.distinct_points(
        input_df, Groups.of(input_df, ["family"], "id"), out_dir
    )
    assert collect_sorted_rows(points_df, "id", "copies", "embedding") == [
        (n, 2 + (n < 100), [n]) for n in range(150)
    ]
    assert len(list(Path(out_dir).glob("*/*.parquet"))) > 2 * runtime.task_count(spark)
    joined_df = points_df.join(
        input_df.select("family", "id").checkpoint().hint("shuffle_hash"),
        ["family", "id"],
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 1
    )


def test_nn_descent_limits_vectors_shuffled_per_batch(spark, tables, monkeypatch):
    shuffled_counts = []

    def grouped_spy(df, *args):
        if "embedding" not in df.columns:
            raise TimeoutError
        shuffled_counts.append(df.count())
        return grouped(df.limit(0), *args)

    points_df = read_vectors(
        spark, tables(saved_embeddings=generate_embedding_rows(300))
    )
    points_df = points_df.selectExpr(
        "field", "news_id AS id", "1L AS copies", "embedding"
    )
    monkeypatch.setattr(runtime, "_WAVE_BLOCKS", 0)
    monkeypatch.setattr(descent, "grouped", grouped_spy)
    with pytest.raises(TimeoutError):
        descent.run_nn_descent(
            points_df,
            Groups.of(points_df, ["field"], "id"),
            5,
            descent.NNDescentConfig(visits=1),
        )
    assert (
        sum(shuffled_counts) == 300
        and len(shuffled_counts) == 3
        and max(shuffled_counts) < 240
    )

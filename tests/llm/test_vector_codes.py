import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm import jobs
from newsflow.llm.vector_codes import (
    QuantisationConfig,
    compress_vectors,
    decompress_vectors,
    nearest_entries,
    pivot_distances,
)
from tests.llm.support import table
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
SMALL_QUANTISATION = QuantisationConfig(parts=2, entries=5)


def compute_reference_codes(
    vectors: list, config: QuantisationConfig = QuantisationConfig()
) -> tuple[np.ndarray, ...]:
    """Return product quantisation codes, errors and codebooks for vectors sorted by id, using exhaustive search."""
    quantised = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(
        np.int64
    )
    subspace_results = []
    for subvectors in np.split(quantised, config.parts, axis=1):
        centroids = subvectors[: config.entries].copy()
        for iteration in range(config.rounds + 1):
            squared_distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            for cluster_id in set(assignments) if iteration < config.rounds else ():
                centroids[cluster_id] = (
                    subvectors[assignments == cluster_id].sum(axis=0)
                    // (assignments == cluster_id).sum()
                )
        subspace_results.append((assignments, squared_distances.min(axis=1), centroids))
    codes, errors, codebooks = map(np.array, zip(*subspace_results))
    return codes.T.astype(np.uint8), errors.sum(axis=0), codebooks


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.sampled_from([2, 50, 10**8]),
    st.sampled_from([0, 10**8]),
)
def test_pruned_search_is_exact_despite_ties_and_rounding(
    seed, num_dims, max_magnitude, pivot_offset
):
    points, centroids, pivots = np.split(
        np.random.default_rng(seed).integers(
            -max_magnitude, max_magnitude, (233, num_dims)
        ),
        [200, 230],
    )
    pivots += pivot_offset
    nearest = nearest_entries(
        points, pivot_distances(points, pivots), pivots, centroids
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest.entry == squared_distances.argmin(axis=1)).all() and (
        nearest.square == squared_distances.min(axis=1)
    ).all()


def test_pivot_bounds_prune_most_distance_computations():
    points = np.random.default_rng(0).normal(0, 32, (5000, 4)).astype(np.int64)
    pivots = 100 * np.eye(4, dtype=np.int64)
    assert (
        nearest_entries(
            points, pivot_distances(points, pivots), pivots, points[:64]
        ).evaluated.mean()
        < 8
    )


def test_compression_handles_edge_case_rows(spark):
    valid_vectors = np.round(np.random.default_rng(1).normal(size=(60, 4)), 1)
    valid_vectors[1:30:2] = valid_vectors[0]
    ids = [-5, -5, *range(57), None]
    invalid_vectors = [
        None,
        [1.0, None, 0.0, 0.0],
        [float("nan")] * 4,
        [0.0, 0.0, 0.0, float("inf")],
        [-float("inf")] * 4,
    ]
    wrong_dimension_rows = [(-20, [], 0), (-19, [1.0] * 3, 0), (-18, [1.0] * 6, 0)]
    rows = [
        *zip(ids, valid_vectors.tolist(), range(60)),
        *((-10, vector, 0) for vector in invalid_vectors),
        *wrong_dimension_rows,
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'old' AS Code", "'mine' AS row", "'mine' AS `levels.x`"
    )

    encoded_df, codebooks = compress_vectors(vectors_df, SMALL_QUANTISATION)
    codes, errors, expected_codebooks = compute_reference_codes(
        valid_vectors, SMALL_QUANTISATION
    )
    assert (
        encoded_df.columns == ["vec_id", "label", "row", "levels.x", "code", "error"]
        and (codebooks == expected_codebooks).all()
    )
    assert collect_sorted_rows(encoded_df, "vec_id", "code", "error") == [
        *((vec_id, None, None) for vec_id, *_ in wrong_dimension_rows),
        *zip(ids, map(bytes, codes), errors),
    ]


def test_round_trip_is_within_half_step_with_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.1, -0.2, 0.3, 0.4], 0), (2, [0.5, 0.6, -0.7, 0.8], 0), (3, [0.5], 0)]
    decoded = collect_sorted_rows(
        decompress_vectors(
            *compress_vectors(table(spark, rows, VECTORS_SCHEMA), SMALL_QUANTISATION),
            SMALL_QUANTISATION,
        )
    )
    np.testing.assert_allclose(
        [row[-1] for row in decoded[:2]], [row[1] for row in rows[:2]], atol=0.5 / 256
    )
    assert [row[3] for row in decoded] == [0, 0, None] and decoded[2][-1] is None


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]], ids=["no_rows", "no_vectors"])
def test_empty_or_null_input_returns_no_codes(spark, rows):
    encoded_df, codebooks = compress_vectors(table(spark, rows, VECTORS_SCHEMA))
    assert encoded_df.collect() == [] and codebooks.size == 0


def test_rejects_components_whose_error_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(
            table(spark, [(1, [1e30, 0.0], 0)], VECTORS_SCHEMA), SMALL_QUANTISATION
        )


def test_job_matches_exhaustive_search_and_groups_null_labels(
    spark, no_broadcasts, data_dir, tmp_path
):
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    embeddings_df.replace(3, None, ["label"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pandas()
    codes, errors, codebooks = compute_reference_codes(list(rows["embedding"]))
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.ravel().tolist()).encode()
    ).hexdigest()
    assert collect_sorted_rows(jobs.vector_codes(spark, str(tmp_path))) == [
        (
            vec_id,
            code.tobytes().hex(),
            error,
            errors[rows["label"] == label].sum(),
            digest,
        )
        for vec_id, label, code, error in zip(
            rows["vec_id"], rows["label"], codes, errors
        )
    ]

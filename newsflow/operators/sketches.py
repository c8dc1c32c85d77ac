"""Quantised vector sketches that give a lower bound on the distance between vectors.

A sketch stores a vector's scores on its group's top principal axes, quantised to one byte each, along with the residual
norm and the quantisation error. The distance between two vectors is at least the distance between their sketches
minus both quantisation errors. At 384 dimensions, a sketch is just over a fifth of the size of the vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsflow.arrays import squared_norms, to_matrix
from newsflow.operators.block_search import (
    SearchConfig,
    VectorBlock,
    iter_candidate_masks,
)
from newsflow.operators.groups import (
    Columns,
    Groups,
    build_output_columns,
    output_schema,
)
from newsflow.operators.pca import fit_pca
from newsflow.runtime import materialize

# Near neighbours differ about equally along all axes, so a sketch with fewer axes prunes too few candidates.
_AXES_FRACTION = 0.75
_MAX_AXES = 288
# Number of axes that share a quantisation scale. The leading axes have much larger scores than the later ones.
_AXES_PER_SCALE = 32
_MAX_QUANTISED_VALUE = 127


def fit_axes(vectors: DataFrame, groups: Groups) -> DataFrame:
    """Fit and materialize the principal axes used to sketch each group's vectors and all queries against them."""
    return materialize(fit_pca(vectors, groups, _MAX_AXES))


def with_sketches(vectors: DataFrame, groups: Groups, axes: DataFrame) -> DataFrame:
    """Add the ``sketch`` of each ``embedding``, or null if its group has no fitted axes."""

    def sketch_block(block: pa.Table, model: pa.Table | None) -> Columns:
        if model is None:
            return build_output_columns(block, sketch=pa.nulls(len(block)))
        centred = to_matrix(block["embedding"]) - to_matrix(model["mean"])
        return build_output_columns(
            block, sketch=sketch(centred, to_matrix(model["components"][0].values))
        )

    return groups.map(
        vectors,
        axes,
        sketch_block,
        output_schema(vectors, vectors.columns, "sketch binary"),
    )


def sketch(centred: np.ndarray, axes: np.ndarray) -> pa.Array:
    """Encode centred vectors as sketches on the leading orthonormal ``axes``, about three per four dimensions."""
    n_scales = min(
        math.ceil(_AXES_FRACTION * centred.shape[1] / _AXES_PER_SCALE),
        len(axes) // _AXES_PER_SCALE,
    )
    axes = axes[: n_scales * _AXES_PER_SCALE]
    records = np.empty(len(centred), _sketch_dtype(n_scales))
    scores = centred @ axes.T
    residual_norms = np.sqrt(squared_norms(centred - scores @ axes))
    subvectors = scores.reshape(records["codes"].shape)
    records["steps"] = np.maximum(
        np.abs(subvectors).max(axis=2) / _MAX_QUANTISED_VALUE, np.finfo(np.float32).tiny
    )
    records["codes"], records["rest"] = (
        np.rint(subvectors / records["steps"][:, :, None]),
        residual_norms,
    )
    records["error"] = np.sqrt(
        squared_norms(_dequantise(records) - np.column_stack([scores, residual_norms]))
    )
    return pa.Array.from_buffers(
        pa.binary(records.itemsize),
        len(records),
        [None, pa.py_buffer(records.tobytes())],
    )


def decode_sketches(
    sketches: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dequantised sketch vectors and their quantisation errors."""
    encoded = to_matrix(sketches.cast(pa.binary()))
    records = encoded.view(
        _sketch_dtype(encoded[0].nbytes // (_AXES_PER_SCALE + 4))
    ).ravel()
    return _dequantise(records), records["error"]


def prune_candidates(
    queries: pa.Table, candidates: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the queries and candidates that may match within the query's ``reach``, excluding self-matches."""
    (query_points, query_errors), (candidate_points, candidate_errors) = (
        decode_sketches(queries["sketch"]),
        decode_sketches(candidates["sketch"]),
    )
    query_block, candidate_block = VectorBlock.of_blocks(
        queries, query_points, candidates, candidate_points
    )
    radii = queries["reach"].to_numpy() + query_errors + candidate_errors.max()
    query_mask = np.zeros(len(queries), bool)
    candidate_mask = np.zeros(len(candidates), bool)
    for query_slice, pair_mask in iter_candidate_masks(
        query_block, candidate_block, radii, SearchConfig(radius=np.inf, lag=search.lag)
    ):
        query_mask[query_slice] = pair_mask.any(axis=1)
        candidate_mask |= pair_mask.any(axis=0)
    return query_mask, candidate_mask


def _sketch_dtype(n_scales: int) -> np.dtype:
    codes_field = ("codes", np.int8, (n_scales, _AXES_PER_SCALE))
    return np.dtype(
        [
            codes_field,
            ("steps", np.float32, (n_scales,)),
            ("rest", np.float32),
            ("error", np.float32),
        ]
    )


def _dequantise(records: np.ndarray) -> np.ndarray:
    scores = (records["codes"] * records["steps"][:, :, None]).reshape(len(records), -1)
    return np.column_stack([scores, records["rest"]])

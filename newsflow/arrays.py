"""Arrow/NumPy vector conversions for use inside tasks, and numeric helpers shared by several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsflow.functions.vectors import MIN_NORM


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column, or the output of :func:`to_binary_vectors`, to a matrix with one row per vector."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    is_binary = pa.types.is_binary(vectors.type) or pa.types.is_large_binary(
        vectors.type
    )
    widths = pc.min_max(
        pc.binary_length(vectors) if is_binary else pc.list_value_length(vectors)
    ).as_py()
    if vectors.null_count or widths["min"] != widths["max"]:
        raise ValueError(
            "Vectors that are fitted or compared together must be non-null and equally long."
        )
    if not is_binary:
        return (
            pc.list_flatten(vectors)
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), widths["max"])
        )
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    fixed_width = combined.cast(pa.binary(widths["max"]))
    data = fixed_width.buffers()[1].slice(
        fixed_width.offset * widths["max"], len(fixed_width) * widths["max"]
    )
    return np.frombuffer(data, np.float32).reshape(len(fixed_width), -1)


def to_binary_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize the rows of a float32 matrix to a binary column in which equal vectors have identical bytes."""
    data = np.ascontiguousarray(matrix + 0.0, np.float32)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def to_list_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    return to_list_array(np.full(*matrix.shape), matrix.ravel())


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(sizes, dtype=np.int32, include_initial=True), values
    )


def positions_within_groups(labels: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``labels`` must be sorted ascending."""
    return np.arange(len(labels)) - np.searchsorted(labels, labels)


def argsort_within_groups(
    labels: np.ndarray, values: np.ndarray, *tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the indices that sort by zero-based ``labels``, then ``values``, then each of ``tiebreakers``.

    Unlike ``np.lexsort``, this applies the tiebreakers only to the few rows that are tied.
    """
    order = values.argsort()
    order = order[
        labels[order]
        .astype(np.min_scalar_type(labels.max(initial=0)))
        .argsort(kind="stable")
    ]
    if tiebreakers:
        sorted_values = values[order]
        ties_previous = (np.diff(labels[order], prepend=-1) == 0) & ~(
            sorted_values > np.roll(sorted_values, 1)
        )
        is_tied = ties_previous | np.roll(ties_previous, -1)
        tied_rows = order[is_tied]
        order[is_tied] = tied_rows[
            np.lexsort([key[tied_rows] for key in (*tiebreakers[::-1], values, labels)])
        ]
    return order


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the rows of a matrix, returning ``(indices, inverse)``.

    ``matrix[indices]`` holds the distinct rows, and ``matrix[indices][inverse]`` reconstructs ``matrix``.
    The order of the distinct rows depends only on their values, not on the input order.
    """
    without_negative_zero = np.ascontiguousarray(matrix + 0.0)
    row_bytes = without_negative_zero.view(
        f"V{matrix.shape[1] * matrix.itemsize}"
    ).ravel()
    _, indices, inverse = np.unique(row_bytes, return_index=True, return_inverse=True)
    return indices, inverse


def distinct_rows_stable(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows like :func:`distinct_rows`, but order them by first occurrence."""
    indices, inverse = distinct_rows(matrix)
    order = indices.argsort()
    return indices[order], order.argsort()[inverse]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows of ``left`` and ``right``. Fast, but imprecise near zero."""
    return np.maximum(
        squared_norms(left)[:, None] - 2 * (left @ right.T) + squared_norms(right), 0
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / np.maximum(np.sqrt(squared_norms(matrix)), MIN_NORM)[:, None]

"""Double-precision vector arithmetic on array columns. Columns are passed by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, try_divide, xxhash64

ENCODING_TYPE = "struct<n_tokens: int, embedding: array<float>>"

# Lower bounds on divisors, so that an empty text pools to zeros and a zero vector normalizes to zero.
MIN_TOKEN_COUNT = 1e-9
MIN_NORM = 1e-12


def xy_select_exprs(coords_col: str) -> list[str]:
    """Return SQL expressions selecting the first two array elements as ``{coords_col}0`` and ``{coords_col}1``."""
    return [f"get({coords_col}, {axis}) AS {coords_col}{axis}" for axis in (0, 1)]


def dot(left_col: str, right_col: str) -> Column:
    """Return the dot product of two vectors."""
    return expr(
        f"aggregate(zip_with({left_col}, {right_col}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    )


def norm(vector_col: str) -> Column:
    """Return the L2 norm of a vector."""
    return expr(
        f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x))"
    )


def cosine(left_col: str, right_col: str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is a zero vector."""
    return try_divide(dot(left_col, right_col), norm(left_col) * norm(right_col))


def unit_vector(vector_col: str, norm_col: str) -> Column:
    """L2-normalize a vector. ``norm_col`` holds its precomputed :func:`norm`, so the norm is evaluated only once."""
    return expr(f"transform({vector_col}, x -> x / greatest({norm_col}, {MIN_NORM}))")


def mean_pool(token_vectors_col: str, mask_col: str, dim: int) -> Column:
    """Average the token vectors whose mask is 1, or return ``dim`` zeros if there are none."""
    return expr(
        f"""aggregate(
                zip_with({token_vectors_col}, {mask_col}, (vector, weight) -> struct(vector, weight)),
                named_struct('total', array_repeat(0D, {dim}), 'weight', 0D),
                (pool, token) -> named_struct(
                    'total', zip_with(pool.total, token.vector, (x, y) -> x + double(y) * token.weight),
                    'weight', pool.weight + token.weight),
                pool -> transform(pool.total, x -> x / greatest(pool.weight, {MIN_TOKEN_COUNT})))"""
    )


def vector_digest(vector_col: str) -> Column:
    """Return a 128-bit hash of a vector for use as a grouping or join key."""
    return concat_ws(
        ":", *(F.hex(xxhash64(lit(seed), vector_col)) for seed in range(2))
    )

"""Vector compression by product quantisation, using integer arithmetic for exactly reproducible results.

Each vector is split into subvectors, and each subvector is replaced by the nearest entry in its subspace's codebook.
Nearest-neighbour search uses LAESA (Micó, Oncina and Vidal, 1994). Distances from each subvector to a few fixed
pivots are computed once and stored. In each iteration, the pivot-to-entry distances then give a lower bound on every
subvector-to-entry distance. Entries are evaluated in order of lower bound until the next bound exceeds the best
distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, desc, expr, size

from newsflow.arrays import squared_norms, to_matrix, to_list_vectors
from newsflow.llm.batches import binary_to_numpy, to_binary_array
from newsflow.llm.rows import unwrap_row
from newsflow.runtime import materialize, ship_package

_NUM_PIVOTS = 4
# Pivot distances are stored as float32, so lower bounds need this tolerance, relative to the largest distance.
_ROUNDING_TOLERANCE = 4 * np.finfo(np.float32).eps
# Spark orders NaN above infinity, so checking the min and max catches all non-finite values.
_IS_VALID_EMBEDDING = (
    "coalesce(size(array_compact(embedding)) = size(embedding), false) AND embedding IS NOT NULL AND "
    "coalesce(array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf'), true)"
)


@dataclass(frozen=True)
class QuantisationConfig:
    """Product quantisation settings.

    A component ``x`` is quantised to ``floor(scale * x)``. Each of the ``parts`` subspaces has a codebook of size
    ``entries``.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "There must be at least one part, and a codebook's entries must be numbered by one byte."
            )


class CompressionResult(NamedTuple):
    """The encoded rows and the integer ``codebooks``, indexed by subspace, entry and dimension."""

    codes: DataFrame
    codebooks: np.ndarray


class NearestEntries(NamedTuple):
    """Per-point search results: nearest ``entry``, squared distance (``square``) and number of entries ``evaluated``."""

    entry: np.ndarray
    square: np.ndarray
    evaluated: np.ndarray


def compress_vectors(
    vectors: DataFrame, config: QuantisationConfig = QuantisationConfig()
) -> CompressionResult:
    """Replace ``embedding`` in ``vectors(vec_id, embedding, ...)`` with ``code`` (one byte per subvector) and ``error``.

    Codebooks are initialised from the vectors with the smallest ids, nulls last. Each k-means iteration assigns every
    subvector to its nearest entry, breaking ties by lowest index, and updates each used entry to the floored mean of
    its subvectors. ``error`` is the squared distance to the final entries, in scaled units.

    Rows whose vector is null or contains null or non-finite values are dropped. Codebooks are trained on the most
    common dimension divisible by ``config.parts``; rows with other dimensions are kept with null outputs. Rows are not
    deduplicated, existing ``code`` and ``error`` columns are overwritten, and empty input produces no rows and empty
    codebooks. Raises an exception if components are large enough for ``error`` to overflow 64 bits.
    """
    ship_package(vectors.sparkSession)
    valid_df = vectors.filter(_IS_VALID_EMBEDDING).selectExpr(
        "struct(* EXCEPT (embedding)) AS row", "vec_id", "embedding"
    )
    dim_counts_df = valid_df.groupBy(expr("size(embedding) AS width")).count()
    is_divisible = expr(f"width > 0 AND width % {config.parts:d} = 0")
    top_dims = (
        dim_counts_df.select("width", is_divisible.alias("fits"))
        .orderBy(desc("fits"), desc("count"), "width")
        .take(2)
    )
    null_code_exprs = ("row", "binary(NULL) AS code", "bigint(NULL) AS error")
    if not (top_dims and top_dims[0]["fits"]):
        return CompressionResult(
            unwrap_row(valid_df.selectExpr(*null_code_exprs), "code", "error"),
            np.empty((config.parts, 0, 0), int),
        )

    is_encodable = size("embedding") == top_dims[0]["width"]
    seeds_df = (
        valid_df.filter(is_encodable)
        .orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
    )
    codebooks = _quantise(
        np.array([row[0] for row in seeds_df.select("embedding").collect()]), config
    ).swapaxes(0, 1)
    pivots = np.stack([_select_pivots(codebook) for codebook in codebooks])

    quantised_df = materialize(
        _with_pivot_distances(valid_df.filter(is_encodable), pivots, config)
    )
    for _ in range(config.rounds):
        codebooks = _update_codebooks(quantised_df, pivots, codebooks)
    encoded_df = _encode_vectors(quantised_df, pivots, codebooks)
    if len(top_dims) > 1:
        encoded_df = encoded_df.union(
            valid_df.filter(~is_encodable).selectExpr(*null_code_exprs)
        )
    return CompressionResult(unwrap_row(encoded_df, "code", "error"), codebooks)


def decompress_vectors(
    codes: DataFrame,
    codebooks: np.ndarray,
    config: QuantisationConfig = QuantisationConfig(),
) -> DataFrame:
    """Add an ``embedding`` reconstructed from each non-null ``code``, using the midpoint of each quantisation step."""

    @arrow_udf("array<float>")
    def decode(column: pa.Array) -> pa.Array:
        entry_ids = binary_to_numpy(column.drop_null())[0].reshape(-1, len(codebooks))
        levels = codebooks[np.arange(len(codebooks)), entry_ids].reshape(
            len(entry_ids), codebooks[:, :1].size
        )
        is_null = column.is_null().to_numpy(zero_copy_only=False)
        decoded = to_list_vectors(((levels + 0.5) / config.scale).astype(np.float32))
        return decoded.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    ship_package(codes.sparkSession)
    return codes.withColumn("embedding", decode("code"))


def nearest_entries(
    points: np.ndarray,
    point_pivot_dists: np.ndarray,
    pivots: np.ndarray,
    entries: np.ndarray,
) -> NearestEntries:
    """Find each integer point's nearest entry with LAESA, given its pivot distances. Ties go to the lowest index."""
    entry_pivot_dists = pivot_distances(entries, pivots)
    lower_bounds, diffs = np.zeros((2, len(points), len(entries)), np.float32)
    for point_dists, entry_dists in zip(point_pivot_dists.T, entry_pivot_dists.T):
        np.maximum(
            lower_bounds,
            np.abs(
                np.subtract(point_dists[:, None], entry_dists.copy(), out=diffs),
                out=diffs,
            ),
            out=lower_bounds,
        )
    tolerance = _ROUNDING_TOLERANCE * (
        point_pivot_dists.max(initial=0) + entry_pivot_dists.max()
    )

    nearest = NearestEntries(*np.zeros((3, len(points)), np.int64))
    nearest.square[:] = np.iinfo(np.int64).max
    active = np.arange(len(points))
    candidates = lower_bounds.argmin(axis=1)
    while len(active):
        sq_dists = squared_norms(
            points.take(active, axis=0) - entries.take(candidates, axis=0)
        )
        is_better = (sq_dists < nearest.square[active]) | (
            (sq_dists == nearest.square[active]) & (candidates < nearest.entry[active])
        )
        nearest.entry[active[is_better]], nearest.square[active[is_better]] = (
            candidates[is_better],
            sq_dists[is_better],
        )
        nearest.evaluated[active] += 1
        lower_bounds[active, candidates] = np.inf
        candidates = lower_bounds.take(active, axis=0).argmin(axis=1)
        can_improve = (
            lower_bounds[active, candidates]
            <= np.sqrt(nearest.square[active]) + tolerance
        )
        active = active[can_improve]
        candidates = candidates[can_improve]
    return nearest


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot as float32."""
    return np.sqrt(
        np.stack([squared_norms(points - pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


def _quantise(vectors: np.ndarray, config: QuantisationConfig) -> np.ndarray:
    """Quantise vectors to an integer array indexed by row, subspace and dimension."""
    levels = np.floor(vectors.astype(np.float64) * config.scale)
    if (
        vectors.shape[1] * (2 * float(np.abs(levels).max())) ** 2
        >= np.iinfo(np.int64).max
    ):
        raise ValueError(
            f"A component is too large to be coded at the scale {config.scale}."
        )
    return levels.astype(np.int64).reshape(len(vectors), config.parts, -1)


def _select_pivots(entries: np.ndarray) -> np.ndarray:
    """Select pivots by farthest-first traversal from the mean, since outlying pivots give the tightest bounds."""
    pivots = []
    min_sq_dists = squared_norms(entries - entries.mean(axis=0))
    for _ in range(_NUM_PIVOTS):
        pivots.append(entries[min_sq_dists.argmax()])
        min_sq_dists = np.minimum(min_sq_dists, squared_norms(entries - pivots[-1]))
    return np.stack(pivots)


def _with_pivot_distances(
    rows: DataFrame, pivots: np.ndarray, config: QuantisationConfig
) -> DataFrame:
    @arrow_udf("levels binary, to_pivots binary")
    def prepare_vectors(embeddings: pa.Array) -> pa.Array:
        levels = _quantise(to_matrix(embeddings), config)
        distances = np.stack(
            [
                pivot_distances(*subspace)
                for subspace in zip(levels.swapaxes(0, 1), pivots)
            ],
            axis=1,
        )
        columns = [_pack_rows(levels.astype(np.int32)), _pack_rows(distances)]
        return pa.StructArray.from_arrays(columns, ["levels", "to_pivots"])

    return rows.select("row", prepare_vectors("embedding").alias("prepared")).select(
        "row", "prepared.*"
    )


def _assign_entries(
    levels: pa.Array,
    point_pivot_dists: pa.Array,
    pivots: np.ndarray,
    codebooks: np.ndarray,
) -> Iterator[tuple[np.ndarray, NearestEntries]]:
    """Yield a batch's subvectors and their nearest codebook entries, one subspace at a time."""
    points, distances = (
        binary_to_numpy(column)[0]
        .view(dtype)
        .reshape(len(column), len(codebooks), -1)
        .swapaxes(0, 1)
        for column, dtype in ((levels, np.int32), (point_pivot_dists, np.float32))
    )
    for subvectors, *search_args in zip(
        points.astype(np.int64, order="C"), distances, pivots, codebooks
    ):
        yield subvectors, nearest_entries(subvectors, *search_args)


def _update_codebooks(
    quantised_df: DataFrame, pivots: np.ndarray, codebooks: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration. For each entry, tasks emit partial component sums followed by an assignment count."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for subspace_sums, (points, nearest) in zip(
                sums, _assign_entries(*batch.columns, pivots, codebooks)
            ):
                subspace_sums[:, -1] += np.bincount(
                    nearest.entry, minlength=len(subspace_sums)
                )
                for dim, values in enumerate(points.T):
                    np.add.at(subspace_sums[:, dim], nearest.entry, values)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums_df = quantised_df.select("levels", "to_pivots").mapInArrow(
        compute_partial_sums, "cell bigint, total bigint"
    )
    totals = np.zeros(shape, object)
    for flat_index, total in (
        partial_sums_df.groupBy("cell")
        .agg(expr("sum(CAST(total AS decimal(28, 0)))"))
        .collect()
    ):
        totals.flat[flat_index] = int(total)
    counts = totals[:, :, -1:]
    return np.where(
        counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks
    ).astype(np.int64)


def _encode_vectors(
    quantised_df: DataFrame, pivots: np.ndarray, codebooks: np.ndarray
) -> DataFrame:
    @arrow_udf("code binary, error bigint")
    def encode(levels: pa.Array, point_pivot_dists: pa.Array) -> pa.Array:
        assignments = [
            nearest
            for _, nearest in _assign_entries(
                levels, point_pivot_dists, pivots, codebooks
            )
        ]
        code = _pack_rows(
            np.stack([assignment.entry for assignment in assignments], axis=1).astype(
                np.uint8
            )
        )
        return pa.StructArray.from_arrays(
            [code, sum(assignment.square for assignment in assignments)],
            ["code", "error"],
        )

    return quantised_df.select(
        "row", encode("levels", "to_pivots").alias("found")
    ).select("row", "found.*")


def _pack_rows(values: np.ndarray) -> pa.Array:
    return to_binary_array(values.ravel(), np.arange(len(values) + 1) * values[0].size)

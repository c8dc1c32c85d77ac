"""k-means, fitted separately for any number of groups, in a few passes over the data.

One Spark job per Lloyd iteration would scan the data up to 300 times. Instead, each pass compresses each group
into a bounded, weighted sketch, and the iterations run on that:

1. Seeding uses k-means|| (Bahmani et al., VLDB 2012). It starts from a few rows sampled by a hash of their ids.
   Each further pass samples more from all rows, in proportion to their squared distance from the existing candidates,
   so rare but distant topics are found. A final pass aggregates the rows nearest to each candidate, and the best of
   several fits to those aggregates gives the initial centres.
2. Later passes keep the points nearest to a cluster boundary unchanged and aggregate the others per cluster.
   While the centres have moved less than half the smallest margin of an aggregated point, no such point can have
   changed clusters. Within that bound, the iterations are exactly those of Lloyd's algorithm on all rows.

Partitioning therefore affects only the number of passes, not the result. If a whole group fits in the sample from
the first pass, all remaining passes run on that in-memory copy.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from newsflow.arrays import (
    distinct_rows,
    distinct_rows_stable,
    squared_distances,
    squared_norms,
    to_matrix,
)
from newsflow.operators.groups import (
    Columns,
    Groups,
    Summary,
    build_output_columns,
    resolve_group_setting,
    output_schema,
)
from newsflow.session import get_block_rows

MAX_ITERATIONS = 300

_N_INIT = 4
# A fit has also converged when no centre moves by more than this fraction of the points' spread.
_TOLERANCE = 1e-4
# Size limits for the first-pass sample, in rows and in total values (rows times dimensions).
_SAMPLE_ROWS = 16_384
_SAMPLE_VALUES = 1 << 20
# Candidates per cluster: the initial uniform sample, and the distance-weighted sample of each seeding round.
_FIRST_CANDIDATES, _FURTHER_CANDIDATES = 32, 8
_SEEDING_ROUNDS = 2
_FIT_STATE_SCHEMA = "centres array<array<double>>, seeding int, tolerance double, iterations int, settled boolean"


def fit_kmeans(
    points: DataFrame, groups: Groups, column: str, n_clusters: int | str, seed: int = 0
) -> DataFrame:
    """Fit k-means and return one row per group with its ``centres``, sorted by their coordinates.

    A group with fewer than ``n_clusters`` distinct points gets one centre per distinct point.
    """
    block_size = get_block_rows(points.sparkSession)

    def summarise(block: pa.Table, model: pa.Table | None) -> Summary:
        coordinates = to_matrix(block[column]).astype(np.float64)
        draws = block["draw"].to_numpy()
        k = resolve_group_setting(n_clusters, block)
        if model is None:
            return _SampleSummary(coordinates, draws, len(block), k, seed).thinned()
        centres, *other_fields = (model[name][0].as_py() for name in _FitState._fields)
        state = _FitState(np.array(centres), *other_fields)
        if state.seeding:
            return _SeedingSummary.of(coordinates, draws, state, k, seed)
        capacity = max(
            min(2 * block_size, 128 * block_size // coordinates.shape[1]), 16 * k
        )
        return _SketchSummary(
            coordinates, np.ones(len(block)), capacity, state
        ).condensed()

    points = points.select(
        *groups.keys, groups.row_id, column, random_draw_column(groups.row_id, seed)
    )
    return groups.iterate(points, summarise, _FIT_STATE_SCHEMA).select(
        *groups.keys, "centres"
    )


def random_draw_column(row_id: str, seed: int) -> Column:
    """Return the ``draw`` column, a deterministic pseudorandom value per row used for seeding."""
    return xxhash64(row_id, lit(seed)).alias("draw")


def assign_clusters(
    points: DataFrame, groups: Groups, models: DataFrame, column: str
) -> DataFrame:
    """Add the nearest ``cluster`` (ties go to the lower index), its ``centre`` and the ``distance`` to that centre.

    ``next_distance`` is the distance to the second-nearest centre, if there is one.
    """
    sq_distance_expr = f"aggregate(zip_with({column}, centre, (x, y) -> (x - y) * (x - y)), 0D, (total, x) -> total + x)"
    ranking_expr = f"sort_array(transform(centres, (centre, cluster) -> struct(sqrt({sq_distance_expr}) AS distance, cluster)))"
    ranked = groups.attach(points, models, "left").selectExpr(
        "*", f"{ranking_expr} AS ranking"
    )
    return ranked.selectExpr(
        *points.columns,
        "ranking[0].cluster AS cluster",
        "centres[ranking[0].cluster] AS centre",
        "ranking[0].distance AS distance",
        "get(ranking, 1).distance AS next_distance",
    )


def assign_embeddings(
    vectors: DataFrame, groups: Groups, models: DataFrame
) -> DataFrame:
    """Replace ``embedding`` with its ``cluster`` and ``distance``.

    Uses NumPy, which is faster than Spark's array functions for high-dimensional vectors.
    """

    def assign_block(block: pa.Table, model: pa.Table) -> Columns:
        coordinates = to_matrix(block["embedding"])
        sq_distances = np.stack(
            [
                squared_norms(coordinates - centre)
                for centre in to_matrix(model["centres"][0].values)
            ]
        )
        return build_output_columns(
            block,
            cluster=sq_distances.argmin(axis=0),
            distance=np.sqrt(sq_distances.min(axis=0)),
        )

    schema = output_schema(
        vectors, vectors.drop("embedding").columns, "cluster int, distance double"
    )
    return groups.map(vectors, models, assign_block, schema)


def cluster(
    points: DataFrame, groups: Groups, column: str, n_clusters: int | str, seed: int = 0
) -> DataFrame:
    """Run :func:`fit_kmeans` and :func:`assign_clusters` on the same points."""
    return assign_clusters(
        points, groups, fit_kmeans(points, groups, column, n_clusters, seed), column
    )


def cluster_block(
    points: np.ndarray, draws: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Return each point's cluster index, as in :func:`cluster`, for a group that fits in one block."""
    order = draws.argsort()
    centres = (
        _SampleSummary(points[order], draws[order], len(points), n_clusters, seed)
        .progress()
        .centres
    )
    return np.argmin([squared_norms(points - centre) for centre in centres], axis=0)


def fit_block_centres(
    points: np.ndarray,
    weights: np.ndarray,
    n_clusters: int,
    seed: int,
    starts: int = _N_INIT,
    iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres and labels of the lowest-inertia k-means++ run on distinct, weighted points."""
    rng = np.random.default_rng(seed)
    n_centres = min(n_clusters, len(points))
    fits = [
        _run_lloyd(
            points,
            weights,
            _init_kmeans_plus_plus(points, weights, n_centres, rng),
            iterations,
        )
        for _ in range(starts)
    ]
    return _sort_clusters(
        *min(fits, key=lambda fit: weights @ squared_norms(points - fit[0][fit[1]]))
    )


class _FitState(NamedTuple):
    """The state of a fit between passes. While ``seeding`` passes remain, ``centres`` holds the candidates."""

    centres: np.ndarray
    seeding: int = 0
    tolerance: float = 0.0
    iterations: int = 0
    settled: bool = False

    def advanced(
        self, points: np.ndarray, weights: np.ndarray, margin: float
    ) -> _FitState:
        """Iterate until convergence, the iteration limit, or a centre is ``margin / 2`` from its current position."""
        centres, _, tolerance, iterations, converged = self
        while not converged:
            previous, (centres, _) = centres, _run_lloyd(points, weights, centres, 1)
            iterations += 1
            converged = (
                bool(squared_norms(centres - previous).max() <= tolerance**2)
                or iterations == MAX_ITERATIONS
            )
            if 4 * squared_norms(centres - self.centres).max() >= margin**2:
                break
        centres = centres[np.lexsort(centres.T[::-1])] if converged else centres
        return _FitState(centres, 0, tolerance, iterations, converged)

    def columns(self) -> Columns:
        return self._replace(centres=self.centres.tolist())._asdict()


@dataclass(frozen=True)
class _SampleSummary:
    points: np.ndarray
    draws: np.ndarray
    rows_seen: int
    n_clusters: int
    seed: int

    def thinned(self) -> _SampleSummary:
        """Downsample to the rows with the lowest draws, plus enough distinct points to initialize every cluster."""
        order = self.draws.argsort()
        sample_size = max(
            min(_SAMPLE_ROWS, _SAMPLE_VALUES // self.points.shape[1]),
            16 * self.n_clusters,
        )
        if len(order) > sample_size:
            order = order[
                np.union1d(
                    np.arange(sample_size),
                    distinct_rows_stable(self.points[order])[0][: self.n_clusters],
                )
            ]
        return replace(self, points=self.points[order], draws=self.draws[order])

    def merge(self, other: _SampleSummary) -> _SampleSummary:
        points = np.vstack([self.points, other.points])
        draws = np.hstack([self.draws, other.draws])
        return replace(
            self, points=points, draws=draws, rows_seen=self.rows_seen + other.rows_seen
        ).thinned()

    def progress(self) -> _FitState:
        unique_indices, inverse = distinct_rows_stable(self.points)
        candidates = self.points[unique_indices[: _FIRST_CANDIDATES * self.n_clusters]]
        spread = float(np.sqrt(self.points[:_SAMPLE_ROWS].var(axis=0).sum()))
        state = _FitState(candidates, _SEEDING_ROUNDS + 1, _TOLERANCE * spread)
        if self.rows_seen > len(self.points):
            return state
        if len(candidates) == len(unique_indices):
            # Every point is a candidate, so there is nothing left to sample or aggregate.
            return _FitState(
                fit_block_centres(
                    candidates, np.bincount(inverse), self.n_clusters, self.seed
                )[0],
                settled=True,
            )
        while state.seeding:
            state = _SeedingSummary.of(
                self.points, self.draws, state, self.n_clusters, self.seed
            ).progress()
        return state.advanced(self.points, np.ones(len(self.points)), np.inf)

    def result(self) -> Columns:
        return self.progress().columns()


@dataclass(frozen=True)
class _SeedingSummary:
    """One pass of k-means||: the count and sum of the rows nearest to each candidate, and the newly sampled rows.

    Uses weighted reservoir sampling: each row gets an exponentially distributed key (``waits``) whose rate is its
    squared distance, and the rows with the smallest keys are selected. The sum of the distances therefore need not
    be known in advance, and the samples of two blocks merge exactly.
    """

    so_far: _FitState
    n_clusters: int
    seed: int
    totals: np.ndarray
    drawn: np.ndarray
    waits: np.ndarray

    @classmethod
    def of(
        cls,
        points: np.ndarray,
        draws: np.ndarray,
        state: _FitState,
        n_clusters: int,
        seed: int,
    ) -> _SeedingSummary:
        candidates = state.centres
        nearest = _find_nearest_centres(
            points - candidates[0], candidates - candidates[0]
        )
        totals = np.zeros((len(candidates), 1 + points.shape[1]))
        np.add.at(totals, nearest, np.column_stack([np.ones(len(points)), points]))
        sq_distances = squared_norms(points - candidates[nearest])
        sampling_keys = (
            -np.log(_splitmix_uniform(draws, state.seeding))[sq_distances > 0]
            / sq_distances[sq_distances > 0]
        )
        return cls(
            state, n_clusters, seed, totals, points[sq_distances > 0], sampling_keys
        ).thinned()

    def thinned(self) -> _SeedingSummary:
        selected = self.waits.argsort()[: _FURTHER_CANDIDATES * self.n_clusters]
        return replace(self, drawn=self.drawn[selected], waits=self.waits[selected])

    def merge(self, other: _SeedingSummary) -> _SeedingSummary:
        samples = np.vstack([self.drawn, other.drawn])
        sampling_keys = np.hstack([self.waits, other.waits])
        return replace(
            self, totals=self.totals + other.totals, drawn=samples, waits=sampling_keys
        ).thinned()

    def progress(self) -> _FitState:
        if self.so_far.seeding > 1:
            centres = np.vstack([self.so_far.centres, self.drawn])
        else:
            totals = self.totals[self.totals[:, 0] > 0]
            centres, _ = fit_block_centres(
                totals[:, 1:] / totals[:, :1], totals[:, 0], self.n_clusters, self.seed
            )
        return self.so_far._replace(
            centres=centres[distinct_rows_stable(centres)[0]],
            seeding=self.so_far.seeding - 1,
        )

    def result(self) -> Columns:
        return self.progress().columns()


@dataclass(frozen=True)
class _SketchSummary:
    points: np.ndarray
    weights: np.ndarray
    capacity: int
    so_far: _FitState
    # Smallest gap between an aggregated point's distances to its two nearest centres; infinite if none was aggregated.
    margin: float = np.inf

    def condensed(self) -> _SketchSummary:
        """Compress the sketch only when it exceeds its capacity, to avoid re-sorting all points for every batch."""
        if len(self.points) <= self.capacity:
            return self
        unique_indices, inverse = distinct_rows(self.points)
        points = self.points[unique_indices]
        weights = np.bincount(inverse, self.weights)
        if len(points) <= self.capacity:
            return replace(self, points=points, weights=weights)

        distances = np.sqrt(squared_distances(points, self.so_far.centres))
        bucket_ids = distances.argmin(axis=1)
        margins = np.ptp(np.sort(distances, axis=1)[:, :2], axis=1)
        margin_order = np.argsort(margins, kind="stable")
        n_boundary_points = self.capacity // 2
        bucket_ids[margin_order[:n_boundary_points]] = distances.shape[1] + np.arange(
            n_boundary_points
        )
        points, weights = _weighted_means(
            points, weights, np.unique(bucket_ids, return_inverse=True)[1]
        )
        return replace(
            self,
            points=points,
            weights=weights,
            margin=min(self.margin, margins[margin_order[n_boundary_points]]),
        )

    def merge(self, other: _SketchSummary) -> _SketchSummary:
        points = np.vstack([self.points, other.points])
        weights = np.hstack([self.weights, other.weights])
        return replace(
            self, points=points, weights=weights, margin=min(self.margin, other.margin)
        ).condensed()

    def result(self) -> Columns:
        return self.so_far.advanced(self.points, self.weights, self.margin).columns()


def _splitmix_uniform(draws: np.ndarray, round_index: int) -> np.ndarray:
    """Return a uniform value between 0 and 1 for each draw and ``round_index``, using the SplitMix64 mixing function."""
    bits = draws.astype(np.uint64) + np.uint64(round_index * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(factor)
    return ((bits >> np.uint64(12)) + 0.5) / 2**52


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    scores = points @ (-2 * centres.T)
    scores += squared_norms(centres)
    return scores.argmin(axis=1)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres, each in proportion to its weight and squared distance from the earlier ones."""
    centre_indices = []
    sampling_weights = weights
    min_sq_distances = np.inf
    for draw in rng.random(count):
        cum_weights = sampling_weights.cumsum()
        centre_indices.append(
            min(
                cum_weights.searchsorted(draw * cum_weights[-1], side="right"),
                len(points) - 1,
            )
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(points - points[centre_indices[-1]])
        )
        sampling_weights = weights * min_sq_distances
    return points[centre_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.full(len(points), -1)
    for _ in range(iterations):
        nearest = _find_nearest_centres(points, centres)
        for empty_cluster in np.flatnonzero(
            np.bincount(nearest, minlength=len(centres)) == 0
        ):
            can_reassign = np.bincount(nearest)[nearest] > 1
            nearest[
                np.where(
                    can_reassign, squared_norms(points - centres[nearest]), -1
                ).argmax()
            ] = empty_cluster
        if (nearest == labels).all():
            break
        labels = nearest
        centres = _weighted_means(points, weights, nearest)[0]
    return centres, labels


def _weighted_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and total weight for each label. Labels must be contiguous and start at 0."""
    n_dims = points.shape[1]
    total_weights = np.bincount(labels, weights)
    flat_indices = labels[:, None] * n_dims + np.arange(n_dims)
    sums = np.bincount(flat_indices.ravel(), (points * weights[:, None]).ravel())
    return sums.reshape(-1, n_dims) / total_weights[:, None], total_weights


def _sort_clusters(
    centres: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Renumber clusters by their centres' coordinates, so that the numbering does not depend on the seed."""
    order = np.lexsort(centres.T[::-1])
    return centres[order], order.argsort()[labels]

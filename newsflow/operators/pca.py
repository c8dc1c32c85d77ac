"""Principal component analysis (PCA) per group, for any number of groups. The default fit is exact and single-pass.

Vectors are centred but not scaled. Each block is aggregated to its mean and scatter matrix, which merge exactly,
so the cost after the scan is independent of the row count. MLlib's PCA, by contrast, fits one group per job.

The scatter matrix is quadratic in the number of dimensions. For thousands of dimensions, :class:`RangeFinder` stores
only its product with a small basis, and refines that basis over additional passes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsflow.arrays import squared_norms, to_matrix, to_list_vectors, normalize_rows
from newsflow.operators.groups import (
    Columns,
    Groups,
    build_output_columns,
    resolve_group_setting,
    output_schema,
)
from newsflow.runtime import materialize
from newsflow.session import get_block_rows

_MODEL_SCHEMA = "mean array<double>, components array<array<double>>, variances array<double>, total_variance double"
# Components below this fraction of the total variance are treated as rounding noise and get a score of 0.
_NEGLIGIBLE_VARIANCE_RATIO = 1e-13


@dataclass(frozen=True)
class RangeFinder:
    """Settings for randomised subspace iteration (Halko, Martinsson and Tropp, arXiv:0909.4061).

    ``oversampling`` is the number of extra basis vectors. Iteration stops when the relative residual of every
    eigenpair is within ``tolerance``.
    """

    oversampling: int = 10
    tolerance: float = 2e-3
    seed: int = 0


class Projection(NamedTuple):
    """The rows with their PCA scores, and the per-group models that reproduce those scores."""

    scores: DataFrame
    models: DataFrame


def fit_pca(vectors: DataFrame, groups: Groups, n_components: int | str) -> DataFrame:
    """Fit PCA on ``embedding`` and return one model row per group.

    Each row has ``mean``, ``components``, ``variances`` and ``total_variance``. Variances are sample variances.
    Components beyond the rank of the data are all zeros.
    """

    def summarise(block: pa.Table, _: None) -> _Moments:
        return _Moments.of(
            to_matrix(block["embedding"]), resolve_group_setting(n_components, block)
        )

    return groups.aggregate(
        vectors.select(*groups.keys, groups.row_id, "embedding"),
        summarise,
        _MODEL_SCHEMA,
    )


def fit_randomised_pca(
    vectors: DataFrame, groups: Groups, n_components: int | str, method: RangeFinder
) -> DataFrame:
    """Approximate :func:`fit_pca` iteratively, with state linear in the dimension. The result is materialized."""

    def summarise(block: pa.Table, model: pa.Table | None) -> _RangeSummary:
        embeddings = to_matrix(block["embedding"])
        count = resolve_group_setting(n_components, block)
        if model is not None:
            return _RangeSummary.of(
                embeddings, to_matrix(model["basis"][0].values), count, method.tolerance
            )
        gaussian = np.random.default_rng(method.seed).normal(
            size=(embeddings.shape[1], count + method.oversampling)
        )
        return _RangeSummary.of(
            embeddings, np.linalg.qr(gaussian).Q.T, count, method.tolerance
        )

    vectors = vectors.select(*groups.keys, groups.row_id, "embedding")
    models = groups.iterate(
        vectors,
        summarise,
        f"{_MODEL_SCHEMA}, basis array<array<double>>, settled boolean",
    )
    return models.drop("basis", "settled")


def project(vectors: DataFrame, groups: Groups, models: DataFrame) -> DataFrame:
    """Replace ``embedding`` with its PCA scores (``pc``) and Euclidean reconstruction error (``residual``)."""

    def project_block(block: pa.Table, model: pa.Table | None) -> Columns:
        if model is None:
            return build_output_columns(
                block, pc=pa.nulls(len(block)), residual=pa.nulls(len(block))
            )
        components = to_matrix(model["components"][0].values)
        centred = to_matrix(block["embedding"]) - to_matrix(model["mean"])
        scores = _project_centred(centred, components)
        centred -= np.einsum("ik,kj->ij", scores, components)
        return build_output_columns(
            block, pc=to_list_vectors(scores), residual=np.sqrt(squared_norms(centred))
        )

    passthrough_columns = [name for name in vectors.columns if name != "embedding"]
    return groups.map(
        vectors,
        models,
        project_block,
        output_schema(
            vectors, passthrough_columns, "pc array<double>, residual double"
        ),
    )


def principal_scores(
    vectors: DataFrame,
    groups: Groups,
    n_components: int | str = 2,
    method: RangeFinder | None = None,
) -> Projection:
    """Fit PCA and project, flipping signs so that each component's largest-magnitude score in a group is positive."""
    if method is None:
        models = groups.keep(fit_pca(vectors, groups, n_components))
    else:
        models = fit_randomised_pca(vectors, groups, n_components, method)
    scores = materialize(project(vectors, groups, models))
    signs = compute_sign_flips(
        scores, groups, n_components if isinstance(n_components, int) else None
    )
    flipped_scores = expr("zip_with(pc, turns, (score, turn) -> score * turn)")
    flipped_components = expr(
        "zip_with(components, turns, (axis, turn) -> transform(axis, x -> x * turn))"
    )
    return Projection(
        groups.attach(scores, signs).withColumn("pc", flipped_scores).drop("turns"),
        groups.attach(models, signs)
        .withColumn("components", flipped_components)
        .drop("turns"),
    )


def compute_sign_flips(
    scores: DataFrame, groups: Groups, n_components: int | None = None
) -> DataFrame:
    """Compute and store ``turns`` per group: the signs (1 or -1) that make each axis's most extreme ``pc`` positive.

    Passing ``n_components`` when all groups share it saves a shuffle. Scores that fit in one block need no shuffle.
    """
    if groups.rows <= get_block_rows(scores.sparkSession):
        scores = scores.coalesce(1)
    if n_components:
        signs_sql = ", ".join(
            f"if(max(pc[{axis}]) >= -min(pc[{axis}]), 1D, -1D)"
            for axis in range(n_components)
        )
        return groups.keep(
            scores.groupBy(*groups.keys).agg(expr(f"array({signs_sql}) AS turns"))
        )
    return groups.keep(
        scores.selectExpr(*groups.keys, "posexplode(pc) AS (axis, score)")
        .groupBy(*groups.keys, "axis")
        .agg(expr("if(max(score) >= -min(score), 1D, -1D) AS turn"))
        .groupBy(*groups.keys)
        .agg(expr("array_sort(collect_list(struct(axis, turn))).turn AS turns"))
    )


def block_pca_scores(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute :func:`principal_scores` for a single-block group. Return the scores, variances and total variance."""
    centred = vectors - vectors.mean(axis=0, dtype=np.float64)
    if len(centred) < centred.shape[1]:
        eigenvalues, eigenvectors = _top_eigenpairs(centred @ centred.T, n_components)
        components = normalize_rows(eigenvectors @ centred)
    else:
        eigenvalues, components = _top_eigenpairs(centred.T @ centred, n_components)
    scores = _project_centred(centred, components)
    scores *= np.where(scores.max(axis=0) >= -scores.min(axis=0), 1, -1)
    divisor = max(len(centred) - 1, 1)
    return scores, eigenvalues / divisor, squared_norms(centred).sum() / divisor


@dataclass(frozen=True)
class _Moments:
    n_components: int
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, n_components: int) -> _Moments:
        mean = vectors.mean(axis=0, dtype=np.float64)
        centred = vectors - mean
        return cls(n_components, len(vectors), mean, centred.T @ centred)

    def merge(self, other: _Moments) -> _Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta * (self.count * other.count / count))
        mean = self.mean + delta * (other.count / count)
        return _Moments(
            self.n_components,
            count,
            mean,
            self.scatter + other.scatter + between_scatter,
        )

    def result(self) -> Columns:
        covariance = self.scatter / max(self.count - 1, 1)
        variances, components = _top_eigenpairs(covariance, self.n_components)
        return {
            "mean": self.mean,
            "components": components.tolist(),
            "variances": variances,
            "total_variance": covariance.trace(),
        }


@dataclass(frozen=True)
class _RangeSummary:
    """Like :class:`_Moments`, but stores only the scatter matrix's trace and its product with ``basis`` (``image``)."""

    n_components: int
    tolerance: float
    basis: np.ndarray
    count: int
    mean: np.ndarray
    image: np.ndarray
    trace: float

    @classmethod
    def of(
        cls, vectors: np.ndarray, basis: np.ndarray, n_components: int, tolerance: float
    ) -> _RangeSummary:
        mean = vectors.mean(axis=0, dtype=np.float64)
        centred = vectors - mean
        image = (basis @ centred.T) @ centred
        trace = squared_norms(centred).sum()
        return cls(n_components, tolerance, basis, len(vectors), mean, image, trace)

    def merge(self, other: _RangeSummary) -> _RangeSummary:
        count = self.count + other.count
        delta = other.mean - self.mean
        weighted_delta = delta * (self.count * other.count / count)
        image = self.image + other.image + np.outer(self.basis @ delta, weighted_delta)
        mean = self.mean + delta * (other.count / count)
        trace = self.trace + other.trace + delta @ weighted_delta
        return replace(self, count=count, mean=mean, image=image, trace=trace)

    def result(self) -> Columns:
        eigenvalues, eigenvectors = _top_eigenpairs(
            self.image @ self.basis.T, self.n_components
        )
        images = eigenvectors @ self.image
        divisor = max(self.count - 1, 1)
        residuals = np.sqrt(
            squared_norms(images - eigenvalues[:, None] * (eigenvectors @ self.basis))
        )
        return {
            "mean": self.mean,
            "components": (eigenvectors @ self.basis).tolist(),
            "variances": eigenvalues / divisor,
            "total_variance": self.trace / divisor,
            "basis": np.linalg.qr(self.image.T).Q.T.tolist(),
            "settled": bool(
                (
                    residuals
                    <= self.tolerance * eigenvalues
                    + _NEGLIGIBLE_VARIANCE_RATIO * self.trace
                ).all()
            ),
        }


def _top_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's ``count`` largest eigenvalues and their eigenvectors as rows, padded with zeros."""
    values, vectors = np.linalg.eigh(matrix)
    n_significant = min(
        count, np.count_nonzero(values > _NEGLIGIBLE_VARIANCE_RATIO * matrix.trace())
    )
    top_values = np.zeros(count)
    top_vectors = np.zeros((count, len(matrix)))
    top_values[:n_significant], top_vectors[:n_significant] = (
        values[::-1][:n_significant],
        vectors.T[::-1][:n_significant],
    )
    return top_values, top_vectors


def _project_centred(centred: np.ndarray, components: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, einsum sums every row in the same order, so identical vectors get identical scores.
    return np.einsum("ij,kj->ik", centred, components)

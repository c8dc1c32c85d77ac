"""Nearest-neighbour search configuration and per-task kernels that compare query and candidate blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsflow.arrays import (
    distinct_rows,
    argsort_within_groups,
    positions_within_groups,
    squared_norms,
)

# Batch sizes, in array elements, that keep intermediate results in the CPU cache.
_PRODUCT_CELLS = 1 << 21
_DIFFERENCE_CELLS = 1 << 16
# Pruning duplicate vectors pays off once their count exceeds this multiple of k.
_DUPLICATE_THRESHOLD = 8
# Above this many pairs per vector, most come from duplicates, so distances are computed once per distinct pair.
_PAIR_THRESHOLD = 32
# Long rows are split into this many chunks times k; the k-th smallest chunk minimum bounds the row's k-th smallest.
_PARTS_PER_MATCH = 12


@dataclass(frozen=True)
class LagRange:
    """Restricts candidates to those whose ``stamp`` precedes the query's by ``least`` to ``most``, inclusive."""

    least: int
    most: int | None = None


@dataclass(frozen=True)
class SearchConfig:
    """Configures a search for the ``k`` nearest neighbours or all within ``radius``, excluding self-matches.

    Large groups use approximate search if ``probes`` (roughly the cells probed per query) or ``recall`` (the
    target fraction of true neighbours) is set. Ties are broken by the smaller id. For unit vectors,
    ``cosine_decimals`` treats cosine similarities that round to the same value as ties.
    """

    k: int | None = None
    radius: float | None = None
    lag: LagRange | None = None
    probes: int | None = None
    recall: float | None = None
    cosine_decimals: int | None = None

    def __post_init__(self) -> None:
        if (self.k is None) == (self.radius is None):
            raise ValueError("Give either k or a radius.")

    @property
    def is_exact(self) -> bool:
        """Whether the search must return every true match, as with a ``recall`` of 1."""
        return not self.probes and self.recall in (None, 1)


class VectorBlock(NamedTuple):
    """A block of queries or candidates. ``ids`` are row indices; for candidates they follow the original id order."""

    vectors: np.ndarray
    ids: np.ndarray
    stamps: np.ndarray

    @classmethod
    def of_blocks(
        cls,
        query_table: pa.Table,
        query_vectors: np.ndarray,
        candidate_table: pa.Table,
        candidate_vectors: np.ndarray,
    ) -> tuple[VectorBlock, VectorBlock]:
        """Build the query and candidate blocks. ``candidate_table`` must be sorted by id."""
        # Identify a query that is also a candidate by its candidate row index, to exclude self-matches.
        query_ids = (
            pc.index_in(query_table["id"], candidate_table["id"])
            .fill_null(-1)
            .to_numpy()
        )
        queries = cls(query_vectors, query_ids, query_table["stamp"].to_numpy())
        return queries, cls(
            candidate_vectors,
            np.arange(len(candidate_table)),
            candidate_table["stamp"].to_numpy(),
        )

    def take(self, rows: np.ndarray | slice) -> VectorBlock:
        return VectorBlock(self.vectors[rows], self.ids[rows], self.stamps[rows])


class Matches(NamedTuple):
    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray
    closeness: np.ndarray
    ranks: np.ndarray

    @classmethod
    def joined(cls, batches: list[Matches]) -> Matches:
        empty = cls(*(np.empty(0, dtype) for dtype in (int, int, float, float, int)))
        return cls(*map(np.concatenate, zip(empty, *batches)))


def match_blocks(
    queries: VectorBlock,
    candidates: VectorBlock,
    radii: np.ndarray,
    search: SearchConfig,
) -> Iterator[Matches]:
    """Yield the matches between two blocks, one batch of queries at a time."""
    if len(queries.ids) == 0 or len(candidates.ids) == 0:
        return
    duplicate_groups = []
    if search.k:
        candidates = candidates.take(
            prune_duplicate_candidates(candidates.vectors, candidates.stamps, search)
        )
        duplicate_groups = (
            _large_duplicate_groups(candidates.vectors, search.k) if search.lag else []
        )
    for batch, mask in iter_candidate_masks(queries, candidates, radii, search):
        batch_queries = queries.take(batch)
        batch_radii = radii[batch]
        for duplicates in duplicate_groups:
            mask[:, duplicates] &= (
                mask[:, duplicates].cumsum(axis=1, dtype=np.int32) <= search.k
            )
        rows, columns = np.divmod(np.flatnonzero(mask), len(candidates.ids))
        sq_dists = _pair_squared_distances(
            batch_queries.vectors, rows, candidates.vectors, columns
        )
        distances = np.sqrt(sq_dists)
        sort_keys = (
            distances
            if search.cosine_decimals is None
            else np.round(sq_dists / 2, search.cosine_decimals)
        )

        selected = np.flatnonzero(distances <= batch_radii[rows])
        ranks = np.zeros_like(selected)
        if search.k:
            selected = selected[np.lexsort((sort_keys[selected], rows[selected]))]
            ranks = positions_within_groups(rows[selected]) + 1
            selected = selected[ranks <= search.k]
            ranks = ranks[ranks <= search.k]
        neighbour_ids = candidates.ids[columns[selected]]
        yield Matches(
            batch.start + rows[selected],
            neighbour_ids,
            distances[selected],
            sort_keys[selected],
            ranks,
        )


def iter_candidate_masks(
    queries: VectorBlock,
    candidates: VectorBlock,
    radii: np.ndarray,
    search: SearchConfig,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and a mask of its possible matches, with no false negatives."""
    scaled = -2 * candidates.vectors.astype(np.float32)
    sq_norms = squared_norms(candidates.vectors).astype(np.float32)
    batch_size = max(_PRODUCT_CELLS // len(sq_norms), 1)
    for start in range(0, len(queries.ids), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, _prefilter_pairs(
            queries.take(batch), candidates, scaled, sq_norms, radii[batch], search
        )


def close_pairs(
    left: np.ndarray,
    right: np.ndarray,
    left_radii: np.ndarray,
    right_radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(left rows, right rows, distances)``, a superset of each vector's ``k`` nearest within its radius.

    One matrix product covers both directions. Exact distances are computed last, after all batches have
    tightened the right side's bounds.
    """
    if not len(left) or not len(right):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    left_sq = squared_norms(left)
    right_sq = squared_norms(right)
    left_bounds = left_radii**2
    right_bounds = right_radii**2
    rel_error = 2 * (left.shape[1] + 10) * np.finfo(np.float32).eps
    left_errors = rel_error * (left_sq + right_sq.max())
    right_errors = rel_error * (right_sq + left_sq.max())
    # Append two columns so that the matrix product also adds both squared norms.
    scaled = np.column_stack([-2 * right, right_sq, np.ones_like(right_sq)]).astype(
        np.float32, copy=False
    )
    batch_results = []
    batch_size = max(_PRODUCT_CELLS // len(right), 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        augmented = np.column_stack(
            [left[batch], np.ones_like(left_sq[batch]), left_sq[batch]]
        )
        estimates = augmented.astype(np.float32, copy=False) @ scaled.T
        keep_mask = _mark_nearest(estimates, left_bounds[batch], left_errors[batch], k)
        pair_mask = (
            keep_mask | _mark_nearest(estimates.T, right_bounds, right_errors, k).T
        )
        flat_idx = np.flatnonzero(pair_mask)
        batch_results.append(
            (
                start * len(right) + flat_idx,
                estimates.take(flat_idx),
                keep_mask.take(flat_idx),
            )
        )

    flat_idx, sq_dists, keep_mask = map(np.concatenate, zip(*batch_results))
    rows, columns = np.divmod(flat_idx, len(right))
    order = argsort_within_groups(columns, sq_dists)
    kth_nearest = order[positions_within_groups(columns[order]) == k - 1]
    right_bounds[columns[kth_nearest]] = np.minimum(
        right_bounds[columns[kth_nearest]], sq_dists[kth_nearest]
    )
    keep_mask |= sq_dists <= (right_bounds + right_errors)[columns]
    rows = rows[keep_mask]
    columns = columns[keep_mask]
    return rows, columns, np.sqrt(_direct_squared_distances(left, rows, right, columns))


def block_neighbours(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` nearest neighbours per row and their distances, for a group that fits in one block."""
    rows = np.arange(len(vectors))
    block = VectorBlock(vectors, rows, np.zeros_like(rows))
    matches = Matches.joined(
        list(match_blocks(block, block, np.full(len(rows), np.inf), SearchConfig(k=k)))
    )
    return matches.candidates.reshape(len(rows), -1), matches.distances.reshape(
        len(rows), -1
    )


def prune_duplicate_candidates(
    vectors: np.ndarray, timestamps: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Return the indices of candidates that could be in some query's top ``k``. Input must be sorted by id.

    Duplicate vectors tie on distance, so one is never selected if ``k + 1`` duplicates with smaller ids are
    eligible whenever it is. Pruning these leaves the results unchanged and avoids comparing against every
    copy of a heavily republished story.
    """
    rows = np.arange(len(vectors))
    if len(rows) <= _DUPLICATE_THRESHOLD * search.k:
        return rows
    _, group_ids = distinct_rows(vectors)
    keep_mask = np.bincount(group_ids)[group_ids] <= search.k + 1
    directions = [1] if search.lag else [0]
    if search.lag and search.lag.most is not None:
        # A lag window spans the end of one time bucket and the start of the next.
        buckets = timestamps // (search.lag.most - search.lag.least + 1)
        group_ids = np.unique(
            np.stack([group_ids, buckets], axis=1), axis=0, return_inverse=True
        )[1].ravel()
        directions = [1, -1]

    duplicates = rows[~keep_mask]
    for direction in directions:
        remaining = duplicates[
            np.lexsort((direction * timestamps[duplicates], group_ids[duplicates]))
        ]
        for _ in range(search.k + 1):
            offset_rows = remaining - group_ids[remaining] * len(rows)
            is_running_min = offset_rows == np.minimum.accumulate(offset_rows)
            keep_mask[remaining[is_running_min]] = True
            remaining = remaining[~is_running_min]
    return rows[keep_mask]


def _large_duplicate_groups(vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the row indices of each heavily duplicated vector. A query needs only the first ``k`` eligible ones."""
    if len(vectors) <= _DUPLICATE_THRESHOLD * k:
        return []
    _, group_ids = distinct_rows(vectors)
    return [
        np.flatnonzero(group_ids == group_id)
        for group_id in np.flatnonzero(
            np.bincount(group_ids) > _DUPLICATE_THRESHOLD * k
        )
    ]


def _prefilter_pairs(
    queries: VectorBlock,
    candidates: VectorBlock,
    scaled: np.ndarray,
    sq_norms: np.ndarray,
    radii: np.ndarray,
    search: SearchConfig,
) -> np.ndarray:
    """Return a mask of eligible pairs that may match, using a float32 matrix product with a worst-case error margin."""
    estimates = queries.vectors.astype(np.float32, copy=False) @ scaled.T
    estimates += sq_norms

    self_columns = np.minimum(
        np.searchsorted(candidates.ids, queries.ids), len(sq_norms) - 1
    )
    self_rows = np.flatnonzero(candidates.ids[self_columns] == queries.ids)
    estimates[self_rows, self_columns[self_rows]] = np.inf
    if search.lag:
        np.putmask(
            estimates,
            candidates.stamps >= (queries.stamps - (search.lag.least - 1))[:, None],
            np.inf,
        )
        if search.lag.most is not None:
            np.putmask(
                estimates,
                candidates.stamps < (queries.stamps - search.lag.most)[:, None],
                np.inf,
            )

    query_sq_norms = squared_norms(queries.vectors)
    tolerance = (
        2
        * (scaled.shape[1] + 8)
        * np.finfo(np.float32).eps
        * (query_sq_norms + sq_norms.max())
    )
    if search.cosine_decimals is not None:
        tolerance += 2 * 10.0**-search.cosine_decimals
    return _mark_nearest(estimates, radii**2 - query_sq_norms, tolerance, search.k)


def _mark_nearest(
    estimates: np.ndarray, bounds: np.ndarray, tolerance: np.ndarray, k: int | None
) -> np.ndarray:
    """Tighten ``bounds`` in place to cover each row's ``k`` smallest values; return a mask of values within them."""
    if k and k <= estimates.shape[1]:
        n_chunks = min(_PARTS_PER_MATCH * max(k, _PARTS_PER_MATCH), estimates.shape[1])
        cutoff = estimates.shape[1] // n_chunks * n_chunks
        minima = estimates[:, :cutoff].reshape(len(estimates), -1, n_chunks).min(axis=1)
        np.minimum(
            minima[:, : estimates.shape[1] - cutoff],
            estimates[:, cutoff:],
            out=minima[:, : estimates.shape[1] - cutoff],
        )
        np.minimum(bounds, np.partition(minima, k - 1, axis=1)[:, k - 1], out=bounds)
    return (
        estimates
        <= np.minimum(bounds + tolerance, np.finfo(np.float32).max).astype(np.float32)[
            :, None
        ]
    )


def _pair_squared_distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute squared distances by direct subtraction, so they are identical across tasks and 0 for equal vectors."""
    if len(rows) <= _PAIR_THRESHOLD * (len(left) + len(right)):
        return _direct_squared_distances(left, rows, right, columns)
    (left_first, left_inverse), (right_first, right_inverse) = distinct_rows(
        left
    ), distinct_rows(right)
    pair_idx = left_inverse[rows], right_inverse[columns]
    pair_mask = np.zeros((len(left_first), len(right_first)), bool)
    pair_mask[pair_idx] = True
    sq_dists, (left_idx, right_idx) = np.empty(pair_mask.shape), np.nonzero(pair_mask)
    sq_dists[pair_mask] = _direct_squared_distances(
        left, left_first[left_idx], right, right_first[right_idx]
    )
    return sq_dists[pair_idx]


def _direct_squared_distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    sq_dists = np.empty(len(rows))
    batch_size = max(_DIFFERENCE_CELLS // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        sq_dists[batch] = squared_norms(
            np.subtract(left[rows[batch]], right[columns[batch]], dtype=np.float64)
        )
    return sq_dists

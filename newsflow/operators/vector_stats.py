"""Summary statistics for vectors: centroids, centroid drift over time, and pairwise distance percentiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsflow.arrays import squared_distances, squared_norms, to_matrix, to_list_vectors
from newsflow.operators.groups import (
    Columns,
    Groups,
    dispatch_by_group_size,
    build_output_columns,
    map_small_groups,
    output_schema,
)

# Each group is hashed into buckets of up to roughly this many vectors.
_SAMPLE_BUCKET_ROWS = 2048
_QUANTILES_PER_BUCKET = 2000


def mean_vectors(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` of ``embedding`` for each group."""
    vectors = vectors.select(*keys, "news_id", "embedding")
    schema = output_schema(vectors, keys, "mean array<double>")

    def compute_small_group_means(
        table: pa.Table, spans: list[slice]
    ) -> Iterator[Columns]:
        embeddings = to_matrix(table["embedding"])
        means = np.stack(
            [embeddings[span].mean(axis=0, dtype=np.float64) for span in spans]
        )
        yield build_output_columns(
            table.select(keys).take([span.start for span in spans]),
            mean=to_list_vectors(means),
        )

    return dispatch_by_group_size(
        vectors,
        Groups.of(vectors, keys),
        lambda rows, groups: map_small_groups(
            rows, keys, compute_small_group_means, schema, groups.rows
        ),
        lambda rows, groups: groups.aggregate(
            rows, _VectorSum.of, "mean array<double>"
        ),
    )


def weekly_drift(vectors: DataFrame) -> DataFrame:
    """Compute embedding dispersion and centroid drift per ``field`` and ``week_start``.

    ``spread`` is the mean squared distance from the week's centroid. ``drift`` is that centroid's distance from the
    previous week's (null if that week has no vectors), and ``from_overall`` is its distance from the field's mean.
    """
    weekly_stats = (
        vectors.selectExpr(
            "field", "week_start", "posexplode(embedding) AS (dimension, value)"
        )
        .groupBy("field", "week_start", "dimension")
        .agg(
            expr("count(*) AS articles"),
            expr("avg(value) AS centre"),
            expr("var_pop(value) AS variance"),
        )
    )
    partition_sql = "PARTITION BY field, dimension"
    deltas = weekly_stats.selectExpr(
        "*",
        f"centre - max(centre) OVER ({partition_sql} ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS step",
        f"centre - sum(centre * articles) OVER ({partition_sql}) / sum(articles) OVER ({partition_sql}) AS offset",
    )
    return deltas.groupBy("field", "week_start").agg(
        expr("max(articles) AS articles"),
        expr("sum(variance) AS spread"),
        expr("sqrt(sum(step * step)) AS drift"),
        expr("sqrt(sum(offset * offset)) AS from_overall"),
    )


def distance_percentiles(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's pairwise ``distance`` at every ``percent`` from 1 to 99, over all its ``pairs``.

    Each vector is hashed into one bucket and compared with the other vectors in that bucket. The buckets are unbiased
    samples of the pairs and weight all vectors equally, so the rank error is well below one percent and the cost
    is linear. Each estimate is the distance of an actual pair.
    """
    groups = Groups.of(vectors, keys)
    bucketed = groups.attach(vectors, groups.sizes).selectExpr(
        *keys,
        f"pmod(xxhash64(news_id), ceil(group_rows / {_SAMPLE_BUCKET_ROWS})) AS hand",
        "embedding",
    )
    schema = output_schema(bucketed, keys, "distance double")
    bucket_quantiles = map_small_groups(
        bucketed, [*keys, "hand"], _distance_quantiles, schema, groups.rows
    )
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in range(1, 100))
    estimates = bucket_quantiles.groupBy(*keys).agg(
        expr(f"percentile_approx(distance, array({probabilities_sql})) AS distances")
    )
    return (
        groups.attach(estimates, groups.sizes)
        .selectExpr("*", "posexplode(distances) AS (index, distance)")
        .selectExpr(
            *keys,
            "index + 1 AS percent",
            "group_rows * (group_rows - 1BD) DIV 2 AS pairs",
            "distance",
        )
    )


class _VectorSum(NamedTuple):
    rows: int
    total: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, _: None) -> _VectorSum:
        return cls(
            len(block), to_matrix(block["embedding"]).sum(axis=0, dtype=np.float64)
        )

    def merge(self, other: _VectorSum) -> _VectorSum:
        return _VectorSum(self.rows + other.rows, self.total + other.total)

    def result(self) -> Columns:
        return {"mean": self.total / self.rows}


def _distance_quantiles(table: pa.Table, spans: list[slice]) -> Iterator[Columns]:
    """Yield evenly spaced order statistics of the pairwise distances within each bucket."""
    vectors = to_matrix(table["embedding"])
    for span in spans:
        bucket = vectors[span].astype(np.float64)
        if len(bucket) < 2:
            continue
        left, right = np.triu_indices(len(bucket), 1)
        sorted_pairs = squared_distances(bucket, bucket)[left, right].argsort()
        quantile_pairs = sorted_pairs[
            (2 * np.arange(_QUANTILES_PER_BUCKET) + 1)
            * len(left)
            // (2 * _QUANTILES_PER_BUCKET)
        ]
        exact_distances = np.sqrt(
            squared_norms(bucket[left[quantile_pairs]] - bucket[right[quantile_pairs]])
        )
        yield build_output_columns(
            table.drop_columns("embedding").take(
                np.full(len(exact_distances), span.start)
            ),
            distance=exact_distances,
        )

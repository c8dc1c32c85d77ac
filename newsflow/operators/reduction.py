"""Dimensionality reduction and clustering of embeddings: PCA, UMAP and k-means, fitted per group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsflow.arrays import distinct_rows_stable, to_matrix, to_list_vectors
from newsflow.functions.vectors import vector_digest
from newsflow.operators import kmeans, pca, umap
from newsflow.operators.descent import NNDescentConfig, distinct_points
from newsflow.operators.groups import (
    Columns,
    Groups,
    dispatch_by_group_size,
    build_output_columns,
    resolve_group_setting,
    map_small_groups,
    output_schema,
    with_packed_vectors,
)
from newsflow.runtime import (
    broadcast_if_small,
    materialize,
    release_shuffles_if_large,
    run_concurrently,
    scratch_files,
    shared_folder,
)
from newsflow.sources.files import temporary_folder


@dataclass(frozen=True)
class ReductionConfig:
    """Reduction and clustering settings. Each count is an integer or the name of a key column with per-group values.

    ``n_clusters=None`` disables clustering, and ``with_umap=False`` disables UMAP. ``descent`` configures the
    nearest-neighbour search in :func:`reduce_vectors`; ``None`` selects exact search. With ``spectral_start``, that
    function initialises UMAP layouts from the graph spectrum instead of from the principal components alone.
    """

    n_components: int | str = 2
    n_clusters: int | str | None = 4
    with_umap: bool = True
    seed: int = 0
    descent: NNDescentConfig | None = NNDescentConfig()
    spectral_start: bool = False

    def __post_init__(self) -> None:
        if any(
            isinstance(count, int) and count < 1
            for count in (self.n_components, self.n_clusters)
        ):
            raise ValueError(
                "The numbers of components and of clusters must be positive."
            )
        if self.spectral_start and not isinstance(self.n_components, int):
            raise ValueError(
                "A spectral start needs one number of components for all groups."
            )

    @property
    def projections(self) -> list[str]:
        """The names of the coordinate columns."""
        return ["pc", "umap"] if self.with_umap else ["pc"]

    @property
    def clustered(self) -> list[str]:
        """The names of the coordinate columns to cluster."""
        return [] if self.n_clusters is None else self.projections

    @property
    def outputs(self) -> dict[str, str]:
        """The names and types of all fitted columns."""
        cluster_columns = {f"cluster_{name}": "int" for name in self.clustered}
        return (
            dict.fromkeys(self.projections, "array<double>")
            | cluster_columns
            | {"explained": "double"}
        )


def reduce_vectors(
    vectors: DataFrame,
    keys: Sequence[str],
    fit: ReductionConfig,
    is_stored: bool = False,
) -> DataFrame:
    """Replace ``embedding`` with the arrays ``pc`` and ``umap`` and the labels ``cluster_pc`` and ``cluster_umap``.

    ``news_id`` identifies rows within each group of ``keys``. Every group uses the same distributed fit regardless of
    size, which suits a small number of groups, such as the fields. If ``is_stored`` is set, every pass reads the input
    in place, which avoids writing a working copy to disk.
    """
    return _reduce_large_groups(vectors, keys, fit, is_stored)[0].drop("story")


def reduce_each(
    vectors: DataFrame,
    keys: Sequence[str],
    fit: ReductionConfig,
    least_distinct: int | str = 1,
) -> DataFrame:
    """Like :func:`reduce_vectors`, but for high-cardinality keys such as tickers. UMAP always uses exact neighbours.

    Also adds ``points``, the group's row count, and ``explained``, the explained variance ratio of ``pc``.
    Groups with fewer distinct vectors than ``least_distinct`` (an integer or a SQL expression over the keys) keep their
    rows but get null outputs. Small groups share a single shuffle; large groups use the distributed fit.
    """
    if fit.spectral_start:
        raise ValueError(
            "The maps of very many groups start from their principal components."
        )
    vectors = vectors.selectExpr("*", f"bigint({least_distinct}) AS least_distinct")
    added_fields = (
        ", ".join(f"{name} {data_type}" for name, data_type in fit.outputs.items())
        + ", points bigint"
    )
    schema = output_schema(
        vectors, vectors.drop("embedding", "least_distinct").columns, added_fields
    )

    def reduce_small(rows: DataFrame, groups: Groups) -> DataFrame:
        with_draws = rows.select("*", kmeans.random_draw_column("news_id", fit.seed))
        return map_small_groups(
            with_draws,
            keys,
            partial(_reduce_blocks, fit=fit),
            schema,
            groups.rows,
            ["news_id"],
        )

    def reduce_large(rows: DataFrame, groups: Groups) -> DataFrame:
        rows, models = _reduce_large_groups(rows, keys, replace(fit, descent=None))
        counts = rows.groupBy(*keys).agg(
            expr("count(*) AS points"), expr("count(DISTINCT story) AS stories")
        )
        ratio_sql = "aggregate(variances, 0D, (total, variance) -> total + variance) / total_variance"
        variance_ratios = models.selectExpr(
            *keys, f"if(total_variance > 0, least({ratio_sql}, 1D), NULL) AS explained"
        )
        masked_outputs = {
            name: expr(f"if(stories >= least_distinct, {name}, NULL)")
            for name in fit.outputs
        }
        return (
            groups.attach(groups.attach(rows, variance_ratios), counts)
            .withColumns(masked_outputs)
            .select(*schema.names)
        )

    return dispatch_by_group_size(
        vectors, Groups.of(vectors, keys), reduce_small, reduce_large
    )


def _reduce_large_groups(
    vectors: DataFrame,
    keys: Sequence[str],
    fit: ReductionConfig,
    is_stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the fitted rows, each with its embedding digest in ``story``, and the PCA models.

    The working copy of the vectors is released before the neighbour search, which needs only the deduplicated vectors.
    """
    spark, keys = vectors.sparkSession, list(keys)
    vectors = (vectors if is_stored else with_packed_vectors(vectors)).withColumn(
        "story", vector_digest("embedding")
    )
    with temporary_folder(spark, shared_folder(spark)) as temp_dir:
        with scratch_files(spark) as write_scratch:
            if is_stored:
                _, groups = Groups.in_passing(vectors.select(*keys), keys, store=False)
            else:
                vectors, groups = Groups.in_passing(vectors, keys, store=write_scratch)
            fit_components = partial(
                pca.principal_scores, vectors, groups, fit.n_components
            )
            if not fit.with_umap:
                scores, models = fit_components()
                return _with_clusters(scores.drop("residual"), groups, fit), models
            deduplicate = partial(
                distinct_points, with_packed_vectors(vectors), groups, temp_dir
            )
            (scores, models), deduplicated = run_concurrently(
                spark, fit_components, deduplicate
            )
        graph = umap.build_distributed_graph(*deduplicated, fit.descent)

    rows = _with_umap_positions(scores, models, graph, groups, fit)
    release_shuffles_if_large(spark, groups.rows)
    return _with_clusters(rows, groups, fit), models


def _with_umap_positions(
    scores: DataFrame,
    models: DataFrame,
    graph: umap.DistributedGraph,
    groups: Groups,
    fit: ReductionConfig,
) -> DataFrame:
    """Add ``umap`` and materialize the rows, so that the layout's plans and shuffles are no longer referenced."""
    keys = groups.keys
    plans = umap.build_patch_plans(graph, groups)
    release_shuffles_if_large(scores.sparkSession, groups.rows)
    points = scores.withColumnRenamed("news_id", "id")
    maybe_broadcast = partial(broadcast_if_small, rows=groups.rows)
    vertices = points.select(*keys, "id", "pc").join(
        maybe_broadcast(graph.homes), [*keys, "id"]
    )
    initial_positions = groups.attach(vertices, models.select(*keys, "variances"))
    if fit.spectral_start:
        initial_positions = umap.apply_spectral_init(
            initial_positions, graph, keys, fit.n_components, fit.seed
        )
    digests = maybe_broadcast(points.select(*keys, "id", "story"))
    positions = umap.compute_layout(plans, initial_positions, groups, fit.seed).join(
        digests, [*keys, "id"]
    )
    rows = scores.join(
        maybe_broadcast(positions.selectExpr(*keys, "story", "position AS umap")),
        [*keys, "story"],
    )
    return materialize(rows.drop("residual"))


def _with_clusters(rows: DataFrame, groups: Groups, fit: ReductionConfig) -> DataFrame:
    """Add cluster labels for each projection. The fits are independent, but share their passes over the data."""
    if not fit.clustered:
        return rows
    map_entries = ", ".join(f"'{name}', {name}" for name in fit.clustered)
    points = rows.selectExpr(
        *groups.keys,
        groups.row_id,
        f"explode(map({map_entries})) AS (projection, point)",
    )
    centroids = kmeans.fit_kmeans(
        points,
        groups.repeated("projection", fit.clustered),
        "point",
        fit.n_clusters,
        fit.seed,
    )
    for name in fit.clustered:
        model = centroids.filter(f"projection = '{name}'").drop("projection")
        rows = kmeans.assign_clusters(rows, groups, model, name).selectExpr(
            *rows.columns, f"cluster AS cluster_{name}"
        )
    return rows


class _Block(NamedTuple):
    """A small group: its row indices in a table, and the result of ``distinct_rows_stable`` for its vectors."""

    rows: np.ndarray
    first: np.ndarray
    which: np.ndarray


def _reduce_blocks(
    table: pa.Table, spans: list[slice], fit: ReductionConfig
) -> Iterator[Columns]:
    vectors = to_matrix(table["embedding"])
    least_distinct = table["least_distinct"].to_numpy()
    blocks_by_dim: dict[int | None, list[_Block]] = {}
    for span in spans:
        block = _Block(
            np.arange(span.start, span.stop), *distinct_rows_stable(vectors[span])
        )
        can_fit = len(block.first) >= least_distinct[span.start]
        blocks_by_dim.setdefault(
            (
                resolve_group_setting(fit.n_components, table, span.start)
                if can_fit
                else None
            ),
            [],
        ).append(block)

    for n_components, blocks in blocks_by_dim.items():
        rows = np.hstack([block.rows for block in blocks])
        sizes = [len(block.rows) for block in blocks]
        if n_components is None:
            outputs = dict.fromkeys(fit.outputs, pa.nulls(len(rows)))
        else:
            cluster_counts = [
                resolve_group_setting(fit.n_clusters, table, block.rows[0])
                for block in blocks
            ]
            outputs = _fit_blocks(
                vectors,
                table["draw"].to_numpy(),
                blocks,
                n_components,
                cluster_counts,
                fit,
            )
        yield build_output_columns(
            table.drop_columns("embedding").take(rows),
            **outputs,
            points=np.repeat(sizes, sizes),
        )


def _fit_blocks(
    vectors: np.ndarray,
    random_draws: np.ndarray,
    blocks: list[_Block],
    n_components: int,
    cluster_counts: list[int],
    fit: ReductionConfig,
) -> Columns:
    scores, variances, total_variances = zip(
        *(pca.block_pca_scores(vectors[block.rows], n_components) for block in blocks)
    )
    projections = {"pc": [coords[block.first] for coords, block in zip(scores, blocks)]}
    if fit.with_umap:
        layout_inputs = [
            umap.BlockLayoutInput(
                vectors[block.rows[block.first]],
                np.bincount(block.which),
                initial_positions,
                pc_variances,
            )
            for block, initial_positions, pc_variances in zip(
                blocks, projections["pc"], variances
            )
        ]
        projections["umap"] = umap.compute_block_layouts(layout_inputs, fit.seed)

    variance_ratios = pa.array(
        [
            min(pc_variances.sum() / total, 1.0) if total > 0 else None
            for pc_variances, total in zip(variances, total_variances)
        ]
    )
    outputs = {
        "explained": variance_ratios.take(
            np.arange(len(blocks)).repeat([len(block.rows) for block in blocks])
        )
    }
    for name, distinct_coords in projections.items():
        row_coords = [
            coords[block.which] for coords, block in zip(distinct_coords, blocks)
        ]
        outputs[name] = to_list_vectors(np.vstack(row_coords))
        if name in fit.clustered:
            labels = [
                kmeans.cluster_block(
                    coords, random_draws[block.rows], n_clusters, fit.seed
                )
                for coords, block, n_clusters in zip(row_coords, blocks, cluster_counts)
            ]
            outputs[f"cluster_{name}"] = np.hstack(labels)
    return outputs

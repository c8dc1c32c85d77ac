"""Apply NumPy kernels to skewed groups, where most groups are tiny and one may hold a third of the table.

``groupBy().applyInArrow()`` loads a whole group into one task. The vector operators do that only for groups
that are known to be small. Larger groups are processed in blocks of about
``spark.newsflow.blockRows`` rows, so the input of each task stays bounded as the data grows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, explode, expr, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from newsflow import workers
from newsflow.arrays import to_matrix, to_binary_vectors
from newsflow.runtime import (
    Store,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    observe_metrics,
    ship_package,
    task_count,
)
from newsflow.session import get_block_rows
from newsflow.small_tables import (
    collect_as_arrow,
    hold,
    is_local_relation,
    join_as_literals,
)

# With up to this many groups, models are broadcast and the rows are not shuffled.
_FEW_GROUPS = 32
# Maximum number of groups that can be counted with observed metrics, without a separate aggregation.
_MAX_COUNTED_GROUPS = 1000
# Number of partial summaries of one group that a task merges.
_FAN_IN = 64
# Batch size for kernels with a broadcast model. A kernel may hold several double-precision copies of its batch.
_KERNEL_ROWS = 2048

Columns = Mapping[str, Any]


class Summary(Protocol):
    """A mergeable, bounded-size partial aggregate over some rows of a group."""

    def merge(self, other: Summary) -> Summary:
        """Return the combination of this summary and ``other``."""

    def result(self) -> Columns:
        """Return the group's output values after all its summaries have been merged."""


Summarise = Callable[[pa.Table, pa.Table | None], Summary]


@dataclass(frozen=True)
class Groups:
    """Group size statistics for a DataFrame. Keys must not be null, and ``row_id`` is unique within a group."""

    keys: list[str]
    row_id: str
    sizes: DataFrame
    count: int
    rows: int
    smallest: int
    largest: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], row_id: str = "news_id"
    ) -> Groups:
        """Count the rows of each group."""
        sizes = rows.groupBy(*keys).agg(expr("count(*) AS group_rows"))
        return cls.from_sizes(list(keys), row_id, sizes)

    @classmethod
    def in_passing(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_id: str = "news_id",
        store: bool | Store = True,
    ) -> tuple[DataFrame, Groups]:
        """Compute group sizes with observed metrics, in the pass that materializes the rows if ``store`` is set.

        Keys must be strings or numbers. The counts come from an oversized frequent-items sketch, which is exact until
        it overflows. After that they no longer add up to the row count, and a separate aggregation is run instead.
        """
        top_k_expr = f"approx_top_k(to_json(struct({', '.join(keys)})), {_MAX_COUNTED_GROUPS}, {3 * _MAX_COUNTED_GROUPS})"
        rows, [key_counts, total] = observe_metrics(
            rows, [top_k_expr, "count(*)"], store
        )
        if not key_counts or sum(size for _, size in key_counts) != total:
            return rows, cls.of(rows, keys, row_id)
        sizes = rows.sparkSession.createDataFrame(
            pa.table(list(zip(*sorted(key_counts))), ["label", "group_rows"])
        )
        sizes = sizes.withColumn("label", from_json("label", rows.select(*keys).schema))
        return rows, cls.from_sizes(
            list(keys), row_id, sizes.select("label.*", "group_rows")
        )

    @classmethod
    def from_sizes(cls, keys: list[str], row_id: str, sizes: DataFrame) -> Groups:
        """Build group statistics from the ``keys`` and ``group_rows`` columns of ``sizes``."""
        if is_local_relation(sizes):
            counts = [size for (size,) in sizes.select("group_rows").collect()]
            return cls(
                keys,
                row_id,
                sizes,
                len(counts),
                sum(counts),
                min(counts, default=0),
                max(counts, default=0),
            )
        materialized, metrics = materialize_with_metrics(
            sizes, "count(*)", "sum(group_rows)", "min(group_rows)", "max(group_rows)"
        )
        return cls(keys, row_id, materialized, *metrics)

    @property
    def few(self) -> bool:
        """Whether there are few enough groups to broadcast one model per group."""
        return self.count <= _FEW_GROUPS

    def larger_than(self, limit: int) -> Groups:
        """Return the groups with more than ``limit`` rows."""
        if self.smallest > limit:
            return self
        return self.from_sizes(
            self.keys, self.row_id, self.sizes.where(f"group_rows > {limit}")
        )

    def repeated(self, key: str, values: Sequence[str]) -> Groups:
        """Return the groups that result from replicating every row for each of the ``values`` of an extra ``key``."""
        sizes = self.sizes.withColumn(key, explode(lit(list(values))))
        n_values = len(values)
        return replace(
            self,
            keys=[*self.keys, key],
            sizes=sizes,
            count=n_values * self.count,
            rows=n_values * self.rows,
        )

    def keep(self, models: DataFrame) -> DataFrame:
        """Evaluate ``models`` once: inline them in the query plan for few groups, otherwise materialize them."""
        return hold(models) if self.few else materialize(models)

    def attach(
        self, rows: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a DataFrame that has at most one row per group.

        Row count is a poor size estimate for array columns, so those are broadcast only when there are few groups.
        """
        if self.few and is_local_relation(per_group):
            return join_as_literals(rows, per_group, self.keys, how)
        if self.few or not any(
            isinstance(field.dataType, ArrayType) for field in per_group.schema
        ):
            per_group = broadcast_if_small(per_group, self.count)
        return rows.join(per_group, self.keys, how)

    def block_counts(self, name: str, rows_per_block: int | None = None) -> DataFrame:
        """Return each group's keys and its number of blocks, in a column called ``name``."""
        block_size = rows_per_block or get_block_rows(self.sizes.sparkSession)
        return self.sizes.selectExpr(
            *self.keys, f"ceil(group_rows / {block_size}) AS {name}"
        )

    def map(
        self,
        rows: DataFrame,
        models: DataFrame,
        kernel: Callable[[pa.Table, pa.Table | None], Columns],
        schema: StructType,
        small_models: bool = False,
    ) -> DataFrame:
        """Call ``kernel(block, model)`` for blocks of each group, with that group's rows of ``models``.

        Groups without a model get ``None`` and may share a block. With few groups, or ``small_models`` that fit in
        one broadcast, the rows are not shuffled, and streaming DataFrames are also supported.
        """
        if not (self.few or small_models):
            return self.meet(
                rows, models, lambda block, model: kernel(block, model or None), schema
            )
        keys = self.keys
        broadcast_models = self._broadcast(models)
        arrow_schema = to_arrow_schema(schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unmatched = []
                for key, block in _split_by_key(pa.table(batch), keys).items():
                    if key in broadcast_models.value and None not in key:
                        for start in range(0, len(block), _KERNEL_ROWS):
                            columns = kernel(
                                block.slice(start, _KERNEL_ROWS),
                                broadcast_models.value[key],
                            )
                            yield from _to_arrow_table(
                                columns, arrow_schema
                            ).to_batches()
                    elif None not in key or not broadcast_models.value:
                        unmatched.append(block)
                if unmatched:
                    yield from _to_arrow_table(
                        kernel(pa.concat_tables(unmatched).combine_chunks(), None),
                        arrow_schema,
                    ).to_batches()

        return rows.mapInArrow(map_partition, schema)

    def meet(
        self,
        rows: DataFrame,
        right_rows: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], Columns],
        schema: StructType,
        right_groups: Groups | None = None,
        rows_per_block: int | None = None,
    ) -> DataFrame:
        """Call ``kernel`` for each non-empty block of a group's ``rows`` with each block of its ``right_rows``.

        Without ``right_groups``, each group of ``right_rows`` is treated as a single block.
        """
        block_size = rows_per_block or get_block_rows(rows.sparkSession)
        grid, n_block_pairs = self.block_counts("blocks", block_size), max(
            self.count, math.ceil(self.rows / block_size)
        )
        if right_groups is None:
            grid = grid.selectExpr("*", "1L AS shards")
        else:
            grid = right_groups.attach(
                grid, right_groups.block_counts("shards", block_size)
            )
            n_block_pairs *= math.ceil(
                right_groups.rows / max(right_groups.count, 1) / block_size
            )

        def group_by_block_pair(
            df: DataFrame, hash_col: str, replica_col: str, salt: str
        ) -> GroupedData:
            replicated = self.attach(df, grid).selectExpr(
                "* EXCEPT (blocks, shards)",
                f"pmod(xxhash64({salt}), {hash_col}s) AS {hash_col}",
                f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
            )
            return repartition_and_group(
                replicated, [*self.keys, "block", "shard"], n_block_pairs
            )

        left = group_by_block_pair(rows, "block", "shard", self.row_id)
        right = group_by_block_pair(
            right_rows, "shard", "block", right_groups.row_id if right_groups else "0"
        )
        return map_cogroups(left, right, kernel, schema)

    def aggregate(
        self,
        rows: DataFrame,
        summarise: Summarise,
        result_ddl: str,
        models: DataFrame | None = None,
    ) -> DataFrame:
        """Summarise blocks, tree-reduce each group's summaries, and return its keys and ``result_ddl`` columns."""
        keys = self.keys
        partial_schema = output_schema(rows, keys, "part bigint, summary binary")
        summaries = self._summaries(rows, summarise, models, partial_schema)

        def merge_summaries(
            partials: DataFrame,
            group_keys: list[str],
            finalize: Callable,
            schema: StructType,
        ) -> DataFrame:
            arrow_schema = to_arrow_schema(schema)

            def merge_group(
                key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
                parts = (
                    pickle.loads(item.as_buffer())
                    for batch in batches
                    for item in batch["summary"]
                )
                values = dict(zip(group_keys, key)) | finalize(
                    reduce(lambda left, right: left.merge(right), parts)
                )
                yield from _to_arrow_table(
                    {name: [value] for name, value in values.items()}, arrow_schema
                ).to_batches()

            return repartition_and_group(partials, group_keys, self.count).applyInArrow(
                merge_group, schema
            )

        n_parts = math.ceil(self.largest / get_block_rows(rows.sparkSession))
        while n_parts > _FAN_IN:
            n_parts = math.ceil(n_parts / _FAN_IN)
            partials = summaries.withColumn("part", expr(f"pmod(part, {n_parts})"))
            summaries = merge_summaries(
                partials,
                [*keys, "part"],
                lambda summary: {"summary": pickle.dumps(summary)},
                partial_schema,
            )
        return merge_summaries(
            summaries,
            keys,
            lambda summary: summary.result(),
            output_schema(rows, keys, result_ddl),
        )

    def iterate(
        self, rows: DataFrame, summarise: Summarise, result_ddl: str
    ) -> DataFrame:
        """Repeat :meth:`aggregate`, with each group's previous result as its model, until it converges (``settled``)."""

        def materialize_models(models: DataFrame) -> tuple[DataFrame, list[int]]:
            if not self.few:
                return materialize_with_metrics(models, "count_if(NOT settled)")
            models = hold(models)
            return models, [
                sum(
                    not converged for (converged,) in models.select("settled").collect()
                )
            ]

        fitted, [n_unconverged] = materialize_models(
            self.aggregate(rows, summarise, result_ddl)
        )
        while n_unconverged:
            unconverged_models = fitted.where("NOT settled")
            if n_unconverged == self.count:
                fitted = self.aggregate(rows, summarise, result_ddl, unconverged_models)
            else:
                unconverged_rows = self.attach(
                    rows, unconverged_models.select(*self.keys), "semi"
                )
                updated_models = self.aggregate(
                    unconverged_rows, summarise, result_ddl, unconverged_models
                )
                fitted = (
                    fitted.where("settled")
                    .union(updated_models)
                    .repartition(*self.keys)
                )
            fitted, [n_unconverged] = materialize_models(fitted)
        return fitted

    def _summaries(
        self,
        rows: DataFrame,
        summarise: Callable,
        models: DataFrame | None,
        schema: StructType,
    ) -> DataFrame:
        keys = self.keys
        arrow_schema = to_arrow_schema(schema)
        has_models = models is not None

        def build_summary_row(key: Iterable, part: int, summary: Summary) -> Columns:
            values = dict(zip(keys, key), part=part, summary=pickle.dumps(summary))
            return {name: [value] for name, value in values.items()}

        if not self.few:

            def summarise_block(block: pa.Table, model: pa.Table) -> Columns:
                key = (block[name][0] for name in keys)
                return build_summary_row(
                    key,
                    block["block"][0],
                    summarise(block, model if has_models else None),
                )

            return self.meet(
                rows, models if has_models else self.sizes, summarise_block, schema
            )

        broadcast_models = self._broadcast(models)

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries: dict[tuple, Summary] = {}
            for batch in batches:
                for key, block in _split_by_key(pa.table(batch), keys).items():
                    summary = summarise(block, broadcast_models.value.get(key))
                    summaries[key] = (
                        summaries[key].merge(summary) if key in summaries else summary
                    )
            for key, summary in summaries.items():
                yield from _to_arrow_table(
                    build_summary_row(key, TaskContext.get().partitionId(), summary),
                    arrow_schema,
                ).to_batches()

        return rows.mapInArrow(summarise_partition, schema)

    def _broadcast(self, models: DataFrame | None):
        spark = self.sizes.sparkSession
        ship_package(spark)
        return spark.sparkContext.broadcast(
            {} if models is None else _split_by_key(collect_as_arrow(models), self.keys)
        )


def dispatch_by_group_size(
    rows: DataFrame,
    groups: Groups,
    process_small: Callable[[DataFrame, Groups], DataFrame],
    process_large: Callable[[DataFrame, Groups], DataFrame],
    limit: int | None = None,
) -> DataFrame:
    """Apply ``process_small`` to groups of up to ``limit`` rows (default: one block) and ``process_large`` to the rest."""
    limit = limit or get_block_rows(rows.sparkSession)
    if groups.largest <= limit:
        return process_small(rows, groups)
    if groups.smallest > limit:
        return process_large(rows, groups)
    large_groups = groups.larger_than(limit)
    small_rows, large_rows = (
        large_groups.attach(rows, large_groups.sizes, how) for how in ("anti", "semi")
    )
    return process_small(small_rows, groups).unionByName(
        process_large(large_rows, large_groups)
    )


def map_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, list[slice]], Iterable[Columns]],
    schema: StructType,
    expected_rows: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``kernel(table, spans)`` for batches of complete groups, each sorted by ``order``.

    Every group must fit in one block. Batching amortizes the per-group overhead, which dominates when the
    typical group has only a few rows. ``expected_rows`` only sets the number of tasks.
    """
    spark, keys, arrow_schema = rows.sparkSession, list(keys), to_arrow_schema(schema)
    ship_package(spark)

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, list[slice]]]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            *spans, last_span = _group_spans(table, keys)
            pending = table[last_span].to_batches()
            if spans:
                yield table[: last_span.start], spans
        if pending:
            table = pa.Table.from_batches(pending)
            yield table, [slice(0, len(table))]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, spans in iter_complete_groups(batches):
            for columns in kernel(table.combine_chunks(), spans):
                yield from _to_arrow_table(columns, arrow_schema).to_batches()

    n_partitions = task_count(spark, expected_rows // get_block_rows(spark))
    return (
        rows.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(map_partition, schema)
    )


def materialize_packed(vectors: DataFrame) -> DataFrame:
    """Apply :func:`with_packed_vectors` and materialize the result for reuse across passes."""
    return materialize(with_packed_vectors(vectors))


def with_packed_vectors(vectors: DataFrame) -> DataFrame:
    """Pack a single-precision ``embedding`` into a binary column.

    On every format conversion, Spark copies arrays element by element but binary values in bulk. Packing makes
    every later pass and shuffle several times cheaper.
    """
    if dict(vectors.dtypes)["embedding"] == "array<float>":
        ship_package(vectors.sparkSession)
        pack = arrow_udf(lambda column: to_binary_vectors(to_matrix(column)), "binary")
        vectors = vectors.withColumn("embedding", pack("embedding"))
    return vectors


def repartition_and_group(
    rows: DataFrame, keys: Sequence[str], n_blocks: int = 0
) -> GroupedData:
    """Repartition and group by ``keys``, with parallelism sized for about ``n_blocks`` expensive units of work."""
    ship_package(rows.sparkSession)
    # toDF assigns new expression IDs to the columns. Otherwise Spark refuses to cogroup DataFrames with shared lineage.
    return (
        rows.toDF(*rows.columns)
        .repartition(task_count(rows.sparkSession, n_blocks), *keys)
        .groupBy(*keys)
    )


def grouped(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: StructType,
    n_blocks: int = 0,
) -> DataFrame:
    """Group by ``keys`` and call ``kernel`` for each of about ``n_blocks`` groups. Group sizes must be bounded."""
    arrow_schema = to_arrow_schema(schema)
    return repartition_and_group(rows, keys, n_blocks).applyInArrow(
        lambda block: _to_arrow_table(kernel(block), arrow_schema), schema
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType,
) -> DataFrame:
    """Call ``kernel`` for every group of ``left`` with the matching group of ``right``. Both must be bounded in size."""
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            _to_arrow_table(kernel(left_block, right_block), arrow_schema)
            if len(left_block)
            else arrow_schema.empty_table()
        )

    return left.cogroup(right).applyInArrow(apply_kernel, schema)


def output_schema(
    rows: DataFrame, keep_columns: Sequence[str], extra_ddl: str = ""
) -> StructType:
    """Build a schema from the ``keep_columns`` of ``rows``, followed by the columns declared in ``extra_ddl``."""
    input_schema = rows.schema
    fields = [StructField(name, input_schema[name].dataType) for name in keep_columns]
    return StructType(
        fields + (StructType.fromDDL(extra_ddl).fields if extra_ddl else [])
    )


def build_output_columns(table: pa.Table, **extra_columns: Any) -> Columns:
    """Build a kernel's output from the columns of ``table`` and ``extra_columns``."""
    return dict(zip(table.column_names, table.columns), **extra_columns)


def resolve_group_setting(setting: int | str, table: pa.Table, row: int = 0) -> int:
    """Resolve a setting given as either a constant or the name of a key column with a per-group value."""
    return table[setting][row].as_py() if isinstance(setting, str) else setting


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    """Convert kernel output to an Arrow table. The worker is tuned here because the kernel's imports are complete."""
    workers.reduce_task_overhead()
    workers.release_memory()
    return pa.table([columns[name] for name in arrow_schema.names], schema=arrow_schema)


def _group_spans(table: pa.Table, keys: Sequence[str]) -> list[slice]:
    """Return the row slice of each group in a table that is sorted by ``keys``."""
    is_boundary = np.zeros(len(table) - 1, bool)
    for name in keys:
        current = table[name][1:]
        previous = table[name][:-1]
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_boundary |= differs.to_numpy(zero_copy_only=False)
    bounds = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(table)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _split_by_key(table: pa.Table, keys: Sequence[str]) -> dict[tuple, pa.Table]:
    if len(table) == 0:
        return {}
    order = pc.sort_indices(table, [(name, "ascending") for name in keys])
    sorted_keys = table.select(keys).take(order)
    return {
        tuple(sorted_keys[name][span.start].as_py() for name in keys): table.take(
            order[span]
        )
        for span in _group_spans(sorted_keys, keys)
    }

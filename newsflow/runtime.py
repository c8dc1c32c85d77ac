"""Cluster runtime utilities for shared storage, reliable checkpoints and parallelism."""

from __future__ import annotations

import gc
import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from newsflow.session import get_block_rows, get_broadcast_rows
from newsflow.sources import files

_BLOCKS_PER_TASK = 32
# Shuffles of up to this many vector blocks are too small to be worth splitting into waves (sequential batches).
_WAVE_BLOCKS = 32

# A function that materializes a DataFrame and returns one backed by the stored result.
Store = Callable[[DataFrame], DataFrame]

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A temporary folder stands in only when Spark runs on one machine and the setting is absent.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="newsflow-")
            )
        return context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique path in the shared directory."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so that it is computed once and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def as_files(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet files. Use instead of :func:`materialize` for state in iterative joins.

    A checkpoint retains Spark's size estimate, which every join multiplies. After a few iterations the estimate has
    millions of digits, and planning takes longer than execution. Files report their actual size.
    """
    return _as_parquet(frame, output_folder(frame.sparkSession, None))


@contextmanager
def scratch_files(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`as_files` for large temporary tables, which are deleted when the context exits."""
    with files.temporary_folder(spark, shared_folder(spark)) as temp_dir:
        yield lambda frame: _as_parquet(
            frame, f"{temp_dir}/{uuid.uuid4().hex}", files.HIGH_COMPRESSION_CODEC
        )


@contextmanager
def latest_files(spark: SparkSession) -> Iterator[Store]:
    """Like :func:`scratch_files`, but delete each table as soon as the next one has been written."""
    with ExitStack() as stack:

        def replace_latest(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(scratch_files(spark))(frame)

        yield replace_latest


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so that Spark cleans up the shuffle files of completed stages.

    Spark removes them only after a driver GC, which may not run for half an hour if the driver is mostly idle.
    Until then, shuffle files from every iteration of a loop accumulate on the executors' disks.
    """
    gc.collect()
    spark._jvm.System.gc()


def release_shuffles_if_large(spark: SparkSession, rows: int) -> None:
    """Call :func:`release_shuffles` only if a step processed enough ``rows`` to justify the GC pause."""
    if rows > get_broadcast_rows(spark):
        release_shuffles(spark)


def wave_count(spark: SparkSession, vectors: int, per_wave: int) -> int:
    """Return the number of waves needed to shuffle ``vectors`` rows, ``per_wave`` at a time.

    The wave size is raised to at least ``_WAVE_BLOCKS`` blocks, so that small shuffles are not split.
    """
    return (
        math.ceil(vectors / max(per_wave, _WAVE_BLOCKS * get_block_rows(spark), 1)) or 1
    )


def wave_predicates(keys: Sequence[str], waves: int) -> list[Column]:
    """Return one filter predicate per wave, hash-partitioning rows by ``keys``."""
    if waves == 1:
        return [lit(True)]
    return [pmod(xxhash64(*keys), lit(waves)) == wave for wave in range(waves)]


def run_in_waves(
    process_wave: Callable[[Column], DataFrame],
    keys: Sequence[str],
    waves: int,
    store: Store = as_files,
) -> DataFrame:
    """Run ``process_wave(predicate)`` for each of ``waves`` hash buckets of ``keys`` and union the results.

    Each wave's shuffle files are released before the next starts. With only one wave, the result is not materialized.
    """
    if waves == 1:
        return process_wave(lit(True))
    results = []
    for predicate in wave_predicates(keys, waves):
        results.append(store(process_wave(predicate)))
        release_shuffles(results[-1].sparkSession)
    return reduce(DataFrame.union, results)


def materialize_with_metrics(
    frame: DataFrame, *aggregates: str, store: Store = materialize
) -> tuple[DataFrame, list[int]]:
    """Materialize ``frame`` and compute integer SQL ``aggregates`` in the same pass. Empty input yields zeros."""
    return observe_metrics(
        frame, [f"bigint(coalesce({sql}, 0))" for sql in aggregates], store
    )


def observe_metrics(
    frame: DataFrame, aggregates: Sequence[str], store: bool | Store = True
) -> tuple[DataFrame, list]:
    """Compute bounded-size SQL ``aggregates`` in one pass without a shuffle, materializing ``frame`` if ``store`` is set."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        *(expr(f"{sql} AS figure_{index}") for index, sql in enumerate(aggregates)),
    )
    if store:
        frame = store(observed_df) if callable(store) else materialize(observed_df)
    else:
        observed_df.write.format("noop").mode("append").save()
    return frame, list(observation.get.values())


def collect_if_small(frame: DataFrame, row_weight: int = 1) -> pa.Table | None:
    """Collect ``frame`` if it is within the broadcast row limit, otherwise return ``None``.

    Each row counts as ``row_weight`` rows against the limit, to account for wide rows.
    """
    limit = get_broadcast_rows(frame.sparkSession) // row_weight
    table = frame.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def collect_distinct_values(frame: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a low-cardinality column, such as model names or labels."""
    values = collect_if_small(frame.select(column).distinct())
    if values is None:
        raise ValueError(
            f"The column {column!r} has too many different values to handle them one by one."
        )
    return sorted(values[column].to_pylist())


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to ``frame`` to avoid a shuffle if its row count, ``rows``, is within the limit."""
    return broadcast(frame) if rows <= get_broadcast_rows(frame.sparkSession) else frame


def lookup_side(frame: DataFrame) -> DataFrame:
    """Materialize and count one side of a join, broadcasting it if small to avoid shuffling the other side."""
    materialized_df, [row_count] = materialize_with_metrics(frame, "count(*)")
    return broadcast_if_small(materialized_df, row_count)


def prepare_for_skew_join(aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare an aggregate to be joined back to its source rows on potentially skewed ``keys``.

    Spark splits a skewed join only if it shuffles both sides itself, and an aggregate is already partitioned
    by its keys. Repartitioning by a hash of the keys discards that partitioning.
    """
    return aggregated_df.repartition(xxhash64(*keys))


def content_digest(frame: DataFrame) -> str:
    """Return a checksum of the rows of ``frame`` that is independent of row order and partitioning."""
    return content_digests(frame)[0]


def content_digests(*frames: DataFrame) -> list[str]:
    """Compute the :func:`content_digest` of each DataFrame in a single pass."""

    def hash_rows(index: int, frame: DataFrame) -> DataFrame:
        null_flags_sql = ", ".join(f"isnull(`{name}`)" for name in frame.columns)
        return frame.selectExpr(
            f"{index} AS origin",
            f"CAST(xxhash64(*, {null_flags_sql}) AS decimal(28, 0)) AS hash",
        )

    indices = range(len(frames))
    digest_exprs = [
        f"concat_ws(':', count_if(origin = {i}), sum(if(origin = {i}, hash, NULL)))"
        for i in indices
    ]
    return observe_metrics(
        reduce(DataFrame.union, map(hash_rows, indices, frames)),
        digest_exprs,
        store=False,
    )[1]


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, key)
        if scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def task_count(spark: SparkSession, blocks: int = 0) -> int:
    """Return the partition count for a CPU-bound stage, which Spark would otherwise coalesce based on data size.

    The count grows with ``blocks``, first to balance partition sizes and then to keep each task short.
    """
    base_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        base_partitions,
        min(blocks // 2, 4 * base_partitions),
        blocks // _BLOCKS_PER_TASK,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        staging_dir = (
            f"file:{SparkFiles.getRootDirectory()}"
            if _is_local_mode(spark)
            else shared_folder(spark)
        )
        archive_path = f"{staging_dir}/package/newsflow-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _contexts_with_package.add(spark.sparkContext)


def _as_parquet(frame: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")

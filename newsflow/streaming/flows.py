"""Shared streaming utilities: fault-tolerant sinks and replay of stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from newsflow.runtime import materialize, run_concurrently
from newsflow.sources import files
from newsflow.sources.stages import StageStore
from newsflow.sources.tables import SCHEMAS, read_table

DEFAULT_BATCHES = 3

# SQL expressions that give the original arrival order of each stored table's rows.
_ARRIVAL_ORDER_EXPRS = {
    "news": "unix_seconds(stored_at)",
    "news_feed": "delivery_id",
    "prices": "unix_date(date)",
}


@dataclass(frozen=True)
class Flow:
    """A set of configured stream writers and a function that reads their output so far."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start each query from its last checkpoint with the given ``trigger``, e.g. ``processingTime="1 minute"``."""
        return [
            writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
            for writer in self.writers
        ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of the input table ``table``."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    tables: Sequence[str],
    build_flow: Callable[..., Flow],
    batches: int = DEFAULT_BATCHES,
    settings: object = None,
) -> DataFrame:
    """Backfill a flow from stored ``tables`` and return its result. ``build_flow`` takes one stream per table.

    Rows are copied unchanged to ``{out_dir}/inbox`` in arrival order, split into the given number of ``batches``.
    After each batch, the flow resumes from its checkpoint, processes the new data and stops, like a scheduled run.
    A rerun delivers only the remaining rows. Streams cannot retract rows, so a rerun raises ``ValueError`` if a
    delivered row has been updated or deleted, or if the ``settings`` differ.
    """
    _pin_settings(spark, f"{out_dir}/inbox/_SETTINGS", settings)
    delivery_plans = run_concurrently(
        spark,
        *(
            partial(_plan_deliveries, spark, data_dir, out_dir, table, batches)
            for table in tables
        ),
    )
    flow = None
    for delivery_tasks in zip_longest(*delivery_plans):
        run_concurrently(spark, *filter(None, delivery_tasks))
        flow = flow or build_flow(
            *(
                read_stream(spark, f"{out_dir}/inbox/{table}/*", table)
                for table in tables
            )
        )
        flow.catch_up()
    return flow.result()


def append_to(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet table with exactly-once semantics."""
    return (
        _create_checkpointed_writer(rows, path)
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )


def append_batches(
    rows: DataFrame,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> Flow:
    """Build a flow that transforms each micro-batch and appends it to a Parquet table with exactly-once semantics.

    ``transform`` may use any batch operation. Each batch has its own subdirectory, which is only read once complete.
    """
    spark = rows.sparkSession

    def write_batch(batch_df: DataFrame, number: int) -> None:
        # Evaluate the batch exactly once to update the streaming state, even if its output was committed before a restart.
        materialized_df = materialize(batch_df)
        save_batch(
            spark, path, number, lambda: transform(materialized_df), partition_by
        )

    def read_result() -> DataFrame:
        batch_store = StageStore(spark, path)
        if not (completed_batches := batch_store.series()):
            return transform(spark.createDataFrame([], rows.schema))
        return read_batches(
            spark, path, batch_store.read_table(completed_batches[0]).schema
        ).drop("batch")

    return Flow([for_each_batch(rows, path, write_batch)], read_result)


def for_each_batch(
    rows: DataFrame, path: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer for ``path``. After a restart, ``write_batch`` may receive the last batch again."""
    return _create_checkpointed_writer(rows, path).foreachBatch(write_batch)


def save_batch(
    spark: SparkSession,
    path: str,
    number: int,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> None:
    """Append ``build()`` to a table unless the batch is already committed, so ``build`` only sees earlier batches."""
    StageStore(spark, path).table(f"batch={number:010d}", (), build, partition_by)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all completed batches of a table, with the batch ID in a ``batch`` column."""
    read_schema = StructType(
        list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    ).add("batch", "long")
    if not (completed_batches := StageStore(spark, path).series()):
        return spark.read.schema(read_schema).parquet()
    return (
        spark.read.schema(read_schema)
        .option("basePath", path)
        .parquet(*(f"{path}/{name}" for name in completed_batches))
    )


def latest(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the output of :func:`read_batches` on ``keys``, keeping the row from the latest batch."""
    columns = revisions_df.drop("batch").columns
    return (
        revisions_df.groupBy(*keys)
        .agg(max_by(struct(*columns), "batch").alias("row"))
        .select("row.*")
    )


def earliest(batch_df: DataFrame, timestamp_column: str) -> Column:
    """Return the minimum of a timestamp column as a literal, so that filters can be pushed down to skip old rows."""
    return timestamp_micros(
        lit(batch_df.agg(unix_micros(F.min(timestamp_column))).first()[0]).cast(
            "bigint"
        )
    )


def _create_checkpointed_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    return rows.writeStream.option("checkpointLocation", f"{path}.checkpoint")


def _pin_settings(spark: SparkSession, path: str, settings: object) -> None:
    if not files.exists(spark, path):
        files.write_bytes(spark, path, repr(settings).encode())
    elif (pinned_settings := files.read_bytes(spark, path).decode()) != repr(settings):
        raise ValueError(
            f"This stream was started with the settings {pinned_settings}; use a new folder for {settings!r}."
        )


def _plan_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str, table: str, count: int
) -> list[Callable]:
    """Return callables that each write a batch of pending rows to the inbox. With none pending, plan one empty batch."""
    inbox_dir = f"{out_dir}/inbox/{table}"
    arrival_expr = _ARRIVAL_ORDER_EXPRS[table]
    inbox_store, source_df = StageStore(spark, inbox_dir), read_table(
        spark, data_dir, table
    )
    completed_batches = [
        name
        for name in files.list_names(spark, inbox_dir)
        if inbox_store.finished(name)
    ]
    if completed_batches:
        delivered_df = spark.read.schema(source_df.schema).parquet(
            *(f"{inbox_dir}/{name}" for name in completed_batches)
        )
        if delivered_df.exceptAll(source_df).count():
            raise ValueError(
                f"Rows of {table} that were delivered to {inbox_dir} have changed or gone."
            )
        source_df = materialize(source_df.exceptAll(delivered_df))
    quantiles = [index / count for index in range(1, count + 1)]
    boundaries = (
        source_df.agg(percentile_approx(expr(arrival_expr), quantiles)).first()[0] or []
    )[:-1]
    batch_index_expr = " + ".join(
        ["0", *(f"int({arrival_expr} > {boundary})" for boundary in boundaries)]
    )
    return [
        partial(
            inbox_store.table,
            f"{len(completed_batches) + index:05d}",
            (),
            partial(source_df.where, f"{batch_index_expr} = {index}"),
        )
        for index in range(len(boundaries) + 1)
    ]

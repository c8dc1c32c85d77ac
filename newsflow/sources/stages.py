"""Checkpoint the stages of a long-running job so that a retry resumes where the previous run stopped."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsflow.runtime import output_folder, release_shuffles, wave_predicates
from newsflow.sources import files
from newsflow.sources.csv import read_csv, write_csv, write_matrices
from newsflow.sources.tables import save_table

_log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_FINISHED"
_INJECTED_FAILURE_MESSAGE = "Stopped for a recovery drill"


class StageStore:
    """Stores each stage in its own subdirectory, with a completion marker that is written last.

    The marker contains the stage's schema and a hash of the ``repr`` of its dependencies. A stage is
    recomputed only if it was interrupted or if its inputs or settings have changed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stop_during: str | None = None
    ) -> None:
        """To test recovery, set ``stop_during`` to a stage that should fail mid-write with ``InterruptedError``."""
        self._spark = spark
        self._folder = folder
        self._stop_during = stop_during

    def table(
        self,
        name: str,
        depends_on: object,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Save ``build()`` as Parquet unless the stage is up to date, and return the stored table."""
        self._run(
            name,
            depends_on,
            build,
            partial(
                save_table,
                partition_by=partition_by,
                codec=files.HIGH_COMPRESSION_CODEC,
            ),
        )
        return self.read_table(name)

    def csv(
        self,
        name: str,
        depends_on: object,
        build: Callable[[], DataFrame],
        metadata: object = None,
    ) -> None:
        """Save ``build()`` as CSV unless the stage is up to date. ``metadata`` is stored as JSON; see :meth:`notes`."""
        self._run(name, depends_on, build, write_csv, metadata)

    def matrices(
        self, name: str, depends_on: object, build: Callable[[], DataFrame]
    ) -> None:
        """Save ``build()`` as one numeric CSV matrix per field unless the stage is up to date."""
        self._run(name, depends_on, build, write_matrices)

    def bucketed(
        self,
        name: str,
        depends_on: object,
        build: Callable[[], DataFrame],
        keys: Sequence[str],
        num_buckets: int,
        dealt: bool = False,
        waves: int = 1,
    ) -> DataFrame:
        """Like :meth:`table`, but bucketed and sorted by ``keys`` so that joins on them do not shuffle the table.

        Spark only reads bucketing metadata from the catalog, so the table is registered there temporarily. Set ``dealt``
        to skip the shuffle if the data is already hash-partitioned by ``keys`` into ``num_buckets`` partitions. Writing
        in multiple ``waves`` limits the shuffle data on disk at any one time, but each wave adds a file to every bucket.
        """
        spark = self._spark
        table_name = f"newsflow_{uuid.uuid4().hex}"
        path = unquote(files.qualify_path(spark, f"{self._folder}/{name}"))

        def write_buckets(rows: DataFrame, _: str) -> None:
            rows = rows if dealt else rows.repartition(num_buckets, *keys)
            for wave_index, predicate in enumerate(wave_predicates(keys, waves)):
                writer = files.create_overwrite_writer(
                    rows.filter(predicate), path
                ).options(path=path, compression=files.HIGH_COMPRESSION_CODEC)
                mode = "append" if wave_index else "overwrite"
                writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
                    table_name, "parquet", mode
                )
                if waves > 1:
                    release_shuffles(spark)

        try:
            self._run(name, (depends_on, list(keys), num_buckets), build, write_buckets)
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({self._schema(name).toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({", ".join(keys)}) SORTED BY ({", ".join(keys)}) INTO {num_buckets:d} BUCKETS
                    LOCATION {{path}}""",
                path=path,
            )
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def value(
        self, name: str, depends_on: object, compute: Callable[[], object]
    ) -> Any:
        """Return a small cached JSON value, calling ``compute()`` only if the stage is missing or stale."""
        if self._marker(name).get("digest") != _digest(depends_on):
            self._run(
                name, depends_on, lambda: self._spark.range(0), save_table, compute()
            )
        return self.notes(name)

    def notes(self, name: str) -> Any:
        """Return the metadata stored with a completed stage."""
        return self._finished_marker(name)["notes"]

    def version(self, name: str) -> str:
        """Return the dependency hash of a completed stage, which changes whenever a dependency does."""
        return self._finished_marker(name)["digest"]

    def read_table(self, name: str) -> DataFrame:
        """Read a completed Parquet stage."""
        return self._spark.read.schema(self._schema(name)).parquet(
            f"{self._folder}/{name}"
        )

    def finished(self, name: str) -> bool:
        """Return whether the stage has completed, without checking that it is up to date."""
        return bool(self._marker(name))

    def series(self) -> list[str]:
        """List the completed stages in name order, assuming they were written sequentially in that order."""
        names = [
            name
            for name in files.list_names(self._spark, self._folder)
            if not name.startswith((".", "_"))
        ]
        return names if not names or self.finished(names[-1]) else names[:-1]

    def read_csv(self, name: str, na_columns: Sequence[str] = ()) -> DataFrame:
        """Read a completed CSV stage. Raises ``FileNotFoundError`` rather than return partial output."""
        return read_csv(
            self._spark, f"{self._folder}/{name}", self._schema(name), na_columns
        )

    def _run(
        self,
        name: str,
        depends_on: object,
        build: Callable,
        write: Callable,
        metadata: object = None,
    ) -> None:
        digest = _digest(depends_on)
        if self._marker(name).get("digest") == digest:
            _log.info("Stage %s is up to date.", name)
            return
        _log.info("Running stage %s.", name)
        df = build()
        if name == self._stop_during:
            _fail_in_mid_write(df, f"{self._folder}/{name}", write)
        write(df, f"{self._folder}/{name}")
        marker = json.dumps(
            {"digest": digest, "schema": df.schema.jsonValue(), "notes": metadata}
        )
        files.write_bytes(
            self._spark, f"{self._folder}/{name}/{_COMPLETION_MARKER}", marker.encode()
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._finished_marker(name)["schema"])

    def _finished_marker(self, name: str) -> dict:
        if not (marker := self._marker(name)):
            raise FileNotFoundError(
                f"The stage in {self._folder}/{name} has not been finished."
            )
        return marker

    def _marker(self, name: str) -> dict:
        """Return the parsed completion marker, or an empty dict if it is missing or truncated."""
        path = f"{self._folder}/{name}/{_COMPLETION_MARKER}"
        try:
            return (
                json.loads(files.read_bytes(self._spark, path))
                if files.exists(self._spark, path)
                else {}
            )
        except json.JSONDecodeError:
            return {}


def save_bucketed(
    rows: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    dealt: bool = False,
    folder: str | None = None,
    waves: int = 1,
) -> DataFrame:
    """Save intermediate data with :meth:`StageStore.bucketed` for repeated joins. Defaults to the shared directory."""
    stage_store = StageStore(
        rows.sparkSession, output_folder(rows.sparkSession, folder)
    )
    return stage_store.bucketed(
        uuid.uuid4().hex, (), lambda: rows, keys, num_buckets, dealt, waves
    )


def _digest(depends_on: object) -> str:
    return hashlib.sha256(repr(depends_on).encode()).hexdigest()


def _fail_in_mid_write(rows: DataFrame, path: str, write: Callable) -> None:
    """Inject a failure into each task after it writes its first row."""
    try:
        write(
            rows.filter(
                f"if(monotonically_increasing_id() % 2 = 0, true, raise_error('{_INJECTED_FAILURE_MESSAGE}'))"
            ),
            path,
        )
    except (Py4JJavaError, PySparkException) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    raise InterruptedError(f"{_INJECTED_FAILURE_MESSAGE} while writing {path}.")

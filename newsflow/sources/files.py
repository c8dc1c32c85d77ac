"""Small-file I/O and directory listing on any file system that Spark can write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# For large Parquet tables that are on disk at the same time. Spark's default codec compresses vectors poorly.
HIGH_COMPRESSION_CODEC = "zstd"

_SPARK_OUTPUT_PATTERN = re.compile(r"part-|_|\.spark-staging|\w+=")
# Hadoop's default local file system writes a hidden checksum file next to each file. That doubles the cost of
# small files and makes a file unreadable after another tool edits it.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Estimated cost of opening a file, in bytes read, used when packing small files into partitions.
_OPEN_COST_BYTES = 128 << 10
_LISTING_TASKS_PER_CORE = 4


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subdirectories that Spark treats as hidden, excluding its own temporary and staging directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    hidden_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("[._]*")
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path, hidden_filter)
        if status.isDirectory()
    )
    return [
        f"{folder}/{name}"
        for name in sorted(names)
        if not name.startswith(("_temporary", ".spark-staging"))
    ]


def read_lines(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> DataFrame:
    """Recursively read all files at ``paths`` as text, with glob expansion disabled."""
    return spark.read.options(__globPaths__=False, recursiveFileLookup=True).text(
        list(paths), **options
    )


def read_small_files(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read(session)`` with a session tuned to list and read many small files per task.

    By default, Spark launches one listing task per directory, up to 10,000, and one read task per 32 files, however
    small. A scan keeps the config of the session that created it, so using a copy leaves ``spark`` unchanged.
    """
    scan_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), spark.conf.getAll
    )
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    scan_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    scan_session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    scan_df = read(scan_session)
    # Rebind the result to the original session: a union inherits the session of its left side.
    return spark.createDataFrame([], scan_df.schema).limit(0).union(scan_df)


def list_file_metadata(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of every file under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    metadata = []
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        status = file_iterator.next()
        metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return sorted(metadata)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def create_overwrite_writer(
    df: DataFrame, path: str, only_own_partitions: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``, using dynamic partition overwrite if ``only_own_partitions``.

    Raises ``FileExistsError`` if ``path`` does not look like Spark output, so a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        unexpected_names = [
            name
            for name in list_names(spark, path)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{path} holds {unexpected_names[0]!r}, so it is not a table that may be replaced."
            )
    overwrite_mode = (
        "dynamic" if only_own_partitions and exists(spark, path) else "static"
    )
    return df.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, **_RAW_LOCAL_FS_OPTIONS
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

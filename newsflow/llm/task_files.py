"""Direct file I/O from tasks, for binary formats that have no Spark writer."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


@lru_cache(maxsize=64)
def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def partition_file(
    folder_uri: str, extension: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the file name and an output stream for the current partition.

    Data goes to a temporary file that is renamed on success, so readers never see a failed attempt's partial output.
    """
    fs, folder = locate(folder_uri)
    file_name = f"part-{TaskContext.get().partitionId():07d}.{extension}"
    temp_path = posixpath.join(folder, f".{file_name}.{uuid.uuid4().hex}")
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield file_name, stream
    fs.move(temp_path, posixpath.join(folder, file_name))

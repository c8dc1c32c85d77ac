"""Helpers to reduce per-task overhead in Python workers, which dominates jobs with many short stages."""

from __future__ import annotations

import gc
import sys
import time
from functools import cache, lru_cache
from zipimport import zipimporter

import pyarrow as pa
from pyspark import TaskContext

_freeze_once = cache(gc.freeze)


def reduce_task_overhead() -> None:
    """Reduce the cost of Spark's per-task setup and cleanup in this worker. No-op outside a task.

    After each task Spark runs garbage collection, which scans every object in the loaded libraries unless frozen.
    Before the next task it invalidates the import caches, making each cached zip importer reread its archive's
    directory. Evicting those importers is safe because Python recreates them on demand.
    """
    if TaskContext.get() is None:
        return
    _freeze_once()
    for path, importer in list(sys.path_importer_cache.items()):
        if isinstance(importer, zipimporter):
            del sys.path_importer_cache[path]


def release_memory() -> None:
    """Release unused Arrow memory to the OS, at most four times a second. Reused workers would otherwise retain it."""
    _release_once_per_period(int(4 * time.monotonic()))


@lru_cache(maxsize=1)
def _release_once_per_period(period: int) -> None:
    pa.default_memory_pool().release_unused()

"""SparkSession creation and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.newsflow.blockRows"
BROADCAST_ROWS_KEY = "spark.newsflow.broadcastRows"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle: one ticker can account for a third of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; the jobs also run on any other session."""
    builder = SparkSession.builder.appName("newsflow").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of vectors from one group that a task processes at a time."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "8192"))


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "200000"))

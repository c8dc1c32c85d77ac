from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from newsflow.cli import JOBS
from newsflow.session import BLOCK_ROWS_KEY, BROADCAST_ROWS_KEY, build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Test tables are tiny, so task startup and code compilation dominate the runtime.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.driver.memory": "3g",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Look up results by ``job`` and ``folder``. A module's jobs run concurrently, as tiny jobs are mostly idle."""

    def run_job(job, folder):
        return JOBS[job](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (case["job"], case["folder"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    yield lambda job, folder: futures[job, folder].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows as input tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that groups of more than 48 rows are too large for one task."""
    with session_settings(spark, {BLOCK_ROWS_KEY: 48}):
        yield


@pytest.fixture(params=["one_block", "many_blocks"])
def any_blocks(request):
    """Run a test once with groups that fit in a task and once with groups that do not."""
    if request.param == "many_blocks":
        request.getfixturevalue("small_blocks")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasting for tables of more than a few rows, and turn off AQE partition coalescing."""
    settings = {
        BROADCAST_ROWS_KEY: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield

"""Shared fixtures: a local Spark session and directories of raw test tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorlake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

# Retry failed tasks once to mimic a cluster. The other settings reduce overhead for small jobs.
_TEST_SETTINGS = {
    "spark.master": "local[*,2]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("sensorlake tests", _TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def new_session(spark):
    """Return a factory for sessions with isolated settings and temporary views."""

    def create_session(settings=None):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def side_by_side():
    """Run ``check(**parameters)`` concurrently for all selected cases of a parametrised test.

    Small Spark jobs spend most of their time waiting, so this is several times faster than running
    them sequentially. Each case still passes or fails independently.
    """
    futures = {}

    def get_result(request, check):
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                futures.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        return futures[request.node].result()

    return get_result


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of raw tables that are empty apart from the headers in ``csv_lines``."""
    return write_tables(tmp_path_factory.mktemp("empty"))

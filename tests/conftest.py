"""Shared fixtures for Spark sessions and test data directories."""

import pytest

from tallyhouse.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import LARGE_DATA_SETTINGS, sample_folder, session_with, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Tests inspect stage metrics, which Spark evicts beyond this limit.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    return session_with(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from flowmart.session import build_session
from flowmart.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster with small memory pages.
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("flowmart-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that even small inputs are split into multiple blocks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield

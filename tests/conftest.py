"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from stationbook.operators.skew import MIN_HOT_ROWS_CONF
from stationbook.session import (
    BROADCAST_THRESHOLD_CONF,
    build_session,
    temporary_conf_defaults,
)
from stationbook.sources.store import Store
from tests.support.tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone far from UTC, to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("stationbook-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    """The root directory of the realistic sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_dir):
    """The directory of the sample dataset with the smallest scale factor."""
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A directory of synthetic tables with skewed keys and edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths: split hot keys, disable AQE coalescing and auto-broadcast."""
    settings = {
        MIN_HOT_ROWS_CONF: "4",
        BROADCAST_THRESHOLD_CONF: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_conf_defaults(spark, settings):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Each test data directory in turn. The edge-case dataset uses the large-data code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    """An empty store with no commits."""
    return Store.open(spark, str(tmp_path / "store"))

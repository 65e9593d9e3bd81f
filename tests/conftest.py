"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest
from railtide.session import build_session
from railtide.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import build_edge_case_tables
from tests.support import LARGE_SCALE_CONF, LazyTables, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("railtide-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables(LazyTables(tiny))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


def _get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)

"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from dailylake.session import local_session
from dailylake.sources.lake import Lake
from tests import rough_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session("dailylake-tests", 8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return rough_tables.write_tables(
        tmp_path_factory.mktemp("rough"), rough_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys(rough_tables.generate_tables(), [])
    return rough_tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(params=["sample", "rough"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")

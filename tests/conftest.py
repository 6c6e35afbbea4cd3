"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quarterbook.operators import skew
from quarterbook.session import SHARED_FOLDER_SETTING, build_session
from quarterbook.storage.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        SHARED_FOLDER_SETTING: str(base_dir / "shared"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def at_scale(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths on small inputs: disable auto-broadcast joins and detect hot keys exactly."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample tables with default settings and the edge-case tables with `at_scale`."""
    if request.param == "odd":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark, "test")

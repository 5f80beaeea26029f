"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millwright.operators.skew import SMALL_TASK_ROWS_CONF
from tests.messy import write_messy_data
from tests.support import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Enable skew handling at any row count, so small tables exercise the same code paths as large ones.
        SMALL_TASK_ROWS_CONF: "0",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def plant_data() -> str:
    """Return the path to the sample dataset, which covers twenty production lines over four weeks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_messy_data(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def flooded_data(tmp_path_factory) -> str:
    """Write messy, skewed data in which one line sends a third of all readings within one hour."""
    return write_messy_data(tmp_path_factory.mktemp("flooded"), seed=2, flood=True)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["plant_data", "messy_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)

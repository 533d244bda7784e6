"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support import settings
from tillsight.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillsight-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture
def as_if_huge(spark):
    """Lower the row thresholds so that small inputs exercise the large-data code paths."""
    with settings(spark, {TASK_ROWS_KEY: "16", BROADCAST_ROWS_KEY: "0"}):
        yield


@pytest.fixture(params=["ordinary", "huge"])
def either_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")

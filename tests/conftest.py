"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from penstock.operators.slicing import HOT_KEY_ROWS_SETTING
from penstock.session import configure
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The suite plans thousands of tiny queries; these settings reduce per-query overhead.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small keys are sliced as they would be at scale."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "4")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Lower the maximum partition size so that small files are split as they would be at scale."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(params=["small", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the regular tables with plain windows, then edge-case tables with sliced windows."""
    if request.param == "awkward":
        request.getfixturevalue("sliced")
    return request.getfixturevalue(f"{request.param}_dir")

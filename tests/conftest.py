import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lotflow.settings import MIN_SLICE_ROWS
from lotflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import setting, write_dataset


@pytest.fixture(scope="session")
def spark():
    # The session time zone observes daylight saving and differs from the plant's, to expose any reliance on it.
    # The last two settings only speed up the thousands of small jobs.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even a few hundred rows trigger skew handling."""
    with setting(spark, MIN_SLICE_ROWS.key, 10):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

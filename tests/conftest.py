import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_learnable_tables, write_tables
from tillcast.operators.series import BLOCK_ROWS_SETTING
from tillcast.sources.folders import Folder


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST to expose time-zone-dependent behavior."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest shared dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def chain_dir() -> str:
    """Return the path to the shared dataset with about 17,000 daily training rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def patterned_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("patterned"), **make_learnable_tables())


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def tiny_blocks(settings):
    """Lower the block size so that even small tables span many blocks."""
    settings({BLOCK_ROWS_SETTING: 25})

"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from hailmill.session import build_session
from hailmill.sources.lake import Lake
from tests.made_up import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries run faster with the C2 JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables with about 26,000 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_sample_dir():
    """Path to the sample tables with about 2,600 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small synthetic tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Input directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lake."""
    return Lake(spark, str(tmp_path / "lake"))

"""Tests that partitioned writes scale with input size by adding tasks rather than enlarging them."""

import shutil

import pytest

from hailmill.errors import SPARK_ERRORS
from hailmill.operators.layouts import add_missing_columns
from hailmill.plans import reports
from hailmill.plans.starts import load_clean_trips
from hailmill.schema import CLEAN_SCHEMA
from hailmill.sources.inputs import read_as_stored
from hailmill.sources.lake import Lake
from hailmill.sources.tables import SchemaEvolvingTable

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

PUBLISHING_REPORTS = [
    "analysis_index",
    "latest_year_dashboard",
    "month_analysis",
    "publication_check",
    "refresh_changed_years",
    "replace_redelivered_months",
    "write_clean",
    "year_analysis",
]


@pytest.fixture(scope="module")
def six_files(spark, awkward_dir, tmp_path_factory):
    """A copy of the edge-case tables with the raw trips repartitioned into six files."""
    data_dir = str(tmp_path_factory.mktemp("six") / "tables")
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns("raw_trips.parquet")
    )
    trips_df = read_as_stored(spark, awkward_dir, "raw_trips")
    trips_df.repartition(6).write.parquet(f"{data_dir}/raw_trips.parquet")
    return data_dir


@pytest.fixture
def session(spark):
    """A session with a 16 MB file open cost, where six files fit in one default-sized input split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def count_write_tasks(table):
    return len(
        {path.rpartition("/")[2].split("-")[1] for path in table.read().inputFiles()}
    )


@pytest.mark.parametrize(
    ("method", "split", "tasks"),
    [("replace", "1g", 3), ("append", "128MB", 3), ("append", "8m", 6)],
)
def test_write_caps_input_split_size(
    session, six_files, tmp_path, method, split, tasks
):
    session.conf.set(MAX_PARTITION_BYTES_CONF, split)
    table = Lake(session, str(tmp_path)).clean_trips
    trips_df = load_clean_trips(session, six_files)
    getattr(table, method)(add_missing_columns(trips_df, CLEAN_SCHEMA))
    assert (
        count_write_tasks(table) == tasks and table.read().count() == trips_df.count()
    )
    assert session.conf.get(MAX_PARTITION_BYTES_CONF) == split


def test_failed_write_restores_session_conf(session, six_files, tmp_path):
    trips_df = load_clean_trips(session, six_files).selectExpr(
        "*", "string(raise_error('stop')) AS note"
    )
    with pytest.raises(SPARK_ERRORS, match="USER_RAISED_EXCEPTION"):
        Lake(session, str(tmp_path)).clean_trips.replace(
            add_missing_columns(trips_df, CLEAN_SCHEMA)
        )
    assert MAX_PARTITION_BYTES_CONF not in session.conf.getAll


@pytest.mark.parametrize("name", PUBLISHING_REPORTS)
def test_reports_write_trips_from_small_input_splits(
    session, six_files, monkeypatch, name
):
    def raise_with_task_count(table, df):
        raise InterruptedError(f"{df.rdd.getNumPartitions()} tasks")

    monkeypatch.setattr(SchemaEvolvingTable, "writer", raise_with_task_count)
    with pytest.raises(InterruptedError, match="^3 tasks$"):
        reports()[name](session, six_files)

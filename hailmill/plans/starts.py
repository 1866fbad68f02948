"""Input loaders and scratch lake helpers shared by the reports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators.cleaning import clean_trips
from hailmill.sources.inputs import read_table
from hailmill.sources.lake import Lake
from hailmill.sources.scratch import create_scratch_folder, temporary_folder


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips table."""
    return read_table(spark, data_dir, "raw_trips")


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips and apply the cleaning rules."""
    return clean_trips(load_raw_trips(spark, data_dir))


def load_redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips from redelivered files."""
    return read_table(spark, data_dir, "redelivered_trips")


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup table."""
    return read_table(spark, data_dir, "zones")


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the cluster's shared folder for the lifetime of the application."""
    return Lake(spark, create_scratch_folder(spark))


@contextmanager
def temporary_lake(spark: SparkSession) -> Iterator[Lake]:
    """Yield an empty lake that is deleted on exit, for reports with large intermediate data.

    Materialise the result before leaving the ``with`` block.
    """
    with temporary_folder(spark) as root:
        yield Lake(spark, root)

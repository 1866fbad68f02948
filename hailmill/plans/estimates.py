"""Fast approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators import estimates
from hailmill.operators.cleaning import clean_trips
from hailmill.plans.starts import load_clean_trips, load_raw_trips
from hailmill.schema import PARTITION_KEYS


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fare, distance and duration by month."""
    return estimates.estimate_trip_quantiles(load_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count per month, per year and overall."""
    return estimates.estimate_distinct_routes(load_clean_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which route and hour combinations are heavy hitters by share of all trips."""
    return estimates.approx_frequent_routes(load_clean_trips(spark, data_dir))


def sampled_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly summaries from a 10% sample keyed on source file and row index."""
    trips_with_metadata = load_raw_trips(spark, data_dir).selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    return estimates.summarize_trip_sample(
        clean_trips(trips_with_metadata), [*PARTITION_KEYS, "file_name", "row_index"]
    )

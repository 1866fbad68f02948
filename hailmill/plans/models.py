"""Model reports: fare regression, prediction, forecasting, clustering and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.models import anomalies, demand, prediction, segments, tariff
from hailmill.plans.starts import load_clean_trips, load_raw_trips


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective base fare, per-mile rate and per-minute rate for each year."""
    return tariff.fare_model(load_clean_trips(spark, data_dir))


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip in the latest year, training on earlier years."""
    return prediction.duration_prediction(load_clean_trips(spark, data_dir))


def tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip probability of each trip in the latest year, training on earlier years."""
    return prediction.tip_prediction(load_clean_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quarter-ahead forecast of daily pickups per zone, alongside the actuals."""
    return demand.demand_forecast(load_clean_trips(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their intraday demand profile."""
    return segments.zone_demand_clusters(load_clean_trips(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into five segments and report the size of each."""
    return segments.trip_segments(load_clean_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per trip from distance, duration, fare and pay."""
    return anomalies.trip_anomaly_scores(load_raw_trips(spark, data_dir))

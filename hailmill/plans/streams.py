"""Reports that run each streaming job over all available input and return its result."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import raise_on_errors
from hailmill.operators.deliveries import union_versions
from hailmill.plans import sql_parts as sql
from hailmill.plans.sql_parts import TRIPS
from hailmill.plans.starts import load_raw_trips, temporary_lake, load_zones
from hailmill.sources.inputs import stream_table
from hailmill.sources.raw_files import export_monthly_files
from hailmill.sources.scratch import materialise
from hailmill.streaming.distinct import DistinctTrips
from hailmill.streaming.ingest import Ingest
from hailmill.streaming.job import StreamJob
from hailmill.streaming.lateness import LateTrips
from hailmill.streaming.quality import QualityMonitor
from hailmill.streaming.redelivery import Redeliveries
from hailmill.streaming.spells import BusySpells
from hailmill.streaming.totals import BoroughDemand, HourlyPatterns, SlidingRevenue


def _run_stream_to_completion(
    job_class: type[StreamJob], stream_df: DataFrame, **job_kwargs: object
) -> DataFrame:
    with temporary_lake(stream_df.sparkSession) as lake:
        job = job_class(lake, **job_kwargs)
        job.catch_up(stream_df)
        return materialise(job.result())


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly files in batches of five and return the clean table's monthly totals."""
    with temporary_lake(spark) as lake:
        export_monthly_files(load_raw_trips(spark, data_dir), lake)
        job = Ingest(lake)
        job.run()
        raise_on_errors(job.failures())
        return materialise(job.result())


INGEST_INCREMENTAL_SQL = f"""
SELECT year, month, count(*) AS clean_records, sum(total_amount) AS total_amount,
    sum(seconds) / 60 AS total_minutes, count(*) FILTER (shared_request_flag) AS shared_trips
FROM {TRIPS} GROUP BY ALL
"""


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quality scores while splitting the stream into clean and rejected rows."""
    return _run_stream_to_completion(
        QualityMonitor, stream_table(spark, data_dir, "raw_trips")
    )


STREAM_QUALITY_REPORT_SQL = f"SELECT * FROM {sql.FILE_QUALITY}"


def stream_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly patterns incrementally, without reprocessing whole years."""
    return _run_stream_to_completion(
        HourlyPatterns, stream_table(spark, data_dir, "raw_trips")
    )


STREAM_HOURLY_PATTERNS_SQL = f"SELECT * FROM {sql.HOURS}"


def stream_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by pickup borough in hourly tumbling windows."""
    stream_df = stream_table(spark, data_dir, "raw_trips")
    return _run_stream_to_completion(
        BoroughDemand, stream_df, zones=load_zones(spark, data_dir)
    )


STREAM_BOROUGH_DEMAND_SQL = f"""
SELECT coalesce(borough, 'Unknown') AS borough, date_trunc('hour', pickup_datetime) AS window_start,
    count(*) AS total_trips, sum(fare) AS total_revenue
FROM {TRIPS} LEFT JOIN zones ON location_id = pulocationid GROUP BY ALL
"""


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by operator in seven-day windows with a one-day slide."""
    return _run_stream_to_completion(
        SlidingRevenue, stream_table(spark, data_dir, "raw_trips")
    )


STREAM_SLIDING_REVENUE_SQL = f"""
SELECT operator, first_date, first_date + 6 AS last_date, count(*) AS total_trips,
    sum(fare) AS total_revenue
FROM (SELECT *, pickup_date - CAST(unnest(range(7)) AS INT) AS first_date FROM {TRIPS})
GROUP BY ALL
"""


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream's clean trips and return their daily totals."""
    return _run_stream_to_completion(
        DistinctTrips, stream_table(spark, data_dir, "raw_trips")
    )


STREAM_DISTINCT_TRIPS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS distinct_trips,
    sum(base_passenger_fare) AS total_revenue, sum(trip_miles) AS total_miles
FROM (SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM raw_trips WHERE {sql.IS_CLEAN})
GROUP BY ALL
"""


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-zone sessions of at least three pickups with no gap longer than 15 minutes."""
    return _run_stream_to_completion(
        BusySpells, stream_table(spark, data_dir, "raw_trips")
    )


STREAM_ZONE_BUSY_SPELLS_SQL = f"""
WITH marked AS (
    SELECT pulocationid, pickup_datetime, fare, pickup_datetime - INTERVAL 15 MINUTES
        > lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS fresh
    FROM {TRIPS}
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS n
    FROM marked
)
SELECT pulocationid, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) AS total_trips, sum(fare) AS total_revenue
FROM numbered GROUP BY pulocationid, n HAVING count(*) >= 3
"""


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each monthly file's late trips, using a 24-hour watermark from earlier files."""
    return _run_stream_to_completion(
        LateTrips, stream_table(spark, data_dir, "raw_trips")
    )


STREAM_LATE_TRIPS_SQL = f"""
WITH files AS (
    SELECT year, month, make_date(year, month, 1) AS first_day,
        max(pickup_datetime) FILTER (pickup_date <= last_day(make_date(year, month, 1))) AS reached
    FROM {TRIPS} GROUP BY ALL
),
cutoffs AS (
    SELECT f.year, f.month, max(earlier.reached) - INTERVAL 24 HOURS AS cutoff
    FROM files f LEFT JOIN files earlier ON earlier.first_day < f.first_day GROUP BY ALL
)
SELECT year, month, cutoff,
    count(*) FILTER (cutoff IS NULL OR pickup_datetime >= cutoff) AS on_time_trips,
    count(*) FILTER (pickup_datetime < cutoff) AS late_trips,
    coalesce(sum(fare) FILTER (pickup_datetime < cutoff), 0) AS late_revenue
FROM {TRIPS} JOIN cutoffs USING (year, month) GROUP BY ALL
"""


def stream_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and redelivered streams and summarize each month's latest version."""
    original, redelivered = (
        stream_table(spark, data_dir, table)
        for table in ("raw_trips", "redelivered_trips")
    )
    return _run_stream_to_completion(
        Redeliveries, union_versions(original, redelivered)
    )


STREAM_REDELIVERIES_SQL = f"""
SELECT year, month, delivered_at, count(*) AS total_trips,
    sum(base_passenger_fare) AS total_revenue, sum({sql.filled("tips")}) AS total_tips
FROM {sql.LATEST_VERSION_ROWS} WHERE {sql.IS_CLEAN} GROUP BY ALL
"""

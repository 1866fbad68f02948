"""Data profiling and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators import profiling, quality, repeats
from hailmill.plans.sql_parts import IS_CLEAN, RAW_TRIPS, TRIPS, normalize_code
from hailmill.plans.starts import load_clean_trips, load_raw_trips


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric measures in each monthly file, before cleaning drops or fills values."""
    return profiling.numeric_column_profile(load_raw_trips(spark, data_dir))


NUMERIC_COLUMN_PROFILE_SQL = f"""
SELECT year, month, column_name, count(*) AS row_count, count(*) - count(amount) AS null_count,
    count(*) FILTER (isnan(amount)) AS nan_count, count(*) FILTER (amount < 0) AS negative_count,
    count(*) FILTER (amount = 0) AS zero_count, min(amount) FILTER (NOT isnan(amount)) AS min_value,
    max(amount) FILTER (NOT isnan(amount)) AS max_value,
    avg(amount) FILTER (NOT isnan(amount)) AS mean_value
FROM {RAW_TRIPS} UNPIVOT INCLUDE NULLS (amount FOR column_name IN (trip_miles, base_passenger_fare, tolls,
    bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay))
GROUP BY ALL
"""


def flag_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of each flag to show which are silently coerced to false."""
    return profiling.profile_flag_values(load_raw_trips(spark, data_dir))


FLAG_VALUE_PROFILE_SQL = f"""
SELECT year, flag_name, raw_value, count(*) AS row_count,
    coalesce(raw_value = 'Y', false) AS clean_value
FROM {RAW_TRIPS} UNPIVOT INCLUDE NULLS (raw_value FOR flag_name IN (shared_request_flag,
    shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag))
GROUP BY ALL
"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, which cleaning retains and reports count more than once."""
    return repeats.repeated_trips(load_raw_trips(spark, data_dir))


REPEATED_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, base_passenger_fare, copies,
    file_count, first_file, last_file
FROM (
    SELECT * EXCLUDE (file_year, file_month, period), count(*) AS copies,
        CAST(count(DISTINCT period) AS INT) AS file_count,
        min(period) AS first_file, max(period) AS last_file
    FROM (SELECT *, printf('%04d-%02d', file_year, file_month) AS period FROM raw_trips)
    GROUP BY ALL
)
WHERE copies >= 2
"""


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips picked up outside their file's month, which skew the published metrics."""
    return profiling.summarize_out_of_period_trips(load_clean_trips(spark, data_dir))


OUT_OF_PERIOD_TRIPS_SQL = f"""
SELECT year, month, strftime(pickup_date, '%Y-%m') AS pickup_period,
    CAST(date_diff('month', pickup_date, make_date(year, month, 1)) AS INT) AS months_late,
    count(*) AS total_trips, sum(fare) AS total_revenue, count(*) / max(file_trips) AS file_share
FROM (SELECT *, count(*) OVER (PARTITION BY year, month) AS file_trips FROM {TRIPS})
WHERE months_late <> 0 GROUP BY ALL
"""


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible trips that pass cleaning but distort the averages."""
    return profiling.find_implausible_trips(load_clean_trips(spark, data_dir))


IMPLAUSIBLE_TRIPS_SQL = f"""
SELECT year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles,
    seconds AS trip_seconds, seconds > 21600 AS too_long,
    trip_miles * 3600 > 80 * seconds AS too_fast,
    coalesce(abs(CAST(trip_time AS HUGEINT) - seconds) > 60, false) AS time_mismatch,
    least(tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay) < 0
        AS negative_charge
FROM {TRIPS} WHERE too_long OR too_fast OR time_mismatch OR negative_charge
"""


def base_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dispatching bases by data quality within each year, worst first."""
    return quality.base_quality_ranking(load_raw_trips(spark, data_dir))


BASE_QUALITY_RANKING_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY removed_share DESC) AS INT) AS worst_rank
FROM (
    SELECT year, {normalize_code("dispatching_base_num")} AS base, count(*) AS original_records,
        count(*) FILTER (NOT {IS_CLEAN}) AS removed_records,
        removed_records / original_records AS removed_share
    FROM {RAW_TRIPS} GROUP BY year, base
)
"""


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare drift from the previous monthly file as a Kolmogorov-Smirnov distance."""
    return profiling.compute_fare_distribution_drift(load_clean_trips(spark, data_dir))


FARE_DISTRIBUTION_DRIFT_SQL = f"""
WITH fares AS (
    SELECT year, month, printf('%04d-%02d', year, month) AS period, fare,
        count(*) OVER (PARTITION BY year, month) AS total_trips
    FROM {TRIPS}
),
files AS (
    SELECT *, lag(period) OVER (ORDER BY period) AS previous_period
    FROM (SELECT DISTINCT * EXCLUDE (fare) FROM fares)
),
gaps AS (
    SELECT files.period, sum(if(fares.period = files.period, 1, -1) / fares.total_trips)
        OVER (PARTITION BY files.period ORDER BY fare) AS gap
    FROM files JOIN fares ON fares.period IN (files.period, previous_period)
    WHERE previous_period IS NOT NULL
)
SELECT year, month, total_trips, previous_period, max(abs(gap)) AS ks_distance
FROM files LEFT JOIN gaps USING (period) GROUP BY ALL
"""

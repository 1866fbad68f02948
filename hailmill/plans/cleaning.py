"""Reports on individual cleaning steps, the full cleaning pipeline and its published outputs."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import raise_on_errors
from hailmill.jobs import cleaning as jobs
from hailmill.operators import cleaning, quality
from hailmill.periods import Month, month_predicate
from hailmill.plans import sql_parts as sql
from hailmill.plans.sql_parts import RAW_TRIPS, decimal_sum, rounded, rounded_mean
from hailmill.plans.starts import (
    load_clean_trips,
    load_raw_trips,
    create_scratch_lake,
    temporary_lake,
)
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS, ADDED_COLUMN_TYPES, ROUTE_KEYS
from hailmill.sources.raw_files import export_monthly_files


def require_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with non-null pickup and dropoff timestamps and zones."""
    return cleaning.require_trip_keys(load_raw_trips(spark, data_dir))


REQUIRE_TRIP_KEYS_SQL = f"SELECT * FROM {RAW_TRIPS} WHERE {sql.HAS_KEYS}"


def require_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips whose dropoff time is after their pickup time."""
    return cleaning.require_time_order(load_raw_trips(spark, data_dir))


REQUIRE_TIME_ORDER_SQL = (
    f"SELECT * FROM {RAW_TRIPS} WHERE dropoff_datetime > pickup_datetime"
)


def require_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips whose distance and fare are within the valid ranges."""
    return cleaning.require_valid_ranges(load_raw_trips(spark, data_dir))


REQUIRE_VALID_RANGES_SQL = f"SELECT * FROM {RAW_TRIPS} WHERE {sql.IN_VALID_RANGES}"


def fill_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with missing charges filled with zero."""
    return cleaning.fill_charges(load_raw_trips(spark, data_dir))


FILL_CHARGES_SQL = f"SELECT * REPLACE ({sql.FILLED_CHARGES}) FROM {RAW_TRIPS}"


def normalize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with flag columns converted to booleans."""
    return cleaning.normalize_flags(load_raw_trips(spark, data_dir))


NORMALIZE_FLAGS_SQL = f"SELECT * REPLACE ({sql.BOOLEAN_FLAGS}) FROM {RAW_TRIPS}"


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with their duration in minutes."""
    return cleaning.trip_duration(load_raw_trips(spark, data_dir))


TRIP_DURATION_SQL = (
    f"SELECT *, {sql.DURATION_SECONDS} / 60 AS trip_duration_minutes FROM {RAW_TRIPS}"
)


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with the total amount paid by the rider."""
    return cleaning.total_amount(load_raw_trips(spark, data_dir))


TOTAL_AMOUNT_SQL = f"SELECT *, {sql.TOTAL_AMOUNT} AS total_amount FROM {RAW_TRIPS}"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full trip history after cleaning."""
    return load_clean_trips(spark, data_dir)


CLEAN_TRIPS_SQL = f"SELECT * FROM {sql.CLEAN_TRIPS}"


def write_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cleaned trips to the clean table and read them back."""
    lake = create_scratch_lake(spark)
    jobs.write_clean(load_clean_trips(spark, data_dir), lake)
    return lake.clean_trips.read().drop(*ADDED_COLUMN_TYPES)


WRITE_CLEAN_SQL = CLEAN_TRIPS_SQL


def clean_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Run the cleaning job on one month's raw file and return the published trips."""
    lake = create_scratch_lake(spark)
    target_months = [Month(year, month)]
    export_monthly_files(
        load_raw_trips(spark, data_dir).filter(month_predicate(target_months)), lake
    )
    raise_on_errors(jobs.clean_months(lake, target_months).errors)
    return lake.scan_clean_months(target_months).drop(*ADDED_COLUMN_TYPES)


CLEAN_MONTH_SQL = f"SELECT * FROM {sql.CLEAN_TRIPS} WHERE year = 2024 AND month = 1"


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish all monthly files, and return each month's status."""
    with temporary_lake(spark) as lake:
        export_monthly_files(load_raw_trips(spark, data_dir), lake)
        return jobs.backfill(lake).to_frame(spark).drop("failure")


BACKFILL_SQL = f"""
SELECT year, month, if(original_records > 0, 'success', 'failed') AS status, clean_records,
    quality_score_percent AS quality_score,
    CASE WHEN status = 'failed' THEN printf('no raw file for %d/%02d', year, month) END AS error
FROM {sql.EXPECTED_MONTHS} LEFT JOIN {sql.FILE_QUALITY} USING (year, month)
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each validation rule, per monthly file."""
    return quality.cleaning_funnel(load_raw_trips(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
SELECT year, month, count(*) AS original_records, count(*) FILTER ({sql.HAS_KEYS}) AS with_keys,
    count(*) FILTER ({sql.HAS_KEYS} AND pickup_datetime < dropoff_datetime) AS with_time_order,
    count(*) FILTER ({sql.IS_CLEAN}) AS clean_records
FROM {RAW_TRIPS} GROUP BY ALL
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's JSON quality report and read back its score and trip statistics."""
    lake = create_scratch_lake(spark)
    jobs.write_quality_report(
        quality.quality_report(load_raw_trips(spark, data_dir)), lake
    )
    return lake.quality_reports.read().select(
        *PARTITION_KEYS, "data_quality.*", "statistics.*"
    )


QUALITY_REPORT_SQL = f"""
WITH statistics AS (
    SELECT year, month, count(*) AS total_trips, {rounded_mean("trip_miles")} AS avg_trip_miles,
        {rounded("sum(seconds) / (60 * count(*))")} AS avg_trip_duration_min,
        {rounded_mean("fare")} AS avg_fare_usd, {rounded_mean("tips")} AS avg_tips_usd,
        {rounded(decimal_sum("fare"))} AS total_revenue_usd
    FROM {sql.TRIPS} GROUP BY ALL
)
SELECT files.*, coalesce(COLUMNS('^(total|avg)_'), 0)
FROM {sql.FILE_QUALITY} files LEFT JOIN statistics USING (year, month)
"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows, each with the first validation rule it failed."""
    lake = create_scratch_lake(spark)
    jobs.quarantine_rejected_rows(load_raw_trips(spark, data_dir), lake)
    return lake.rejected_trips.read().select(
        *PARTITION_KEYS,
        "reason",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_miles",
        FARE_COLUMN,
    )


REJECTED_TRIPS_SQL = f"""
SELECT year, month,
    CASE WHEN NOT coalesce({sql.HAS_KEYS}, false) THEN 'missing_key'
        WHEN pickup_datetime >= dropoff_datetime THEN 'time_order'
        WHEN trip_miles > 0 AND trip_miles < 500 AND NOT isnan(trip_miles) THEN 'fare_range'
        ELSE 'miles_range' END AS reason,
    pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles, base_passenger_fare
FROM {RAW_TRIPS} WHERE NOT {sql.IS_CLEAN}
"""

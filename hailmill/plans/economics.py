"""Reports on fares, charges, driver pay and market share."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators import economics
from hailmill.plans.sql_parts import TRIPS
from hailmill.plans.starts import load_clean_trips


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly rider payments into fares, tolls, tax, surcharges and tips."""
    return economics.compute_charge_breakdown(load_clean_trips(spark, data_dir))


CHARGE_BREAKDOWN_SQL = f"""
SELECT year, month, count(*) AS total_trips, sum(fare) AS base_passenger_fare, sum(tolls) AS tolls,
    sum(sales_tax) AS sales_tax, sum(congestion_surcharge) AS congestion_surcharge,
    sum(airport_fee) AS airport_fee, sum(tips) AS tips, sum(bcf) AS bcf,
    sum(total_amount) AS total_amount, avg(total_amount) AS avg_total_amount
FROM {TRIPS} GROUP BY ALL
"""


def driver_pay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver pay per fare dollar, per mile and per hour, by year and operator."""
    return economics.compute_driver_pay_metrics(load_clean_trips(spark, data_dir))


DRIVER_PAY_METRICS_SQL = f"""
SELECT year, operator, count(*) AS total_trips, sum(driver_pay) AS total_pay,
    total_pay / nullif(sum(fare), 0) AS pay_to_fare, total_pay / sum(trip_miles) AS pay_per_mile,
    3600 * total_pay / nullif(sum(seconds), 0) AS pay_per_hour,
    count(*) FILTER (driver_pay > fare) AS trips_paid_above_fare
FROM {TRIPS} GROUP BY year, operator
"""


def distance_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare and tip metrics by year and distance band."""
    return economics.compute_distance_band_metrics(load_clean_trips(spark, data_dir))


DISTANCE_BAND_METRICS_SQL = f"""
SELECT year, list_max([low FOR low IN [0, 1, 2, 5, 10, 20] IF low <= trip_miles]) AS from_miles,
    count(*) AS total_trips, avg(fare) AS avg_fare, sum(fare) / sum(trip_miles) AS fare_per_mile,
    avg(CAST(tips > 0 AS INT)) AS tipped_share, avg(tips) AS avg_tips
FROM {TRIPS} GROUP BY year, from_miles
"""


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare percentiles by year and hour, showing the spread that averages hide."""
    return economics.fare_percentiles(load_clean_trips(spark, data_dir))


FARE_PERCENTILES_SQL = f"""
SELECT year, hour, count(*) AS total_trips, quantile_cont(fare, 0.25) AS p25,
    quantile_cont(fare, 0.5) AS p50, quantile_cont(fare, 0.75) AS p75,
    quantile_cont(fare, 0.95) AS p95
FROM {TRIPS} GROUP BY ALL
"""


def operator_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's monthly share of trips and revenue."""
    return economics.compute_operator_share(load_clean_trips(spark, data_dir))


OPERATOR_SHARE_SQL = f"""
SELECT year, month, operator, count(*) AS total_trips, sum(fare) AS total_revenue,
    count(*) / sum(count(*)) OVER file AS trip_share,
    sum(fare) / nullif(sum(sum(fare)) OVER file, 0) AS revenue_share,
    CAST(rank() OVER (file ORDER BY count(*) DESC) AS INT) AS trip_rank
FROM {TRIPS} GROUP BY year, month, operator WINDOW file AS (PARTITION BY year, month)
"""


def service_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and match rates for shared rides and wheelchair-accessible vehicles."""
    return economics.compute_service_flag_rates(load_clean_trips(spark, data_dir))


SERVICE_FLAG_RATES_SQL = f"""
SELECT year, month, count(*) AS total_trips,
    count(*) FILTER (shared_request_flag) AS shared_requests,
    count(*) FILTER (shared_request_flag AND shared_match_flag) AS shared_matches,
    100 * shared_matches / nullif(shared_requests, 0) AS shared_match_rate,
    count(*) FILTER (wav_request_flag) AS wav_requests,
    count(*) FILTER (wav_request_flag AND wav_match_flag) AS wav_matches,
    100 * wav_matches / nullif(wav_requests, 0) AS wav_match_rate,
    count(*) FILTER (access_a_ride_flag) AS access_a_ride_trips
FROM {TRIPS} GROUP BY year, month
"""


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue change into volume, price and route mix effects."""
    return economics.decompose_revenue_change(load_clean_trips(spark, data_dir))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH old_fares AS (
    SELECT year + 1 AS year, pulocationid, dolocationid, avg(fare) AS old_fare
    FROM {TRIPS} GROUP BY ALL
), years AS (
    SELECT year, count(*) AS trips, fsum(fare) AS revenue, count(old_fare) AS matched_trips,
        coalesce(fsum(fare) FILTER (old_fare IS NOT NULL), 0) AS actual,
        coalesce(fsum(old_fare), 0) AS expected
    FROM {TRIPS} LEFT JOIN old_fares USING (year, pulocationid, dolocationid) GROUP BY year
)
SELECT later.year, later.revenue - earlier.revenue AS revenue_change,
    (later.trips - earlier.trips) * earlier.revenue / earlier.trips AS volume_effect,
    later.actual - later.expected AS price_effect,
    revenue_change - volume_effect - price_effect AS mix_effect,
    later.matched_trips, later.actual / nullif(later.expected, 0) AS fare_index
FROM years later JOIN years earlier ON earlier.year = later.year - 1
"""

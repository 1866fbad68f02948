"""Reports by zone, borough and route."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators import fleet, routes, zones
from hailmill.plans.sql_parts import TRIPS, seconds_between
from hailmill.plans.starts import load_clean_trips, load_zones


def wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider wait times by year, borough and wheelchair request flag."""
    return zones.compute_wait_times(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


WAIT_TIMES_SQL = f"""
SELECT year, coalesce(borough, 'Unknown') AS borough, wav_request_flag AS wav_request,
    count(*) AS total_trips, avg(wait) AS avg_wait, quantile_cont(wait, 0.5) AS p50_wait,
    quantile_cont(wait, 0.9) AS p90_wait
FROM (SELECT *, {seconds_between("request_datetime", "pickup_datetime")} AS wait FROM {TRIPS})
LEFT JOIN zones ON location_id = pulocationid
WHERE wait >= 0 GROUP BY ALL
"""


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups, dropoffs and revenue per zone, enriched with its name and borough."""
    return zones.zone_metrics(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_METRICS_SQL = f"""
WITH starts AS (
    SELECT pulocationid AS location_id, count(*) AS trips, sum(fare) AS fares, avg(fare) AS avg_fare
    FROM {TRIPS} GROUP BY ALL
),
ends AS (SELECT dolocationid AS location_id, count(*) AS trips FROM {TRIPS} GROUP BY ALL)
SELECT location_id, zones.location_id IS NOT NULL AS listed, borough, zone_name,
    coalesce(starts.trips, 0) AS pickups, coalesce(ends.trips, 0) AS dropoffs,
    coalesce(fares, 0) AS total_revenue, avg_fare
FROM zones FULL JOIN starts USING (location_id) FULL JOIN ends USING (location_id)
"""


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hours of every pickup zone in each year."""
    return zones.get_zone_peak_hours(load_clean_trips(spark, data_dir))


ZONE_PEAK_HOURS_SQL = f"""
SELECT year, pulocationid,
    CAST(row_number() OVER (zone_year ORDER BY count(*) DESC, hour) AS INT) AS peak_rank,
    hour, count(*) AS total_trips, avg(fare) AS avg_fare,
    count(*) / sum(count(*)) OVER zone_year AS zone_share
FROM {TRIPS} GROUP BY year, pulocationid, hour
WINDOW zone_year AS (PARTITION BY year, pulocationid) QUALIFY peak_rank <= 5
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by trip count for each year."""
    return routes.get_top_routes(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TOP_ROUTES_SQL = f"""
SELECT year, CAST(row_number() OVER busiest_first AS INT) AS route_rank, pulocationid, dolocationid,
    a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone, count(*) AS total_trips,
    sum(fare) AS total_revenue, avg(trip_miles) AS avg_distance
FROM {TRIPS}
LEFT JOIN zones a ON a.location_id = pulocationid LEFT JOIN zones b ON b.location_id = dolocationid
GROUP BY year, pulocationid, dolocationid, pickup_zone, dropoff_zone
WINDOW busiest_first AS (PARTITION BY year ORDER BY count(*) DESC, pulocationid, dolocationid)
QUALIFY route_rank <= 20
"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borough origin-destination matrix for each year."""
    return zones.compute_borough_flows(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


BOROUGH_FLOWS_SQL = f"""
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY year, from_borough) AS origin_share
FROM (
    SELECT year, coalesce(a.borough, 'Unknown') AS from_borough,
        coalesce(b.borough, 'Unknown') AS to_borough, count(*) AS total_trips,
        sum(fare) AS total_revenue
    FROM {TRIPS}
    LEFT JOIN zones a ON a.location_id = pulocationid
    LEFT JOIN zones b ON b.location_id = dolocationid
    GROUP BY ALL
)
"""


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and cumulative net arrivals per zone to show vehicle surplus or shortage."""
    return zones.zone_hourly_balance(load_clean_trips(spark, data_dir))


ZONE_HOURLY_BALANCE_SQL = f"""
WITH visits AS (
    SELECT pulocationid AS location_id, hour, -1 AS step FROM {TRIPS}
    UNION ALL SELECT dolocationid, CAST(hour(dropoff_datetime) AS INT), 1 FROM {TRIPS}
),
grid AS (
    SELECT location_id, CAST(unnest(range(24)) AS INT) AS hour
    FROM (SELECT DISTINCT location_id FROM visits)
)
SELECT *,
    CAST(sum(net_arrivals) OVER (PARTITION BY location_id ORDER BY hour) AS BIGINT) AS running_net
FROM (
    SELECT location_id, hour, count(*) FILTER (step = -1) AS pickups,
        count(*) FILTER (step = 1) AS dropoffs, dropoffs - pickups AS net_arrivals
    FROM grid LEFT JOIN visits USING (location_id, hour) GROUP BY location_id, hour
)
"""


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50 and p90 travel times by route and six-hour time-of-day bucket."""
    return routes.route_travel_times(load_clean_trips(spark, data_dir))


ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT pulocationid, dolocationid, hour // 6 * 6 AS from_hour, count(*) AS total_trips,
    avg(trip_miles) AS avg_distance, quantile_cont(seconds, 0.5) AS p50_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM {TRIPS} GROUP BY ALL
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that cost more than twice the median fare of their route."""
    return routes.find_route_fare_outliers(load_clean_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles,
    base_passenger_fare, count(*) OVER route AS route_trips,
    quantile_disc(fare, 0.5) OVER route AS route_median
FROM {TRIPS} WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 5 AND fare > 2 * route_median
"""


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from each dropoff to the next pickup in the same zone."""
    return fleet.dropoff_to_next_pickup(load_clean_trips(spark, data_dir))


DROPOFF_TO_NEXT_PICKUP_SQL = f"""
WITH trips AS (
    SELECT year, pulocationid, dolocationid, date_trunc('second', pickup_datetime) AS started,
        date_trunc('second', dropoff_datetime) AS ended
    FROM {TRIPS}
)
SELECT year, dolocationid, count(*) AS dropoffs, count(*) FILTER (gap <= 3600) AS followed,
    avg(gap) FILTER (gap <= 3600) AS avg_gap_seconds
FROM (
    SELECT done.year, done.dolocationid, date_diff('second', done.ended, later.started) AS gap
    FROM trips done ASOF LEFT JOIN trips later
        ON done.dolocationid = later.pulocationid AND done.ended < later.started
)
GROUP BY ALL
"""

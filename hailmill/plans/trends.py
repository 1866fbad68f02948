"""Time series reports on trip demand."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators import fleet, trends
from hailmill.plans.sql_parts import TRIPS
from hailmill.plans.starts import load_clean_trips

_DAILY_TOTALS = f"""(
    SELECT pickup_date, count(fare) AS total_trips, coalesce(sum(fare), 0) AS total_revenue
    FROM (SELECT DATE '2021-01-01' + CAST(i AS INT) AS pickup_date FROM range(1826) t(i))
    LEFT JOIN {TRIPS} USING (pickup_date) GROUP BY ALL
)"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by pickup month, with growth rates and year-to-date revenue."""
    return trends.compute_monthly_trend(load_clean_trips(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', pickup_date) AS first_day,
        CAST(sum(total_trips) AS BIGINT) AS trips, sum(total_revenue) AS revenue
    FROM {_DAILY_TOTALS} GROUP BY ALL
)
SELECT CAST(year(m.first_day) AS INT) AS year, CAST(month(m.first_day) AS INT) AS month,
    m.trips AS total_trips, m.revenue AS total_revenue,
    100 * (m.trips - p.trips) / nullif(p.trips, 0) AS mom_trips_pct,
    100 * (m.trips - y.trips) / nullif(y.trips, 0) AS yoy_trips_pct,
    sum(m.revenue) OVER (PARTITION BY year(m.first_day) ORDER BY m.first_day) AS ytd_revenue
FROM months m
LEFT JOIN months p ON p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.first_day = m.first_day - INTERVAL 1 YEAR
"""


def daily_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled daily series with 7-day and 28-day rolling metrics."""
    return trends.compute_daily_rolling_metrics(load_clean_trips(spark, data_dir))


DAILY_ROLLING_METRICS_SQL = f"""
SELECT *, CAST(sum(total_trips) OVER one_week AS BIGINT) AS trips_7d,
    sum(total_revenue) OVER four_weeks / nullif(sum(total_trips) OVER four_weeks, 0) AS avg_fare_28d
FROM {_DAILY_TOTALS}
WINDOW one_week AS (ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (ORDER BY pickup_date RANGE INTERVAL 27 DAYS PRECEDING)
"""


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, fare and speed by year, weekday and hour."""
    return trends.compute_hour_weekday_profile(load_clean_trips(spark, data_dir))


HOUR_WEEKDAY_PROFILE_SQL = f"""
SELECT year, day_of_week, hour, count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share, avg(fare) AS avg_fare,
    3600 * sum(trip_miles) / nullif(sum(seconds), 0) AS avg_mph
FROM {TRIPS} GROUP BY year, day_of_week, hour
"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by day, month, quarter, year and all time for drill-down analysis."""
    return trends.period_rollup(load_clean_trips(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""
SELECT level, period, count(*) AS total_trips, sum(fare) AS total_revenue, avg(fare) AS avg_fare,
    avg(trip_miles) AS avg_distance
FROM (
    SELECT fare, trip_miles, unnest(['all', 'year', 'quarter', 'month', 'day']) AS level,
        unnest(['all', strftime(pickup_date, '%Y'),
            strftime(pickup_date, '%Y-Q') || quarter(pickup_date),
            strftime(pickup_date, '%Y-%m'), strftime(pickup_date, '%Y-%m-%d')]) AS period
    FROM {TRIPS}
)
GROUP BY ALL
"""


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high or low trip counts, which may indicate events or missing data."""
    return trends.find_unusual_demand_days(load_clean_trips(spark, data_dir))


UNUSUAL_DEMAND_DAYS_SQL = f"""
WITH days AS {_DAILY_TOTALS}
SELECT *, if(total_trips > usual_trips, 'high', 'low') AS kind
FROM (
    SELECT d.pickup_date, d.total_trips, median(e.total_trips) AS usual_trips
    FROM days d JOIN days e ON d.pickup_date - e.pickup_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) = 8
)
WHERE usual_trips > 0 AND (2 * total_trips >= 3 * usual_trips OR 2 * total_trips <= usual_trips)
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day as a proxy for the required fleet size."""
    return fleet.peak_concurrent_trips(load_clean_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH events AS (
    SELECT unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM {TRIPS}
)
SELECT CAST(instant AS DATE) AS pickup_date, count(*) AS total_trips,
    CAST(max(under_way) AS BIGINT) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM (SELECT *, sum(step) OVER (ORDER BY instant) AS under_way FROM events)
WHERE step = 1 GROUP BY ALL
"""

"""Dashboard KPIs and display tables."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import raise_on_errors
from hailmill.jobs.analysis import analyse_all
from hailmill.jobs.cleaning import write_clean
from hailmill.jobs.dashboard import Dashboard
from hailmill.jobs.end_to_end import run_end_to_end
from hailmill.operators import display, insights
from hailmill.operators.documents import analysis_index
from hailmill.operators.metrics import hourly_patterns, trip_summary, weekday_patterns
from hailmill.periods import DEFAULT_YEARS, year_predicate
from hailmill.plans.sql_parts import HOURS, YEARLY_SUMMARIES, TRIPS, WEEKDAY_PATTERNS
from hailmill.plans.starts import load_clean_trips, load_raw_trips, temporary_lake
from hailmill.sources.documents import AnalysisFolder
from hailmill.sources.raw_files import export_monthly_files
from hailmill.sources.scratch import materialise, create_scratch_folder


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (raw files, clean table, documents, index) and return overall KPIs."""
    with temporary_lake(spark) as lake:
        export_monthly_files(load_raw_trips(spark, data_dir), lake)
        kpis, errors = run_end_to_end(lake)
        raise_on_errors(errors)
        return materialise(kpis)


OVERALL_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    coalesce(sum(total_revenue) / sum(total_trips), 0) AS avg_fare,
    CAST(count(*) AS INT) AS years_count
FROM {YEARLY_SUMMARIES} WHERE year BETWEEN 2021 AND 2025
"""


def latest_year_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's hourly and day-of-week KPIs from its published document."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        raise_on_errors(analyse_all(lake))
        return materialise(Dashboard(lake).year_headlines())


LATEST_YEAR_DASHBOARD_SQL = f"""
WITH latest AS (
    SELECT max(year) AS year, string_agg(year, ',' ORDER BY year) AS available_years
    FROM {YEARLY_SUMMARIES} WHERE year BETWEEN 2021 AND 2025
),
by_hour AS (
    SELECT year, first(hour ORDER BY total_trips DESC, hour) AS busiest_hour,
        max(total_trips) AS busiest_hour_trips,
        first(hour ORDER BY avg_fare DESC, hour) AS highest_fare_hour,
        max(avg_fare) AS highest_avg_fare
    FROM {HOURS} GROUP BY year
),
by_day AS (
    SELECT year, count(*) FILTER (isodow(pickup_date) <= 5) AS weekday_trips,
        count(*) FILTER (isodow(pickup_date) > 5) AS weekend_trips
    FROM {TRIPS} GROUP BY year
)
SELECT * FROM latest JOIN by_hour USING (year) JOIN by_day USING (year)
"""


def _publish_and_load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish just the index, in one pass over the trips, and load it as the dashboard does."""
    folder = AnalysisFolder(spark, create_scratch_folder(spark))
    trips = load_clean_trips(spark, data_dir).filter(year_predicate(DEFAULT_YEARS))
    folder.index.write(analysis_index(trip_summary(trips)))
    return Dashboard(folder).summaries


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years selectable in the dashboard, according to the published index."""
    return insights.available_years(_publish_and_load_index(spark, data_dir))


AVAILABLE_YEARS_SQL = (
    f"SELECT DISTINCT year FROM {TRIPS} WHERE year BETWEEN 2021 AND 2025"
)


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year in the published index, which the dashboard shows by default."""
    return insights.get_latest_year(_publish_and_load_index(spark, data_dir))


LATEST_YEAR_SQL = f"{AVAILABLE_YEARS_SQL} ORDER BY year DESC LIMIT 1"


def monthly_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread each year's trip count and revenue evenly over 12 months for comparison across years."""
    return insights.compute_monthly_run_rate(
        trip_summary(load_clean_trips(spark, data_dir))
    )


MONTHLY_RUN_RATE_SQL = f"""
SELECT year, month, printf('%04d-%02d', year, month) AS year_month, total_trips // 12 AS trips,
    total_revenue / 12 AS revenue
FROM (SELECT *, CAST(unnest(range(1, 13)) AS INT) AS month FROM {YEARLY_SUMMARIES})
"""


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue by day of week from the trip count and published average fare."""
    weekday_metrics = weekday_patterns(load_clean_trips(spark, data_dir))
    return insights.with_estimated_revenue(weekday_metrics).drop(
        "day_name", "avg_distance"
    )


WEEKDAY_REVENUE_SQL = f"""
SELECT year, day_of_week, total_trips, avg_fare, total_trips * avg_fare AS total_revenue
FROM {WEEKDAY_PATTERNS}
"""


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekdays with weekends, using both Saturday-Sunday and Friday-Saturday definitions."""
    weekends = (insights.SATURDAY_SUNDAY, insights.FRIDAY_SATURDAY)
    weekday_metrics = weekday_patterns(load_clean_trips(spark, data_dir))
    return insights.weekday_vs_weekend(weekday_metrics, weekends=weekends)


WEEKDAY_VS_WEEKEND_SQL = " UNION ALL ".join(f"""
    SELECT year, '{weekend_days}' AS weekend_days,
        if(day_of_week IN ({weekend_days}), 'weekend', 'weekday') AS day_class,
        CAST(sum(total_trips) AS BIGINT) AS total_trips, avg(total_revenue) AS avg_revenue_per_day
    FROM ({WEEKDAY_REVENUE_SQL}) GROUP BY ALL
    """ for weekend_days in ("1,7", "6,7"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hours of each year."""
    return insights.peak_hours(hourly_patterns(load_clean_trips(spark, data_dir)))


PEAK_HOURS_SQL = f"""
SELECT year,
    CAST(row_number() OVER (PARTITION BY year ORDER BY total_trips DESC, hour) AS INT) AS peak_rank,
    hour, total_trips, avg_fare
FROM {HOURS} QUALIFY peak_rank <= 5
"""


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour of each year and its trip count."""
    return insights.busiest_hour(hourly_patterns(load_clean_trips(spark, data_dir)))


BUSIEST_HOUR_SQL = (
    f"SELECT year, hour, total_trips FROM ({PEAK_HOURS_SQL}) WHERE peak_rank = 1"
)


def highest_fare_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the highest average fare in each year."""
    return insights.highest_fare_hour(
        hourly_patterns(load_clean_trips(spark, data_dir))
    )


HIGHEST_FARE_HOUR_SQL = f"""
SELECT DISTINCT ON (year) year, hour, avg_fare FROM {HOURS} ORDER BY year, avg_fare DESC, hour
"""

_FORMATTED_TRIPS = "format('{:,}', total_trips) AS total_trips"
_FORMATTED_AVERAGES = """printf('$%.2f', avg_fare) AS avg_fare,
    printf('%.2f mi', avg_distance) AS avg_distance"""


def annual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the yearly summaries for display."""
    return display.format_annual_table(trip_summary(load_clean_trips(spark, data_dir)))


ANNUAL_TABLE_SQL = f"""
SELECT year, {_FORMATTED_TRIPS}, format('${{:,.2f}}', total_revenue) AS total_revenue, {_FORMATTED_AVERAGES},
    printf('%.1f min', avg_duration) AS avg_duration, printf('$%.2f', avg_tips) AS avg_tips
FROM {YEARLY_SUMMARIES}
"""


def hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each year's hourly patterns for display."""
    return display.format_hourly_table(
        hourly_patterns(load_clean_trips(spark, data_dir))
    )


HOURLY_TABLE_SQL = f"""
SELECT year, printf('%02d:00', hour) AS hour, {_FORMATTED_TRIPS}, {_FORMATTED_AVERAGES} FROM {HOURS}
"""


def weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each year's day-of-week patterns and estimated revenue for display."""
    return display.format_weekly_table(
        weekday_patterns(load_clean_trips(spark, data_dir))
    )


WEEKLY_TABLE_SQL = f"""
SELECT year, day_name, {_FORMATTED_TRIPS},
    format('${{:,.2f}}', total_trips * avg_fare) AS total_revenue, {_FORMATTED_AVERAGES}
FROM {WEEKDAY_PATTERNS}
"""

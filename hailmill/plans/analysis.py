"""Trip metric reports, as tables and as published documents."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import raise_on_errors
from hailmill.jobs.analysis import analyse_all, analyse_months, analyse_years
from hailmill.jobs.cleaning import write_clean
from hailmill.operators import metrics
from hailmill.operators.documents import flatten_analysis, explode_index_summaries
from hailmill.plans import sql_parts as sql
from hailmill.plans.sql_parts import PATTERN_MEASURES, SUMMARY_MEASURES, TRIPS
from hailmill.plans.starts import load_clean_trips, temporary_lake
from hailmill.sources.scratch import materialise


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, averages, tips and shared-ride rate by year."""
    return metrics.trip_summary(load_clean_trips(spark, data_dir))


TRIP_SUMMARY_SQL = f"SELECT * FROM {sql.YEARLY_SUMMARIES}"


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``trip_summary`` metrics by year and pickup month."""
    return metrics.monthly_metrics(load_clean_trips(spark, data_dir)).orderBy(
        "year", "month"
    )


MONTHLY_METRICS_SQL = f"""
SELECT year, CAST(month(pickup_date) AS INT) AS month, {SUMMARY_MEASURES}
FROM {TRIPS} GROUP BY ALL ORDER BY 1, 2
"""


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average fare and average distance by year and hour of day."""
    return metrics.hourly_patterns(load_clean_trips(spark, data_dir)).orderBy(
        "year", "hour"
    )


HOURLY_PATTERNS_SQL = f"SELECT * FROM {sql.HOURS} ORDER BY year, hour"


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average fare and average distance by year and day of week."""
    return metrics.weekday_patterns(load_clean_trips(spark, data_dir)).orderBy(
        "year", "day_of_week"
    )


WEEKDAY_PATTERNS_SQL = (
    f"SELECT * FROM {sql.WEEKDAY_PATTERNS} ORDER BY year, day_of_week"
)


def _sections_sql(period_columns: str) -> str:
    return f"""
    SELECT {period_columns}, 'summary' AS section, 0 AS bucket, CAST(NULL AS VARCHAR) AS day_name,
        {SUMMARY_MEASURES}
    FROM {TRIPS} GROUP BY {period_columns}
    UNION ALL BY NAME
    SELECT {period_columns}, 'hourly_patterns' AS section, hour AS bucket, {PATTERN_MEASURES}
    FROM {TRIPS} GROUP BY ALL
    UNION ALL BY NAME
    SELECT {period_columns}, 'day_of_week_patterns' AS section, day_of_week AS bucket, day_name,
        {PATTERN_MEASURES}
    FROM {TRIPS} GROUP BY ALL
    """


def month_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly analysis documents and return them flattened to one row per entry."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        raise_on_errors(analyse_months(lake))
        return materialise(flatten_analysis(lake.month_documents.read()))


MONTH_ANALYSIS_SQL = _sections_sql("year, month")


def year_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly analysis documents and return them flattened to one row per entry."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        raise_on_errors(analyse_years(lake))
        return materialise(flatten_analysis(lake.year_documents.read()))


YEAR_ANALYSIS_SQL = f"""
{_sections_sql("year")}
UNION ALL BY NAME
SELECT year, 'monthly_metrics' AS section, CAST(month(pickup_date) AS INT) AS bucket,
    {SUMMARY_MEASURES}
FROM {TRIPS} GROUP BY ALL
"""


def analysis_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse all years and return the published index, flattened to one row per year."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        raise_on_errors(analyse_all(lake))
        return materialise(explode_index_summaries(lake.index.read()))


ANALYSIS_INDEX_SQL = f"""
SELECT year, CAST(row_number() OVER (ORDER BY year) AS INT) AS list_position,
    CAST(count(*) OVER () AS INT) AS total_years, * EXCLUDE (year)
FROM {sql.YEARLY_SUMMARIES} WHERE year BETWEEN 2021 AND 2025
"""

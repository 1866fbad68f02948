"""Reports on redelivered monthly files."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import raise_on_errors
from hailmill.functions import aliased_columns
from hailmill.functions.numbers import exact_sum
from hailmill.jobs import reconciliation, redelivery
from hailmill.jobs.analysis import analyse_all, analyse_months, analyse_years
from hailmill.jobs.cleaning import write_clean, write_quality_report
from hailmill.operators import deliveries
from hailmill.operators.quality import quality_report
from hailmill.plans import sql_parts as sql
from hailmill.plans.sql_parts import decimal_sum, rounded, rounded_mean
from hailmill.plans.starts import (
    load_clean_trips,
    load_raw_trips,
    load_redelivered_trips,
    temporary_lake,
)
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS
from hailmill.sources.scratch import materialise


def replace_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest deliveries to the clean table and return its monthly totals."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        write_quality_report(quality_report(load_raw_trips(spark, data_dir)), lake)
        redelivery.replace_redelivered_months(
            lake, load_redelivered_trips(spark, data_dir)
        )

        agg_exprs = aliased_columns(
            clean_records="count(*)", total_revenue=exact_sum(FARE_COLUMN)
        )
        monthly_totals = (
            lake.clean_trips.read().groupBy(*PARTITION_KEYS).agg(*agg_exprs)
        )
        return materialise(
            lake.quality_reports.read()
            .select(*PARTITION_KEYS, "delivered_at", "data_quality.original_records")
            .join(monthly_totals, list(PARTITION_KEYS), "left")
            .fillna(0)
        )


REPLACE_REDELIVERED_MONTHS_SQL = f"""
SELECT year, month, delivered_at, count(*) AS original_records,
    count(*) FILTER ({sql.IS_CLEAN}) AS clean_records,
    {decimal_sum(f"if({sql.IS_CLEAN}, base_passenger_fare, 0)")} AS total_revenue
FROM {sql.LATEST_VERSION_ROWS} GROUP BY ALL
"""


def refresh_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the years affected by redeliveries and return the stored yearly summaries."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        raise_on_errors(analyse_years(lake))
        redelivery.replace_redelivered_months(
            lake, load_redelivered_trips(spark, data_dir)
        )
        redelivery.refresh_changed_years(lake)
        summaries = lake.year_documents.read().selectExpr(
            "year",
            "revision IS NOT NULL AS refreshed",
            "coalesce(revision.previous_trips, summary.total_trips) AS previous_trips",
            "summary.total_trips",
            "summary.total_revenue",
            "summary.avg_fare",
        )
        return materialise(summaries)


REFRESH_CHANGED_YEARS_SQL = f"""
WITH before AS (SELECT year, count(*) AS trips FROM {sql.CLEAN_TRIPS} GROUP BY year),
after AS (
    SELECT year, count(*) AS total_trips,
        {rounded(decimal_sum("base_passenger_fare"))} AS total_revenue,
        {rounded_mean("base_passenger_fare")} AS avg_fare
    FROM {sql.LATEST_VERSION_ROWS} WHERE {sql.IS_CLEAN} GROUP BY year
)
SELECT year, year IN (SELECT file_year FROM redelivered_trips) AS refreshed,
    coalesce(trips, 0) AS previous_trips, total_trips, total_revenue, avg_fare
FROM after LEFT JOIN before USING (year)
"""


def publication_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents are stale or missing after redeliveries, before the next refresh."""
    with temporary_lake(spark) as lake:
        write_clean(load_clean_trips(spark, data_dir), lake)
        write_quality_report(quality_report(load_raw_trips(spark, data_dir)), lake)
        raise_on_errors(analyse_months(lake) | analyse_all(lake))
        redelivery.replace_redelivered_months(
            lake, load_redelivered_trips(spark, data_dir)
        )
        return materialise(reconciliation.publication_check(lake))


def _check_sql(document_type: str, month_expr: str, published_rows: str) -> str:
    select_list = f"""year, {month_expr} AS month, count(*) FILTER ({sql.IS_CLEAN}) AS trips,
        {rounded(decimal_sum(f"if({sql.IS_CLEAN}, base_passenger_fare, 0)"))} AS revenue"""
    return f"""
    SELECT '{document_type}' AS document, coalesce(s.year, p.year) AS year,
        coalesce(s.month, p.month) AS month,
        coalesce(s.trips, 0) AS stored_trips, p.trips AS published_trips,
        coalesce(s.revenue, 0) AS stored_revenue, p.revenue AS published_revenue,
        CASE stored_trips = p.trips AND stored_revenue = p.revenue
            WHEN true THEN 'current' WHEN false THEN 'stale' ELSE 'missing' END AS status
    FROM (SELECT {select_list} FROM {sql.LATEST_VERSION_ROWS} WHERE {sql.IS_CLEAN} GROUP BY 1, 2) s
    FULL JOIN (SELECT {select_list} FROM {published_rows} GROUP BY 1, 2) p
        ON s.year = p.year AND s.month IS NOT DISTINCT FROM p.month
    """


_ANALYSED_YEARS = f"{sql.CLEAN_TRIPS} WHERE year BETWEEN 2021 AND 2025"

PUBLICATION_CHECK_SQL = f"""
{_check_sql("quality_report", "month", sql.LATEST_VERSION_ROWS)}
UNION ALL {_check_sql("month_analysis", "month", sql.CLEAN_TRIPS)}
UNION ALL {_check_sql("year_analysis", "CAST(NULL AS INT)", _ANALYSED_YEARS)}
UNION ALL {_check_sql("index", "CAST(NULL AS INT)", _ANALYSED_YEARS)}
"""


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows in each redelivery."""
    return deliveries.diff_redeliveries(
        load_raw_trips(spark, data_dir), load_redelivered_trips(spark, data_dir)
    )


REDELIVERY_DIFF_SQL = f"""
WITH deliveries AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY year, month ORDER BY delivered_at) AS replaces
    FROM (SELECT DISTINCT year, month, delivered_at FROM {sql.with_file_period("redelivered_trips")})
),
new_rows AS (FROM {sql.ALL_VERSION_ROWS} WHERE delivered_at IS NOT NULL),
old_rows AS (
    SELECT v.* REPLACE (d.delivered_at AS delivered_at)
    FROM {sql.ALL_VERSION_ROWS} v JOIN deliveries d
        ON v.year = d.year AND v.month = d.month AND v.delivered_at IS NOT DISTINCT FROM d.replaces
),
sides AS (
    SELECT 'old' AS side, * FROM old_rows
    UNION ALL SELECT 'new', * FROM new_rows
    UNION ALL SELECT 'both', * FROM (FROM old_rows INTERSECT ALL FROM new_rows)
)
SELECT year, month, delivered_at, count(*) FILTER (side = 'old') AS previous_rows,
    count(*) FILTER (side = 'new') AS delivered_rows,
    count(*) FILTER (side = 'both') AS unchanged_rows,
    previous_rows - unchanged_rows AS removed_rows, delivered_rows - unchanged_rows AS added_rows
FROM sides GROUP BY year, month, delivered_at
"""

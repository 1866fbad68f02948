"""KPIs derived from the published summaries and patterns.

The inputs are deliberately already rounded, so each KPI can be reconciled by hand with the
published tables. They may come from ``metrics`` or from saved documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import month_index, month_label
from hailmill.functions.numbers import exact_mean, exact_sum, safe_divide
from hailmill.operators.metrics import YEAR_KEYS
from hailmill.operators.ranking import get_top_k_per_group

# Weekend definitions as day-of-week numbers, with Sunday as 1.
SATURDAY_SUNDAY = (1, 7)
FRIDAY_SATURDAY = (6, 7)


def overall_kpis(summaries: DataFrame) -> DataFrame:
    """Aggregate all years into one row with a trip-weighted mean fare; empty input gives zeros."""
    totals = summaries.agg(
        *aliased_columns(
            total_trips="coalesce(sum(total_trips), 0)",
            total_revenue=f"coalesce({exact_sum('total_revenue')}, 0D)",
            years_count="CAST(count(*) AS int)",
        )
    )
    return totals.selectExpr(
        "total_trips",
        "total_revenue",
        f"coalesce({safe_divide('total_revenue', 'total_trips')}, 0D) AS avg_fare",
        "years_count",
    )


def available_years(summaries: DataFrame) -> DataFrame:
    """Return the years that have a summary, in ascending order."""
    return summaries.select("year").distinct().orderBy("year")


def get_latest_year(summaries: DataFrame) -> DataFrame:
    """Return the latest year that has a summary, or an empty DataFrame if there is none."""
    return summaries.agg(*aliased_columns(year="max(year)")).filter("year IS NOT NULL")


def compute_monthly_run_rate(summaries: DataFrame) -> DataFrame:
    """Divide each year's totals evenly over twelve months, even if the year is incomplete."""
    return summaries.selectExpr("*", "explode(sequence(1, 12)) AS month").select(
        "year",
        "month",
        *aliased_columns(
            year_month=month_label(month_index()),
            trips="total_trips div 12",
            revenue="total_revenue / 12",
        ),
    )


def with_estimated_revenue(weekly: DataFrame) -> DataFrame:
    """Add ``total_revenue``, estimated as trips times the published mean fare."""
    return weekly.selectExpr("*", "total_trips * avg_fare AS total_revenue")


def weekday_vs_weekend(
    weekly: DataFrame,
    by: Sequence[str] = YEAR_KEYS,
    weekends: Sequence[Sequence[int]] = (SATURDAY_SUNDAY,),
) -> DataFrame:
    """Compare weekday and weekend trips and mean estimated revenue for each weekend definition.

    The mean is over the days of the week that have trips, not over calendar dates.
    """
    weekend_arrays = ", ".join(f"array({_format_day_list(days)})" for days in weekends)
    return (
        with_estimated_revenue(weekly)
        .selectExpr("*", f"explode(array({weekend_arrays})) AS weekend")
        .groupBy(
            *by,
            *aliased_columns(
                weekend_days="array_join(CAST(weekend AS array<string>), ',')",
                day_class="IF(array_contains(weekend, day_of_week), 'weekend', 'weekday')",
            ),
        )
        .agg(
            *aliased_columns(
                total_trips="sum(total_trips)",
                avg_revenue_per_day=exact_mean("total_revenue"),
            )
        )
    )


def peak_hours(
    hourly: DataFrame, by: Sequence[str] = YEAR_KEYS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` hours by trip count; ties go to the earlier hour."""
    ranked = get_top_k_per_group(hourly, by, "total_trips DESC, hour", k, "peak_rank")
    return ranked.select(*by, "peak_rank", "hour", "total_trips", "avg_fare")


def busiest_hour(hourly: DataFrame, by: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Return the hour with the most trips; ties go to the earlier hour."""
    return _get_top_hour(hourly, by, "total_trips")


def highest_fare_hour(hourly: DataFrame, by: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Return the hour with the highest published mean fare; ties go to the earlier hour."""
    return _get_top_hour(hourly, by, "avg_fare")


def year_headlines(
    hourly: DataFrame, weekly: DataFrame, weekend_days: Sequence[int] = SATURDAY_SUNDAY
) -> DataFrame:
    """Return each year's busiest hour, highest-fare hour, and weekday and weekend trip counts."""
    busiest = busiest_hour(hourly).toDF("year", "busiest_hour", "busiest_hour_trips")
    highest_fare = highest_fare_hour(hourly).toDF(
        "year", "highest_fare_hour", "highest_avg_fare"
    )
    is_weekend = f"day_of_week IN ({_format_day_list(weekend_days)})"
    trip_counts = weekly.groupBy("year").agg(
        *aliased_columns(
            weekday_trips=f"sum(IF({is_weekend}, 0, total_trips))",
            weekend_trips=f"sum(IF({is_weekend}, total_trips, 0))",
        )
    )
    return busiest.join(highest_fare, "year").join(trip_counts, "year")


def year_overview(
    summaries: DataFrame,
    documents: DataFrame,
    weekend_days: Sequence[int] = SATURDAY_SUNDAY,
) -> DataFrame:
    """Enrich each yearly summary with its document's ``status`` and any available metrics."""
    sections = ("summary", "monthly_metrics", "hourly_patterns", "day_of_week_patterns")
    has_missing_section = " OR ".join(f"{section} IS NULL" for section in sections)
    hour_sort_keys = (
        "transform(hourly_patterns, h -> struct(h.total_trips, -h.hour AS back))"
    )
    weekend_patterns = f"filter(day_of_week_patterns, d -> d.day_of_week IN ({_format_day_list(weekend_days)}))"
    detail_cols = aliased_columns(
        status=f"IF({has_missing_section}, 'missing_section', 'ok')",
        busiest_hour=f"-array_max({hour_sort_keys}).back",
        weekend_trips=f"aggregate({weekend_patterns}, 0L, (trips, d) -> trips + d.total_trips)",
    )
    return summaries.join(
        documents.select("year", *detail_cols), "year", "left"
    ).selectExpr(
        "year",
        "year = max(year) OVER () AS is_default",
        "coalesce(status, 'missing_document') AS status",
        *("total_trips", "total_revenue", "avg_tips", "busiest_hour", "weekend_trips"),
    )


def _get_top_hour(hourly: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    agg_exprs = {
        "hour": f"max_by(hour, struct({measure}, -hour))",
        measure: f"max({measure})",
    }
    return hourly.groupBy(*by).agg(*aliased_columns(**agg_exprs))


def _format_day_list(days: Sequence[int]) -> str:
    return ", ".join(f"{day:d}" for day in sorted(days))

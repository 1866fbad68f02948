"""Time series metrics. Trips are grouped by pickup date, regardless of their source file.

Trips are pre-aggregated by day or month, so the window functions process at most a few thousand
rows regardless of input size.
"""

from datetime import date

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import (
    PICKUP_DATE,
    PICKUP_HOUR,
    PICKUP_WEEKDAY,
    picked_up_between,
)
from hailmill.functions.numbers import exact_sum, safe_divide
from hailmill.operators.metrics import YEAR_KEYS, aggregate_trip_totals
from hailmill.periods import DEFAULT_YEARS
from hailmill.schema import FARE_COLUMN


def compute_daily_totals(trips: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """Compute trip count and revenue for every date in ``years``, zero-filling dates with no trips."""
    start_date = date(years.start, 1, 1)
    end_date = date(years.stop, 1, 1)
    date_spine = trips.sparkSession.range((end_date - start_date).days).selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS int)) AS pickup_date",
        f"double(NULL) AS {FARE_COLUMN}",
    )
    return (
        trips.filter(picked_up_between(start_date, end_date))
        .selectExpr(f"{PICKUP_DATE} AS pickup_date", FARE_COLUMN)
        .unionByName(date_spine)
        .groupBy("pickup_date")
        .agg(
            *aliased_columns(
                total_trips=f"count({FARE_COLUMN})",
                total_revenue=f"coalesce({exact_sum(FARE_COLUMN)}, 0D)",
            )
        )
    )


def compute_monthly_trend(trips: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """Compute monthly totals, month-over-month and year-over-year trip growth, and YTD revenue."""

    def growth_pct_expr(lag_months: int) -> str:
        lag_expr = f"lag(total_trips, {lag_months}) OVER (ORDER BY year, month)"
        return safe_divide(f"100 * (total_trips - {lag_expr})", lag_expr)

    monthly_totals = (
        compute_daily_totals(trips, years)
        .groupBy(*aliased_columns(year="year(pickup_date)", month="month(pickup_date)"))
        .agg(
            *aliased_columns(
                total_trips="sum(total_trips)", total_revenue=exact_sum("total_revenue")
            )
        )
    )
    return monthly_totals.select(
        "*",
        *aliased_columns(
            mom_trips_pct=growth_pct_expr(1),
            yoy_trips_pct=growth_pct_expr(12),
            ytd_revenue="sum(total_revenue) OVER (PARTITION BY year ORDER BY month)",
        ),
    )


def compute_daily_rolling_metrics(
    trips: DataFrame, years: range = DEFAULT_YEARS
) -> DataFrame:
    """Compute daily totals with a rolling 7-day trip count and a rolling 28-day average fare."""

    def rolling_sum_expr(column: str, days: int) -> str:
        return f"sum({column}) OVER (ORDER BY pickup_date ROWS {days - 1} PRECEDING)"

    return compute_daily_totals(trips, years).select(
        "*",
        *aliased_columns(
            trips_7d=rolling_sum_expr("total_trips", 7),
            avg_fare_28d=safe_divide(
                rolling_sum_expr("total_revenue", 28),
                rolling_sum_expr("total_trips", 28),
            ),
        ),
    )


def find_unusual_demand_days(
    trips: DataFrame,
    years: range = DEFAULT_YEARS,
    lookback_weeks: int = 8,
    high_ratio: float = 1.5,
    low_ratio: float = 0.5,
) -> DataFrame:
    """Find dates with outlier trip counts relative to the same-weekday median.

    The median covers the preceding ``lookback_weeks`` weeks.
    """
    lookback_window = (
        "OVER (PARTITION BY dayofweek(pickup_date) ORDER BY pickup_date"
        f" ROWS BETWEEN {lookback_weeks:d} PRECEDING AND 1 PRECEDING)"
    )
    daily_with_baseline = compute_daily_totals(trips, years).select(
        "*",
        *aliased_columns(
            usual_trips=f"percentile(total_trips, 0.5) {lookback_window}",
            known=f"count(*) {lookback_window}",
        ),
    )
    outlier_kind_expr = (
        f"CASE WHEN total_trips >= {high_ratio}D * usual_trips THEN 'high'"
        f" WHEN total_trips <= {low_ratio}D * usual_trips THEN 'low' END"
    )
    return (
        daily_with_baseline.filter(f"known = {lookback_weeks:d} AND usual_trips > 0")
        .select(
            "pickup_date",
            "total_trips",
            "usual_trips",
            *aliased_columns(kind=outlier_kind_expr),
        )
        .filter("kind IS NOT NULL")
    )


def period_rollup(trips: DataFrame) -> DataFrame:
    """Roll up totals and averages overall and for every year, quarter, month and day with trips."""
    year_expr = "year(pickup_date)"
    month_expr = "month(pickup_date)"
    day_expr = "day(pickup_date)"
    label_exprs = {
        "all": "'all'",
        "year": f"format_string('%04d', {year_expr})",
        "quarter": f"format_string('%04d-Q%d', {year_expr}, quarter(pickup_date))",
        "month": f"format_string('%04d-%02d', {year_expr}, {month_expr})",
        "day": f"format_string('%04d-%02d-%02d', {year_expr}, {month_expr}, {day_expr})",
    }
    map_args = ", ".join(
        f"'{level}', {label_expr}" for level, label_expr in label_exprs.items()
    )
    daily_totals = trips.groupBy(*aliased_columns(pickup_date=PICKUP_DATE)).agg(
        *aliased_columns(
            trips="count(*)",
            fares=exact_sum(FARE_COLUMN),
            miles=exact_sum("trip_miles"),
        )
    )
    return (
        daily_totals.selectExpr("*", f"explode(map({map_args})) AS (level, period)")
        .groupBy("level", "period")
        .agg(
            *aliased_columns(
                total_trips="sum(trips)",
                total_revenue=exact_sum("fares"),
                avg_fare=f"{exact_sum('fares')} / sum(trips)",
                avg_distance=f"{exact_sum('miles')} / sum(trips)",
            )
        )
    )


def compute_hour_weekday_profile(trips: DataFrame) -> DataFrame:
    """Compute demand, average fare and average speed by year, day of week and hour."""
    hourly_totals = aggregate_trip_totals(
        trips, YEAR_KEYS, day_of_week=PICKUP_WEEKDAY, hour=PICKUP_HOUR
    )
    return hourly_totals.select(
        "year",
        "day_of_week",
        "hour",
        *aliased_columns(
            total_trips="trips",
            year_share="trips / sum(trips) OVER (PARTITION BY year)",
            avg_fare="fares / trips",
            avg_mph=safe_divide("3600 * miles", "seconds"),
        ),
    )

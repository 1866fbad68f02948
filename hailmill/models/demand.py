"""Daily pickup forecasts per zone.

The unpartitioned windows in this module run over only one row per date or month.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_DATE, month_index, picked_up_between
from hailmill.periods import DEFAULT_YEARS
from hailmill.sources.scratch import materialise

TRAINING_YEARS = DEFAULT_YEARS[:-1]

# Smoothing pseudo-count: the number of trips at which the data and the prior have equal weight.
_PRIOR_TRIPS = 200


def demand_forecast(
    trips: DataFrame, training_years: range = TRAINING_YEARS, horizon_days: int = 90
) -> DataFrame:
    """Return forecast and actual trips per zone for the ``horizon_days`` after ``training_years``.

    A forecast is the month's citywide daily rate, from trend and seasonality, scaled by the zone's
    share of weekly trips on that weekday. Low-volume zones shrink towards the city's weekly profile.
    """
    start_date = date(training_years.stop, 1, 1)
    end_date = start_date + timedelta(horizon_days)
    daily_counts = materialise(
        trips.filter(picked_up_between(date(training_years.start, 1, 1), end_date))
        .groupBy("pulocationid", *aliased_columns(day=PICKUP_DATE))
        .agg(*aliased_columns(trips="count(*)"))
    )
    history = _damp_outlier_days(daily_counts.filter(f"day < DATE '{start_date}'"))
    dates = f"explode(sequence(DATE '{start_date}', DATE '{end_date}' - 1)) AS day"

    weekday_sums = ", ".join(
        f"sum(IF(dayofweek(day) = {day}, trips, 0))" for day in range(1, 8)
    )
    zones = history.groupBy("pulocationid").agg(
        *aliased_columns(zone_trips="sum(trips)", zone_week=f"array({weekday_sums})")
    )
    weekday_share = (
        f"(element_at(zone_week, dayofweek(day)) + {_PRIOR_TRIPS} * city_weekday_share)"
        f" / (zone_trips + {_PRIOR_TRIPS})"
    )
    return (
        zones.selectExpr("*", dates)
        .join(
            _forecast_city_demand(history, trips.sparkSession.sql(f"SELECT {dates}")),
            "day",
        )
        .join(
            daily_counts.filter(f"day >= DATE '{start_date}'"),
            ["pulocationid", "day"],
            "left",
        )
        .selectExpr(
            "pulocationid",
            "day AS forecast_date",
            "coalesce(trips, 0) AS actual_trips",
            f"7 * city_rate * zone_trips / city_trips * {weekday_share} AS forecast_trips",
        )
    )


def _damp_outlier_days(history: DataFrame) -> DataFrame:
    """Downweight dates with trip counts far above the median, as such spikes are unlikely to recur."""
    daily_cap = "3 * percentile(trips, 0.5) OVER () + 10"
    weights = (
        history.groupBy("day")
        .agg(*aliased_columns(trips="sum(trips)"))
        .selectExpr("day", f"least(1, ({daily_cap}) / trips) AS weight")
    )
    return history.join(weights, "day").selectExpr(
        "pulocationid", "day", "trips * weight AS trips"
    )


def _forecast_city_demand(history: DataFrame, forecast_dates: DataFrame) -> DataFrame:
    """Return the expected citywide daily rate and historical weekday share for each forecast date."""
    daily_totals = (
        history.groupBy("day")
        .agg(*aliased_columns(trips="sum(trips)"))
        .unionByName(forecast_dates, allowMissingColumns=True)
        .select(
            "*",
            *aliased_columns(
                period=month_index("year(day)", "month(day)"),
                city_trips="sum(trips) OVER ()",
                weekday_trips="coalesce(sum(trips) OVER (PARTITION BY dayofweek(day)), 0)",
            ),
        )
    )
    monthly_totals = daily_totals.groupBy("period").agg(
        *aliased_columns(trips="sum(trips)", days="max(day(last_day(day)))")
    )
    weekday_share = "weekday_trips / city_trips AS city_weekday_share"
    return (
        daily_totals.filter("trips IS NULL")
        .join(_expected_rates(monthly_totals), "period")
        .selectExpr("day", "city_rate", "city_trips", weekday_share)
    )


def _expected_rates(monthly_totals: DataFrame) -> DataFrame:
    """Estimate each month's ``city_rate`` in trips per day as a linear trend times a seasonal factor.

    A month with under a quarter of the average trip count is assumed to be missing its source file
    and is excluded from the fit.
    """
    rates = monthly_totals.selectExpr(
        "*", "IF(4 * trips >= avg(trips) OVER (), trips / days, NULL) rate"
    )
    linear_trend = "regr_intercept(rate, period) OVER () + regr_slope(rate, period) OVER () * period"
    mean_rate = "avg(rate) OVER ()"
    trends = rates.selectExpr(
        "*",
        f"least(greatest(coalesce({linear_trend}, {mean_rate}), {mean_rate} / 2), {mean_rate} * 2) AS trend",
    )
    month_window = "OVER (PARTITION BY period % 12)"
    observed = f"coalesce(sum(rate * days) {month_window}, 0) + {_PRIOR_TRIPS}"
    expected = f"sum(nvl2(rate, trend * days, 0)) {month_window} + {_PRIOR_TRIPS}"
    return trends.selectExpr(
        "period", f"trend * ({observed}) / ({expected}) AS city_rate"
    )

"""Least-squares estimation of each year's effective tariff."""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import TRIP_SECONDS
from hailmill.operators.profiling import DEFAULT_LIMITS
from hailmill.schema import FARE_COLUMN

# A variance or determinant this small, relative to its terms, is floating-point rounding error.
_HAS_UNIQUE_SOLUTION = (
    "mm > 1e-24 * mean_miles * mean_miles AND tt > 1e-24 * mean_minutes * mean_minutes"
    " AND mm * tt - mt * mt > 1e-12 * mm * tt AND total_trips >= 3"
)


def fare_model(
    trips: DataFrame, max_seconds: int = DEFAULT_LIMITS.max_seconds
) -> DataFrame:
    """Fit ``fare = intercept + per_mile * miles + per_minute * minutes`` for each year.

    One aggregation computes the covariances of miles (m), minutes (t) and fare (f), from which all
    years are solved in closed form. Trips longer than ``max_seconds`` are excluded as clock errors.
    The fit is null where miles and minutes are collinear.
    """
    moments = (
        trips.filter(f"{TRIP_SECONDS} <= {max_seconds:d}")
        .selectExpr(
            "year",
            "trip_miles AS m",
            "trip_duration_minutes AS t",
            f"{FARE_COLUMN} AS f",
        )
        .groupBy("year")
        .agg(
            *aliased_columns(
                total_trips="count(*)",
                mean_miles="avg(m)",
                mean_minutes="avg(t)",
                mean_fare="avg(f)",
                **{
                    a + b: f"covar_pop({a}, {b})"
                    for a, b in ("mm", "tt", "ff", "mt", "mf", "tf")
                },
            )
        )
    )
    fit_cols = aliased_columns(
        determinant=f"IF({_HAS_UNIQUE_SOLUTION}, mm * tt - mt * mt, NULL)",
        per_mile="(mf * tt - tf * mt) / determinant",
        per_minute="(tf * mm - mf * mt) / determinant",
        intercept="mean_fare - per_mile * mean_miles - per_minute * mean_minutes",
        unexplained="ff - per_mile * mf - per_minute * tf",
        rmse="IF(unexplained <= 1e-13 * ff, 0, sqrt(unexplained))",
    )
    return moments.select("*", *fit_cols).select(
        "year", "total_trips", "intercept", "per_mile", "per_minute", "rmse"
    )

"""Trip duration and tip prediction, trained on trips from earlier years."""

from math import log

from pyspark.sql import DataFrame

from hailmill.functions.clock import PICKUP_HOUR, PICKUP_WEEKDAY
from hailmill.functions.text import OPERATOR
from hailmill.models.linear import Features, fit_probability, fit_regression
from hailmill.periods import DEFAULT_YEARS
from hailmill.schema import FARE_COLUMN, ROUTE_KEYS

FIRST_SCORED_YEAR = DEFAULT_YEARS[-1]

_CLOCK_ERROR_FACTOR = 5
_MIN_PROBABILITY = 1e-4
_TIPPED = "(tips > 0) IS TRUE"

DURATION_FEATURES = Features(
    categories={
        "pickup_zone": "pulocationid",
        "hour_of_week": f"{PICKUP_HOUR} + IF({PICKUP_WEEKDAY} IN (1, 7), 24, 0)",
        "distance_band": "floor(2 * log1p(trip_miles))",
    },
    numbers={"log_miles": "log1p(trip_miles)"},
)
TIP_FEATURES = Features(
    categories={
        "pickup_zone": "pulocationid",
        "operator": OPERATOR,
        "shared": "int(shared_request_flag IS TRUE)",
        "part_of_day": f"{PICKUP_HOUR} div 6",
        "fare_band": f"floor(2 * log1p({FARE_COLUMN}))",
    },
    numbers={"log_fare": f"log1p({FARE_COLUMN})"},
)


def duration_prediction(
    trips: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return actual and predicted minutes for trips from ``first_scored_year`` onwards.

    The model is trained on log duration. Trips off their expected duration by more than a factor of
    five are excluded from training as clock errors. Returns no rows if there are no earlier trips.
    """
    target = "log1p(trip_duration_minutes)"
    max_residual = log(_CLOCK_ERROR_FACTOR)
    training_trips = trips.filter(f"year < {first_scored_year:d}")
    log_minutes = fit_regression(
        training_trips,
        DURATION_FEATURES,
        target,
        penalty=2,
        outlier_distance=max_residual,
    )
    return _score_trips(trips, first_scored_year, log_minutes).selectExpr(
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_miles",
        "trip_duration_minutes AS actual_minutes",
        "greatest(expm1(score), 0) AS predicted_minutes",
    )


def tip_prediction(
    trips: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return the ``tipped`` label and predicted probability for trips from ``first_scored_year`` onwards.

    Returns no rows if there are no earlier trips.
    """
    training_trips = trips.filter(f"year < {first_scored_year:d}")
    probability = fit_probability(training_trips, TIP_FEATURES, _TIPPED, penalty=12)
    return _score_trips(trips, first_scored_year, probability).selectExpr(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        FARE_COLUMN,
        f"{_TIPPED} AS tipped",
        f"least(greatest(score, {_MIN_PROBABILITY}D), 1 - {_MIN_PROBABILITY}D) AS tip_probability",
    )


def _score_trips(
    trips: DataFrame, first_year: int, score_expr: str | None
) -> DataFrame:
    if score_expr is None:
        return trips.limit(0).selectExpr("*", "0D AS score")
    return trips.filter(f"year >= {first_year:d}").selectExpr(
        "*", f"{score_expr} AS score"
    )

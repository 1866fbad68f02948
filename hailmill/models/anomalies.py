"""Multivariate anomaly detection on trip distance, duration, fare and driver pay."""

import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.numbers import nan_to_null
from hailmill.functions.text import literal
from hailmill.models.points import TRIP_FEATURES, aggregate_to_grid
from hailmill.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS, ROUTE_KEYS

# Negative pay keeps its sign, and infinite pay is clamped to the largest finite double.
_LOG_PAY = f"signum(driver_pay) * log1p(least(abs(driver_pay), {sys.float_info.max}D))"
_FEATURES = {**TRIP_FEATURES, "log_pay": _LOG_PAY}
_FEATURE_NAMES = list(_FEATURES)
_COLUMNS = ("trip_miles", "trip_duration_minutes", FARE_COLUMN, "driver_pay")

_CELL_WIDTH = 0.1
_REFITS = 3
_MAX_INLIER_SCORE = 2.5


class _GaussianModel(NamedTuple):
    """The feature mean and covariance of inlier trips."""

    mean: np.ndarray
    covariance: np.ndarray


def trip_anomaly_scores(
    raw_trips: DataFrame, threshold: float = 3.0, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned trips with an ``anomaly_score`` and, above ``threshold``, the suspect column.

    A $400 fare is normal for 150 miles but anomalous for 2, which single-column bounds cannot
    detect. A multivariate Gaussian is fitted to the trips, then refitted without the outliers so
    that bad records do not inflate the covariance.

    Takes raw trips because cleaning makes missing pay indistinguishable from zero pay.
    """
    cleaned = clean_trips(
        raw_trips.select("*", *aliased_columns(reported_pay=nan_to_null("driver_pay"))),
        rules,
    )
    trips = cleaned.drop("driver_pay").withColumnRenamed("reported_pay", "driver_pay")
    points = trips.select("*", *aliased_columns(**_FEATURES))
    cells = aggregate_to_grid(points, _FEATURE_NAMES, _CELL_WIDTH)
    model = _fit_gaussian(cells)
    for _ in range(_REFITS):
        model = _fit_gaussian(
            _with_anomaly_scores(cells, model).filter(
                f"anomaly_score <= {_MAX_INLIER_SCORE}"
            )
        )
    column_names = ", ".join(map(literal, _COLUMNS))
    suspect_column = f"element_at(array({column_names}), int(array_position(surprises, array_max(surprises))))"
    return _with_anomaly_scores(points, model).select(
        *PARTITION_KEYS,
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        *_COLUMNS,
        "anomaly_score",
        *aliased_columns(
            is_anomaly=f"anomaly_score > {threshold}D",
            suspect_column=f"IF(is_anomaly, {suspect_column}, NULL)",
        ),
    )


def _with_anomaly_scores(points: DataFrame, model: _GaussianModel) -> DataFrame:
    """Add the ``anomaly_score`` and ``surprises`` columns.

    The score is the Mahalanobis distance normalised for the number of non-null features, about 1
    for a typical trip. ``surprises`` holds each feature's absolute standardised residual,
    conditional on the other non-null features.
    """
    # The whitening matrix is lower triangular, so only the last component depends on pay.
    whitening = np.tril(np.linalg.inv(np.linalg.cholesky(model.covariance)))
    centred = [
        f"({feature} - {mean}D)" for feature, mean in zip(_FEATURE_NAMES, model.mean)
    ]
    whitened = {
        f"z{i}": f"coalesce({_dot(row, centred)}, 0)" for i, row in enumerate(whitening)
    }
    residuals = [
        f"abs({_dot(column, whitened)})"
        f" / nvl2(log_pay, {np.linalg.norm(column)}D, {np.linalg.norm(column[:-1]) or 1}D)"
        for column in whitening.T
    ]
    sum_of_squares = " + ".join(f"{z} * {z}" for z in whitened)
    return points.select("*", *aliased_columns(**whitened)).select(
        "*",
        *aliased_columns(
            anomaly_score=f"sqrt(({sum_of_squares}) / ({len(_FEATURE_NAMES)} - int(log_pay IS NULL)))",
            surprises=f"array({', '.join(residuals)})",
        ),
    )


def _dot(coefficients: np.ndarray, terms: Iterable[str]) -> str:
    return " + ".join(
        f"{coef}D * {term}" for coef, term in zip(coefficients, terms) if coef
    )


def _fit_gaussian(cells: DataFrame) -> _GaussianModel:
    """Fit a weighted Gaussian to the cells with non-null pay, or to all cells if there are none."""
    imputed = [f"coalesce({feature}, 0)" for feature in _FEATURE_NAMES]
    terms = [*imputed, *(f"{a} * {b}" for a in imputed for b in imputed)]
    means = (
        f"array({', '.join(f'sum(weight * {term}) / sum(weight)' for term in terms)})"
    )
    groups = dict(
        cells.groupBy(*aliased_columns(paid="log_pay IS NOT NULL"))
        .agg(*aliased_columns(m=means))
        .collect()
    )
    moments = np.array(groups.get(True) or groups.get(False) or [0.0] * len(terms))
    mean = moments[: len(_FEATURE_NAMES)]
    second_moments = moments[len(_FEATURE_NAMES) :].reshape(len(_FEATURE_NAMES), -1)
    # Add back the within-cell variance, which also keeps the covariance matrix invertible.
    within_cell_covariance = np.eye(len(_FEATURE_NAMES)) * _CELL_WIDTH**2 / 12
    return _GaussianModel(
        mean, second_moments - np.outer(mean, mean) + within_cell_covariance
    )

"""Ridge regressions fitted with Spark ML and applied as plain SQL expressions.

Training uses one weighted cell per combination of categorical values. Scoring looks up coefficients
in literal arrays, which is many times faster than building a feature vector for every trip.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailmill.functions import measure, aliased_columns
from hailmill.functions.text import literal
from hailmill.sources.scratch import materialise

# Values below this share of trips are treated as unseen, so bad data cannot inflate the model size.
_MIN_CATEGORY_SHARE = 1e-5


@dataclass(frozen=True)
class Features:
    """Trip features as named SQL expressions. Categorical features may have any atomic type."""

    categories: Mapping[str, str]
    numbers: Mapping[str, str]


def fit_regression(
    trips: DataFrame,
    features: Features,
    target: str,
    penalty: float,
    outlier_distance: float,
) -> str | None:
    """Fit a linear regression and return SQL predicting ``target``, or None without training data.

    The model is refitted without trips whose initial residual exceeds ``outlier_distance``. Cells
    are also bucketed by target, so outliers fall in separate cells and trips are scanned only once.
    """
    keys = {
        **features.categories,
        "level": f"floor(2 * {target} / {outlier_distance}D)",
    }
    cells = _aggregate_cells(trips, keys, {**features.numbers, "label": target})
    cell_features = Features(
        {n: n for n in features.categories}, {n: n for n in features.numbers}
    )
    initial_prediction = _fit_linear_predictor(
        cells, cell_features, LinearRegression(solver="l-bfgs"), penalty
    )
    if initial_prediction is None:
        return None
    inliers = cells.filter(f"abs(label - {initial_prediction}) <= {outlier_distance}D")
    estimator = LinearRegression(solver="l-bfgs")
    return _fit_linear_predictor(
        inliers, features, estimator, penalty
    ) or _fit_linear_predictor(cells, features, estimator, penalty)


def fit_probability(
    trips: DataFrame, features: Features, event: str, penalty: float
) -> str | None:
    """Fit a logistic regression and return SQL for P(``event``), or None without training data."""
    cells = _aggregate_cells(
        trips, {**features.categories, "label": f"double({event})"}, features.numbers
    )
    log_odds = _fit_linear_predictor(
        cells, features, LogisticRegression(family="binomial"), penalty
    )
    return log_odds and f"(1 / (1 + exp(-{log_odds})))"


def _aggregate_cells(
    trips: DataFrame, keys: Mapping[str, str], numeric_exprs: Mapping[str, str]
) -> DataFrame:
    means = {name: f"avg({expr})" for name, expr in numeric_exprs.items()}
    return materialise(
        trips.groupBy(*aliased_columns(**keys)).agg(
            *aliased_columns(weight="count(*)", **means)
        )
    )


def _fit_linear_predictor(
    cells: DataFrame,
    features: Features,
    estimator: LinearRegression | LogisticRegression,
    penalty: float,
) -> str | None:
    """Fit ``estimator`` and return its linear predictor as SQL.

    Rare and unseen categorical values get near-zero coefficients. The ``penalty`` does not scale
    with the trip count, so regularisation weakens as the training set grows.
    """
    (trip_count,) = measure(cells, trips="sum(weight)")
    if trip_count is None:
        return None
    indexers = _build_category_indexers(
        cells, features, _MIN_CATEGORY_SHARE * trip_count
    )
    cells = cells.withColumns(
        {name: F.expr(indexer(name)) for name, indexer in indexers.items()}
    )
    one_hot_cols = [f"{name}_one_hot" for name in features.categories]
    estimator.setParams(
        weightCol="weight",
        regParam=penalty / trip_count,
        standardization=False,
        tol=1e-4,
    )
    stages = [
        OneHotEncoder(
            inputCols=list(features.categories), outputCols=one_hot_cols, dropLast=False
        ),
        VectorAssembler(
            inputCols=[*one_hot_cols, *features.numbers], outputCol="features"
        ),
        estimator,
    ]
    encoder, _, model = Pipeline(stages=stages).fit(cells).stages

    *category_coefs, numeric_coefs = np.split(
        model.coefficients.toArray(), np.cumsum(encoder.categorySizes)
    )
    terms = [f"double('{model.intercept}')"]
    for (name, expr), coefs in zip(features.categories.items(), category_coefs):
        coef_literals = ", ".join(f"{coef}D" for coef in coefs)
        terms.append(f"get(array({coef_literals}), {indexers[name](expr)})")
    terms += [
        f"{coef}D * {expr}"
        for coef, expr in zip(numeric_coefs, features.numbers.values())
    ]
    return f"({' + '.join(terms)})"


def _build_category_indexers(
    cells: DataFrame, features: Features, min_trips: float
) -> dict[str, Callable[[str], str]]:
    """Build a 1-based SQL indexer for each categorical feature. Null and unseen values map to 0."""
    pairs = ", ".join(f"'{name}', string({name})" for name in features.categories)
    counts = (
        cells.selectExpr(f"explode(map({pairs}))", "weight")
        .groupBy("key", "value")
        .sum("weight")
    )
    frequent_values = defaultdict(list)
    for name, value, _ in counts.filter(f"`sum(weight)` >= {min_trips}D").collect():
        frequent_values[name].append(literal(value))

    def make_indexer(values: list[str], dtype: str) -> Callable[[str], str]:
        vocabulary = f"CAST(array({', '.join(sorted(values))}) AS array<{dtype}>)"
        return lambda value: f"int(coalesce(array_position({vocabulary}, {value}), 0))"

    return {
        name: make_indexer(frequent_values[name], dict(cells.dtypes)[name])
        for name in features.categories
    }

"""Log-transformed trip features, so that distances reflect ratios rather than absolute differences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.schema import FARE_COLUMN
from hailmill.sources.scratch import materialise

TRIP_FEATURES = {
    "log_miles": "log1p(trip_miles)",
    "log_minutes": "log1p(trip_duration_minutes)",
    "log_fare": f"log1p({FARE_COLUMN})",
}


def aggregate_to_grid(
    points: DataFrame, feature_cols: Sequence[str], width: float
) -> DataFrame:
    """Bin points into a grid and materialise each non-empty cell's mean and row count (``weight``)."""
    cell_keys = {
        f"{feature}_cell": f"floor({feature} / {width}D)" for feature in feature_cols
    }
    means = {feature: f"avg({feature})" for feature in feature_cols}
    cells = points.groupBy(*aliased_columns(**cell_keys)).agg(
        *aliased_columns(weight="count(*)", **means)
    )
    return materialise(cells.drop(*cell_keys))

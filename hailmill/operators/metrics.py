"""The published trip measures, for whole periods and by month, hour and day of the week.

Every measure derives from a few additive totals, so one fine-grained aggregation can be rolled up
to any coarser grain. Spark prunes the aggregates that a report does not use, so their source
columns are never read.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import (
    PICKUP_HOUR,
    PICKUP_MONTH,
    PICKUP_WEEKDAY,
    TRIP_SECONDS,
    day_name,
)
from hailmill.functions.numbers import exact_sum, percent, safe_divide, round_two_places
from hailmill.operators.layouts import add_missing_columns
from hailmill.schema import FARE_COLUMN

YEAR_KEYS = ("year",)

# Tip and shared-ride measures are null if all files of a period lack these columns. If only some
# do, their trips count as untipped and unshared.
_OPTIONAL_COLUMN_TYPES = {"tips": "double", "shared_request_flag": "boolean"}

MEASURES = {
    "total_trips": "trips",
    "total_revenue": round_two_places("fares"),
    "avg_fare": round_two_places(safe_divide("fares", "trips")),
    "avg_distance": round_two_places(safe_divide("miles", "trips")),
    "avg_duration": round_two_places(safe_divide("seconds", "60 * trips")),
    "total_tips": round_two_places("tips"),
    "avg_tips": round_two_places(safe_divide("tips", "trips")),
    "shared_trips": "shared",
    "shared_trip_rate": round_two_places(percent("shared", "trips")),
}
PATTERN_MEASURES = ("total_trips", "avg_fare", "avg_distance")


def aggregate_trip_totals(
    trips: DataFrame, by: Sequence[str], **group_exprs: str
) -> DataFrame:
    """Compute unrounded totals grouped by the ``by`` columns and ``group_exprs``."""
    return (
        add_missing_columns(trips, _OPTIONAL_COLUMN_TYPES)
        .groupBy(*by, *aliased_columns(**group_exprs))
        .agg(
            *aliased_columns(
                trips="count(*)",
                fares=exact_sum(FARE_COLUMN),
                miles=exact_sum("trip_miles"),
                seconds=f"sum({TRIP_SECONDS})",
                tips=exact_sum("tips"),
                shared="sum(CAST(shared_request_flag AS int))",
            )
        )
    )


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that roll up the output of ``aggregate_trip_totals``."""
    count_exprs = {name: f"sum({name})" for name in ("trips", "seconds", "shared")}
    amount_exprs = {name: exact_sum(name) for name in ("fares", "miles", "tips")}
    return aliased_columns(**count_exprs, **amount_exprs)


def measure_exprs(names: Iterable[str] = MEASURES) -> list[Column]:
    """Return expressions that derive the rounded measures from a row of totals."""
    return aliased_columns(**{name: MEASURES[name] for name in names})


def trip_summary(trips: DataFrame, by: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Summarise trips, revenue, averages, tips and shared rides. Revenue counts base fares only."""
    return aggregate_trip_totals(trips, by).select(*by, *measure_exprs())


def monthly_metrics(trips: DataFrame, by: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Compute summary measures by pickup ``month``, which may differ from the partition month."""
    return aggregate_trip_totals(trips, by, month=PICKUP_MONTH).select(
        *by, "month", *measure_exprs()
    )


def hourly_patterns(trips: DataFrame, by: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Compute trip count, mean fare and mean distance by pickup ``hour``."""
    return aggregate_trip_totals(trips, by, hour=PICKUP_HOUR).select(
        *by, "hour", *measure_exprs(PATTERN_MEASURES)
    )


def weekday_patterns(trips: DataFrame, by: Sequence[str] = YEAR_KEYS) -> DataFrame:
    """Compute trip count, mean fare and mean distance by pickup ``day_of_week``; Sunday is 1."""
    return aggregate_trip_totals(trips, by, day_of_week=PICKUP_WEEKDAY).select(
        *by,
        "day_of_week",
        *aliased_columns(day_name=day_name("day_of_week")),
        *measure_exprs(PATTERN_MEASURES),
    )

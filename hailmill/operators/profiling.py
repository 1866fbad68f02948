"""Profile issues that cleaning masks or misses: imputed values, bad flags, drift and outliers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import (
    PICKUP_MONTH,
    TRIP_SECONDS,
    month_index,
    month_label,
)
from hailmill.functions.numbers import exact_mean, exact_sum, nan_to_null
from hailmill.operators.ranking import with_running_totals
from hailmill.schema import (
    CHARGE_COLUMNS,
    FARE_COLUMN,
    PARTITION_KEYS,
    FLAG_COLUMNS,
    ROUTE_KEYS,
)
from hailmill.sources.scratch import materialise

_NUMERIC_COLUMNS = ("trip_miles", FARE_COLUMN, *CHARGE_COLUMNS)


@dataclass(frozen=True)
class PlausibilityLimits:
    """Thresholds above which a trip is flagged as implausible, although cleaning keeps it."""

    max_seconds: int = 6 * 3600
    max_mph: int = 80
    max_clock_difference_seconds: int = 60


DEFAULT_LIMITS = PlausibilityLimits()


def numeric_column_profile(raw: DataFrame) -> DataFrame:
    """Profile numeric columns per monthly file: nulls, NaNs, negatives, zeros, range and mean."""
    unpivoted = raw.unpivot(
        list(PARTITION_KEYS), list(_NUMERIC_COLUMNS), "column_name", "value"
    )
    return unpivoted.groupBy(*PARTITION_KEYS, "column_name").agg(
        *aliased_columns(
            row_count="count(*)",
            null_count="count_if(value IS NULL)",
            nan_count="count_if(isnan(value))",
            negative_count="count_if(value < 0)",
            zero_count="count_if(value = 0)",
            min_value=f"min({nan_to_null('value')})",
            max_value=f"max({nan_to_null('value')})",
            mean_value=exact_mean(nan_to_null("value")),
        )
    )


def profile_flag_values(raw: DataFrame) -> DataFrame:
    """Count each flag's raw values per year, with the boolean that cleaning maps them to."""
    combination_counts = raw.groupBy("year", *FLAG_COLUMNS).count()
    return (
        combination_counts.unpivot(
            ["year", "count"], list(FLAG_COLUMNS), "flag_name", "raw_value"
        )
        .groupBy("year", "flag_name", "raw_value")
        .agg(*aliased_columns(row_count="sum(count)", clean_value="raw_value <=> 'Y'"))
    )


def summarize_out_of_period_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue where the pickup month differs from the partition month."""
    pickup_month_index = month_index("year(pickup_datetime)", PICKUP_MONTH)
    period_totals = trips.groupBy(
        *PARTITION_KEYS, *aliased_columns(picked_up=pickup_month_index)
    ).agg(
        *aliased_columns(total_trips="count(*)", total_revenue=exact_sum(FARE_COLUMN))
    )
    return period_totals.selectExpr(
        *PARTITION_KEYS,
        f"{month_label('picked_up')} AS pickup_period",
        f"{month_index()} - picked_up AS months_late",
        "total_trips",
        "total_revenue",
        "total_trips / sum(total_trips) OVER (PARTITION BY year, month) AS file_share",
    ).filter("months_late != 0")


def find_implausible_trips(
    trips: DataFrame, limits: PlausibilityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find clean trips with excess duration or speed, a time mismatch or a negative charge."""
    tolerance = limits.max_clock_difference_seconds
    checks = {
        "too_long": f"trip_seconds > {limits.max_seconds}",
        "too_fast": f"trip_miles * 3600 > {limits.max_mph}D * trip_seconds",
        "time_mismatch": (
            f"(trip_time > trip_seconds + {tolerance} OR trip_time < trip_seconds - {tolerance}) IS TRUE"
        ),
        "negative_charge": f"({' OR '.join(f'{charge} < 0' for charge in CHARGE_COLUMNS)}) IS TRUE",
    }
    output_cols = (
        *PARTITION_KEYS,
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_miles",
        "trip_seconds",
    )
    return (
        trips.selectExpr("*", f"{TRIP_SECONDS} AS trip_seconds")
        .select(*output_cols, *aliased_columns(**checks))
        .filter(" OR ".join(checks))
    )


def compute_fare_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the fares of consecutive files.

    Trips are scanned once and counted per file and fare. Each count is used in two comparisons: as
    the newer sample for its own file and as the older sample for the next file. The only
    unpartitioned window runs over one row per file.
    """
    fare_counts = materialise(
        trips.groupBy(*PARTITION_KEYS, *aliased_columns(fare=FARE_COLUMN)).count()
    )
    month_window = "OVER (ORDER BY year, month)"
    file_totals = (
        fare_counts.groupBy(*PARTITION_KEYS)
        .agg(*aliased_columns(total_trips="sum(count)"))
        .select(
            "*",
            *aliased_columns(
                comparison=month_index(),
                previous_period=f"lag({month_label(month_index())}) {month_window}",
                next_comparison=f"lead({month_index()}) {month_window}",
            ),
        )
    )
    sample_counts = fare_counts.join(file_totals, list(PARTITION_KEYS)).selectExpr(
        "fare",
        "stack(2, comparison, count, 0L, next_comparison, 0L, count) AS (comparison, newer, older)",
    )
    cumulative_counts = with_running_totals(
        sample_counts, ["comparison"], "fare", ["newer", "older"], block_width=5
    )
    cdf_diff = "abs(try_divide(newer_so_far, newer_in_all) - try_divide(older_so_far, older_in_all))"
    distances = cumulative_counts.groupBy("comparison").agg(
        *aliased_columns(ks_distance=f"max({cdf_diff})")
    )
    return file_totals.join(distances, "comparison").select(
        *PARTITION_KEYS, "total_trips", "previous_period", "ks_distance"
    )

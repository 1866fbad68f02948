"""Sessionization: group each zone's pickups into sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import epoch_seconds
from hailmill.functions.numbers import exact_sum
from hailmill.schema import FARE_COLUMN

SESSION_SCHEMA = {
    "pulocationid": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "total_trips": "bigint",
    "total_revenue": "double",
}


def to_single_pickup_sessions(trips: DataFrame) -> DataFrame:
    """Convert each pickup into a single-trip session."""
    session_bounds = (
        "pickup_datetime AS first_pickup",
        "pickup_datetime AS last_pickup",
    )
    return trips.selectExpr("pulocationid", *session_bounds, "1L", FARE_COLUMN).toDF(
        *SESSION_SCHEMA
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge sessions in the same zone that overlap or are at most ``gap_minutes`` apart.

    Sessions that start in the same ``gap_minutes`` time bucket always merge, so they are aggregated
    before the shuffle. This leaves at most one row per zone and bucket, however busy the zone is.
    """
    time_bucket = f"floor({epoch_seconds('first_pickup')} / {60 * gap_minutes:d})"
    zone_window = "PARTITION BY pulocationid ORDER BY first_pickup"
    max_previous_end = f"max(last_pickup) OVER ({zone_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = (
        f"first_pickup > {max_previous_end} + INTERVAL {gap_minutes:d} MINUTES"
    )
    return (
        sessions.groupBy("pulocationid", *aliased_columns(slot=time_bucket))
        .agg(*_session_agg_exprs())
        .select("*", *aliased_columns(after_gap=is_new_session))
        .selectExpr("*", f"count_if(after_gap) OVER ({zone_window}) AS spell")
        .groupBy("pulocationid", "spell")
        .agg(*_session_agg_exprs())
        .drop("spell")
    )


def _session_agg_exprs() -> list[Column]:
    return aliased_columns(
        first_pickup="min(first_pickup)",
        last_pickup="max(last_pickup)",
        total_trips="sum(total_trips)",
        total_revenue=exact_sum("total_revenue"),
    )

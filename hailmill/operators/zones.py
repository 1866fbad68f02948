"""Demand and service metrics by zone and borough.

Where possible, trips are aggregated before joining the zone lookup table, so high-volume zones do
not skew the join. Trips in zones missing from the lookup table are always kept.
"""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_HOUR, seconds_between
from hailmill.functions.numbers import exact_mean, exact_sum, safe_divide
from hailmill.operators.joins import LookupTable
from hailmill.operators.ranking import (
    quantile,
    rank_distinct_values,
    get_top_k_per_group,
)
from hailmill.schema import FARE_COLUMN, ROUTE_KEYS

UNKNOWN_BOROUGH = "Unknown"


def select_zone_attribute(
    zones: DataFrame, attribute: str, join_key: str, alias: str
) -> DataFrame:
    """Select ``location_id`` as ``join_key`` and ``attribute`` as ``alias`` from the zone lookup."""
    return zones.selectExpr(f"location_id AS {join_key}", f"{attribute} AS {alias}")


def with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``borough`` of each trip's pickup zone."""
    borough_lookup = LookupTable(
        select_zone_attribute(zones, "borough", "pulocationid", "borough"),
        ["pulocationid"],
    )
    return borough_lookup.attach_to(trips).fillna({"borough": UNKNOWN_BOROUGH})


def zone_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and pickup revenue for every zone in ``zones`` or ``trips``."""
    route_totals = trips.groupBy(*ROUTE_KEYS).agg(
        *aliased_columns(trips="count(*)", fares=exact_sum(FARE_COLUMN))
    )
    route_endpoints = route_totals.selectExpr(
        "stack(2, pulocationid, trips, 0L, fares, dolocationid, 0L, trips, 0D)"
        " AS (location_id, pickups, dropoffs, fares)"
    )
    zone_totals = route_endpoints.groupBy("location_id").agg(
        *aliased_columns(
            pickups="sum(pickups)",
            dropoffs="sum(dropoffs)",
            total_revenue=exact_sum("fares"),
        )
    )
    return (
        zones.selectExpr("location_id", "true AS listed", "borough", "zone_name")
        .join(zone_totals, "location_id", "full")
        .fillna({"listed": False, "pickups": 0, "dropoffs": 0, "total_revenue": 0.0})
        .select("*", *aliased_columns(avg_fare=safe_divide("total_revenue", "pickups")))
    )


def get_zone_peak_hours(trips: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` busiest hours per year and pickup zone, breaking ties by earliest hour."""
    group_keys = ["year", "pulocationid"]
    share_expr = "total_trips / sum(total_trips) OVER (PARTITION BY year, pulocationid)"
    hourly_metrics = (
        trips.groupBy(*group_keys, *aliased_columns(hour=PICKUP_HOUR))
        .agg(*aliased_columns(total_trips="count(*)", avg_fare=exact_mean(FARE_COLUMN)))
        .select("*", *aliased_columns(zone_share=share_expr))
    )
    return get_top_k_per_group(
        hourly_metrics, group_keys, "total_trips DESC, hour", k, "peak_rank"
    ).select(*group_keys, "peak_rank", "hour", "total_trips", "avg_fare", "zone_share")


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and revenue by year, origin borough and destination borough."""
    flows = trips.groupBy("year", *ROUTE_KEYS).agg(
        *aliased_columns(trips="count(*)", fares=exact_sum(FARE_COLUMN))
    )
    for join_key, alias in zip(ROUTE_KEYS, ("from_borough", "to_borough")):
        flows = flows.join(
            select_zone_attribute(zones, "borough", join_key, alias), join_key, "left"
        )
    share_expr = "total_trips / sum(total_trips) OVER (PARTITION BY year, from_borough)"
    return (
        flows.fillna(UNKNOWN_BOROUGH)
        .groupBy("year", "from_borough", "to_borough")
        .agg(
            *aliased_columns(total_trips="sum(trips)", total_revenue=exact_sum("fares"))
        )
        .select("*", *aliased_columns(origin_share=share_expr))
    )


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Compute net arrivals (dropoffs - pickups) and their running total per zone for all 24 hours."""
    trip_endpoints = trips.selectExpr(
        f"stack(2, pulocationid, {PICKUP_HOUR}, true, dolocationid, hour(dropoff_datetime), false)"
        " AS (location_id, hour, is_pickup)"
    )
    hour_map_expr = (
        "map_from_entries(collect_list(struct(hour, struct(pickups, dropoffs))))"
    )
    zone_hour_maps = (
        trip_endpoints.groupBy("location_id", "hour")
        .agg(
            *aliased_columns(
                pickups="count_if(is_pickup)", dropoffs="count_if(NOT is_pickup)"
            )
        )
        .groupBy("location_id")
        .agg(*aliased_columns(hours=hour_map_expr))
    )
    hourly_counts = zone_hour_maps.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    ).selectExpr(
        "location_id",
        "hour",
        "coalesce(hours[hour].pickups, 0) AS pickups",
        "coalesce(hours[hour].dropoffs, 0) AS dropoffs",
    )
    return hourly_counts.selectExpr(
        "*",
        "dropoffs - pickups AS net_arrivals",
        "sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour) AS running_net",
    )


def compute_wait_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize request-to-pickup wait in seconds by year, borough and wheelchair request flag.

    Pre-booked rides are excluded: their request time is after pickup, so they have no wait time.
    """
    group_keys = ["year", "borough", "wav_request"]
    wait_times = trips.selectExpr(
        "year",
        "pulocationid",
        "wav_request_flag IS TRUE AS wav_request",
        f"{seconds_between('request_datetime', 'pickup_datetime')} AS wait",
    ).filter("wait >= 0")
    return (
        rank_distinct_values(with_pickup_borough(wait_times, zones), group_keys, "wait")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                total_trips="sum(n)",
                avg_wait="sum(value * n) / sum(n)",
                p50_wait=quantile(0.5),
                p90_wait=quantile(0.9),
            )
        )
    )

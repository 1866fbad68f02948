"""Reports on routes: ordered pairs of a pickup zone and a dropoff zone."""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_HOUR, TRIP_SECONDS
from hailmill.functions.numbers import exact_mean, exact_sum
from hailmill.operators.joins import LookupTable
from hailmill.operators.ranking import (
    lower_median,
    quantile,
    rank_distinct_values,
    get_top_k_per_group,
)
from hailmill.operators.zones import select_zone_attribute
from hailmill.schema import FARE_COLUMN, ROUTE_KEYS
from hailmill.sources.scratch import materialise


def get_top_routes(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """Return each year's top ``k`` routes by trip count, with zone names; ties go to lower IDs."""
    agg_exprs = {
        "total_trips": "count(*)",
        "total_revenue": exact_sum(FARE_COLUMN),
        "avg_distance": exact_mean("trip_miles"),
    }
    route_totals = trips.groupBy("year", *ROUTE_KEYS).agg(*aliased_columns(**agg_exprs))
    order_by = "total_trips DESC, pulocationid, dolocationid"
    top_routes = get_top_k_per_group(route_totals, ["year"], order_by, k, "route_rank")
    zone_cols = ("pickup_zone", "dropoff_zone")
    for join_key, zone_col in zip(ROUTE_KEYS, zone_cols):
        top_routes = top_routes.join(
            select_zone_attribute(zones, "zone_name", join_key, zone_col),
            join_key,
            "left",
        )
    return top_routes.select("year", "route_rank", *ROUTE_KEYS, *zone_cols, *agg_exprs)


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration per route and six-hour time of day."""
    group_keys = [*ROUTE_KEYS, "from_hour"]
    bucketed_trips = trips.select(
        "*", *aliased_columns(from_hour=f"{PICKUP_HOUR} - {PICKUP_HOUR} % 6")
    )
    return (
        rank_distinct_values(
            bucketed_trips, group_keys, TRIP_SECONDS, miles=exact_sum("trip_miles")
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                total_trips="sum(n)",
                avg_distance=f"{exact_sum('miles')} / sum(n)",
                p50_seconds=quantile(0.5),
                p90_seconds=quantile(0.9),
            )
        )
    )


def find_route_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_trips: int = 5
) -> DataFrame:
    """Find trips above ``factor`` times the median fare, on routes with at least ``min_trips``.

    One pass over the trips computes the route medians and a second joins them back, so the trips
    themselves are neither sorted nor partitioned by route.
    """
    medians = (
        rank_distinct_values(trips, ROUTE_KEYS, FARE_COLUMN, block_width=25)
        .groupBy(*ROUTE_KEYS)
        .agg(*aliased_columns(route_trips="sum(n)", route_median=lower_median()))
        .filter(f"route_trips >= {min_trips:d}")
    )
    output_cols = (
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_miles",
        FARE_COLUMN,
    )
    return (
        LookupTable(materialise(medians), ROUTE_KEYS)
        .attach_to(trips.select(*output_cols), "inner")
        .filter(f"{FARE_COLUMN} > {factor}D * route_median")
        .select(*output_cols, "route_trips", "route_median")
    )

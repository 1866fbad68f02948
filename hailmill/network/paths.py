"""Shortest paths by travel time from the airports to every zone, over observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailmill.functions import aliased_columns
from hailmill.functions.clock import TRIP_SECONDS
from hailmill.operators.ranking import lower_median, rank_distinct_values
from hailmill.schema import ROUTE_KEYS
from hailmill.sources.scratch import IterationState, materialise


def travel_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median ``seconds`` of each inter-zone route with at least ``min_trips`` trips."""
    return (
        rank_distinct_values(
            trips.filter("pulocationid != dolocationid"), ROUTE_KEYS, TRIP_SECONDS
        )
        .filter(f"n_in_all >= {min_trips:d}")
        .groupBy(*ROUTE_KEYS)
        .agg(*aliased_columns(seconds=lower_median()))
    )


def fastest_zone_paths(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Find the fastest path from each airport to each reachable zone, breaking ties by fewest legs.

    Runs Bellman-Ford for all airports at once. Each iteration extends only the paths improved by
    the previous one, until none improve.
    """
    legs = materialise(travel_legs(trips, min_trips))
    paths = zones.filter("service_zone = 'Airport'").selectExpr(
        "location_id AS airport_id", "location_id", "0L AS total_seconds", "0 AS legs"
    )
    iteration = IterationState()
    num_legs = 0
    improved = True
    while improved:
        extended_paths = (
            paths.filter(f"legs = {num_legs}")
            .join(legs, expr("location_id = pulocationid"))
            .selectExpr(
                "airport_id", "dolocationid", "total_seconds + seconds", "legs + 1"
            )
        )
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy("airport_id", "location_id")
            .agg(*aliased_columns(best="min(struct(total_seconds, legs))"))
            .select("airport_id", "location_id", "best.*")
        )
        num_legs += 1
        paths = iteration.advance(shortest_paths)
        improved = not paths.filter(f"legs = {num_legs}").isEmpty()
    return paths

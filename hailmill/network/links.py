"""Route and zone trip counts used as input to the graph analyses."""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.sources.scratch import materialise


def route_counts(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``origin`` and ``destination``, and materialise the result."""
    routes = trips.groupBy(
        *aliased_columns(origin="pulocationid", destination="dolocationid")
    )
    return materialise(routes.agg(*aliased_columns(trips="count(*)")))


def zone_counts(routes: DataFrame) -> DataFrame:
    """Count ``departures`` and ``arrivals`` for each ``zone`` that appears in a route."""
    endpoints = routes.selectExpr(
        "stack(2, origin, trips, 0L, destination, 0L, trips) AS (zone, departures, arrivals)"
    )
    return endpoints.groupBy("zone").agg(
        *aliased_columns(departures="sum(departures)", arrivals="sum(arrivals)")
    )

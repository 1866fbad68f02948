"""Connected components of the graph that links each zone to its most common destination."""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.network.links import route_counts, zone_counts
from hailmill.operators.ranking import get_top_k_per_group
from hailmill.sources.scratch import IterationState, materialise


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its top destination, excluding itself, and find the connected components.

    A catchment's id is its smallest zone id. Ties between destinations go to the smaller id.
    """
    routes = route_counts(trips)
    top_destinations = get_top_k_per_group(
        routes.filter("origin != destination"),
        ["origin"],
        "trips DESC, destination",
        1,
        "place",
    ).selectExpr("origin AS zone", "destination AS top_destination")
    zones = materialise(
        zone_counts(routes).select("zone").join(top_destinations, "zone", "left")
    )
    labelled_zones = zones.join(_label_zones_by_cycle(zones), "zone")
    catchments = labelled_zones.groupBy("cycle").agg(
        *aliased_columns(catchment_id="min(zone)", catchment_zones="count(*)")
    )
    return labelled_zones.join(catchments, "cycle").selectExpr(
        "zone AS location_id", "top_destination", "catchment_id", "catchment_zones"
    )


def _label_zones_by_cycle(zones: DataFrame) -> DataFrame:
    """Label each zone with the smallest zone id in the cycle it reaches, using pointer jumping.

    A zone has at most one outgoing edge, so every component ends in exactly one cycle or sink. Each
    iteration doubles the distance to the ``ahead`` pointer and tracks the ``lowest`` zone id on the
    path, so a chain of a million zones takes twenty iterations.
    """

    def join_next_pointer(pointers: DataFrame) -> DataFrame:
        return pointers.join(pointers.toDF("ahead", "further", "lowest_ahead"), "ahead")

    pointers = zones.selectExpr(
        "zone", "coalesce(top_destination, zone) AS ahead", "zone AS lowest"
    )
    iteration = IterationState()
    for _ in range(zones.count().bit_length()):
        jump_exprs = (
            "zone",
            "further AS ahead",
            "least(lowest, lowest_ahead) AS lowest",
        )
        pointers = iteration.advance(
            join_next_pointer(pointers).selectExpr(*jump_exprs)
        )
    # Paths are now longer than any chain, so `ahead` is on the cycle and holds the cycle's minimum.
    return join_next_pointer(pointers).selectExpr("zone", "lowest_ahead AS cycle")

"""Weighted PageRank of the zones."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailmill.functions import measure, aliased_columns
from hailmill.network.links import route_counts, zone_counts
from hailmill.sources.scratch import IterationState, materialise

_CHECKPOINT_INTERVAL = 8


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each zone's PageRank by power iteration, weighting edges by trip count.

    The random walk teleports to a random zone with probability ``1 - damping``, and always from a
    dangling zone (one without pickups). Teleports pass through a virtual node with a null id, so an
    iteration is one join and one sum, with no global total to collect. Iteration stops once the L1
    change in a step is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    routes = route_counts(trips)
    zones = materialise(zone_counts(routes))
    teleport_weight = damping / max(zones.count(), 1)
    transitions = materialise(
        _build_transitions(routes, zones, damping, teleport_weight)
    )

    ranks = transitions.filter("origin IS NULL").selectExpr(
        "destination AS zone", "chance AS visits"
    )
    iteration = IterationState()
    # Each step shrinks the error by at least the damping factor, which bounds the iteration count.
    for _ in range(math.ceil(math.log(tolerance / 2, damping) / _CHECKPOINT_INTERVAL)):
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = _power_iteration_step(ranks, transitions)
        ranks = iteration.advance(ranks)
        totals = measure(
            ranks,
            moved="sum(abs(visits - before))",
            in_zones="sum(nvl2(zone, visits, 0))",
        )
        if totals.moved < tolerance:
            break
    return zones.join(ranks, "zone").selectExpr(
        "zone AS location_id", "arrivals", f"visits / {totals.in_zones or 1}D AS score"
    )


def _build_transitions(
    routes: DataFrame, zones: DataFrame, damping: float, teleport_weight: float
) -> DataFrame:
    """Build transition probabilities (``chance``). Every node has a self-loop, possibly of weight 0."""
    trip_edges = routes.join(zones, expr("origin = zone")).selectExpr(
        "origin", "destination", f"{damping}D * trips / departures AS chance"
    )
    teleport_edges = zones.selectExpr(
        f"stack(3, zone, bigint(NULL), IF(departures > 0, 1 - {damping}D, 1),"
        f" bigint(NULL), zone, {teleport_weight}D, zone, zone, 0D)"
    )
    virtual_self_loop = routes.sparkSession.sql(
        f"SELECT bigint(NULL), bigint(NULL), 1 - {damping}D"
    )
    transitions = trip_edges.union(teleport_edges).union(virtual_self_loop)
    return transitions.groupBy("origin", "destination").agg(
        *aliased_columns(chance="sum(chance)")
    )


def _power_iteration_step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        ranks.join(transitions, expr("zone <=> origin"))
        .groupBy(*aliased_columns(zone="destination"))
        .agg(
            *aliased_columns(
                visits="sum(visits * chance)",
                before="sum(IF(origin <=> destination, visits, 0))",
            )
        )
    )

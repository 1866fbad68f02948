"""Community detection by modularity maximisation: service areas whose trips are mostly internal.

Greedy moves from singleton communities often merge two communities around a hub such as an airport,
and cannot separate them again. The search therefore starts with one city-wide community and splits
it: zones get soft assignments to subcommunities, which gradually harden (mean-field annealing).
Single-zone moves and community merges then refine the result, as in the Louvain method. This
repeats while modularity improves, so the number of communities is not fixed.

``edges`` holds both directions of each edge: ``zone``, ``neighbour`` and a ``weight``, normalised
so that all weights sum to 1. A zone's ``degree`` is the sum of its weights.
"""

from itertools import count

from pyspark.sql import DataFrame, Row

from hailmill.functions import measure, aliased_columns
from hailmill.network.links import route_counts
from hailmill.operators.zones import UNKNOWN_BOROUGH, select_zone_attribute
from hailmill.sources.frames import create_empty_df
from hailmill.sources.scratch import IterationState, materialise

_PARTS_PER_SPLIT = 16
_ANNEALING_STEPS = 16
_SHARPNESS = 0.7
_INERTIA = 0.3
_MOVE_FRACTION = 0.7
_ROUNDING_TOLERANCE = 1e-9

_TYPES = {
    "location_id": "bigint",
    "borough": "string",
    "community_id": "bigint",
    "modularity": "double",
}


def zone_communities(
    trips: DataFrame, zones: DataFrame, tolerance: float = 0.004
) -> DataFrame:
    """Return each connected zone's borough and community, identified by its smallest zone id.

    On return, the total remaining modularity gain from single-zone moves is at most ``tolerance``,
    as is the gain from pairwise community merges. Boroughs are not used in the search.
    """
    routes = route_counts(trips.filter("pulocationid != dolocationid"))
    (total_trips,) = measure(routes, trips="sum(trips)")
    if total_trips is None:
        return create_empty_df(trips.sparkSession, _TYPES)
    edges = _merge_parallel_edges(
        routes.selectExpr(
            "stack(2, origin, destination, destination, origin) AS (zone, neighbour)",
            f"trips / {2 * total_trips} AS weight",
        )
    )

    assignments = edges.groupBy("zone").agg(
        *aliased_columns(degree="sum(weight)", community="0L")
    )
    modularity = 0
    for attempt in count():
        candidate = _split_communities(edges, assignments, attempt)
        merged = True
        while merged:
            candidate, candidate_modularity, _ = _optimise_modularity(
                edges, candidate, tolerance
            )
            candidate, merged = _merge_communities(edges, candidate, tolerance)
        if candidate_modularity <= modularity + _ROUNDING_TOLERANCE:
            break
        assignments = candidate
        modularity = candidate_modularity

    community_ids = assignments.groupBy("community").agg(
        *aliased_columns(community_id="min(zone)")
    )
    return (
        assignments.join(community_ids, "community")
        .join(
            select_zone_attribute(zones, "borough", "zone", "borough"), "zone", "left"
        )
        .selectExpr("zone", "borough", "community_id", f"{modularity}D")
        .toDF(*_TYPES)
        .fillna(UNKNOWN_BOROUGH)
    )


def _split_communities(
    edges: DataFrame, assignments: DataFrame, attempt: int
) -> DataFrame:
    """Split each community by mean-field annealing. Cohesive communities stay intact.

    Zones start with random soft assignments (``shares``). Each step shifts a zone towards the
    subcommunities that are overrepresented among its neighbours relative to the whole graph.
    """
    num_parts = _PARTS_PER_SPLIT
    assignment_columns = ("zone", "degree", "community")

    def array_expr(template: str) -> str:
        return f"array({', '.join(template.format(c=c) for c in range(num_parts))})"

    def normalise_expr(values: str) -> str:
        return f"transform({values}, x -> x / aggregate({values}, 0D, (sum, y) -> sum + y))"

    weight_expr = "IF(community = other, weight, 0) AS weight"
    internal_edges = materialise(
        _with_communities(edges, assignments).selectExpr(
            "zone", "neighbour", weight_expr
        )
    )
    random_weights = array_expr(
        f"pmod(xxhash64(zone, {attempt * num_parts} + {{c}}), 1000) + 1D"
    )
    state = assignments.select(
        *assignment_columns,
        *aliased_columns(draws=random_weights, shares=normalise_expr("draws")),
    ).drop("draws")
    iteration = IterationState()
    for _ in range(_ANNEALING_STEPS):
        state = iteration.advance(state)
        community_totals = state.groupBy("community").agg(
            *aliased_columns(city=array_expr("sum(degree * shares[{c}])"))
        )
        neighbour_totals = (
            internal_edges.join(
                state.selectExpr("zone AS neighbour", "shares"), "neighbour"
            )
            .groupBy("zone")
            .agg(*aliased_columns(around=array_expr("sum(weight * shares[{c}])")))
        )
        state = (
            state.join(neighbour_totals, "zone")
            .join(community_totals, "community")
            .select(
                "*",
                *aliased_columns(
                    pull="zip_with(around, city, (here, overall) -> here / degree - overall)",
                    spread=f"sqrt(aggregate(pull, 1e-24, (sum, x) -> sum + x * x) / {num_parts})",
                    liking=f"transform(pull, x -> exp({_SHARPNESS}D * x / spread))",
                    wanted=normalise_expr("liking"),
                    blend=f"zip_with(shares, wanted, (was, to) -> to + {_INERTIA}D * (was - to))",
                ),
            )
            .selectExpr(*assignment_columns, "blend AS shares")
        )
    community_expr = "xxhash64(community, array_position(shares, array_max(shares)))"
    return iteration.advance(
        state.select("zone", "degree", *aliased_columns(community=community_expr))
    )


def _optimise_modularity(
    edges: DataFrame, assignments: DataFrame, tolerance: float
) -> tuple[DataFrame, float, bool]:
    """Greedily reassign zones; return the assignments, their modularity and whether any changed.

    Simultaneous moves can cancel each other's gain. Such an iteration is discarded and retried with
    fewer moves, down to the single best one, so modularity only increases and the loop terminates.
    """
    current_state = IterationState()
    candidate_state = IterationState()
    moves, stats = _find_best_moves(edges, assignments, current_state)
    move_fraction, moved = _MOVE_FRACTION, False
    for attempt in count():
        if stats.promised <= tolerance:
            break
        is_sampled = f"gain > 0 AND pmod(xxhash64(zone, {attempt}), 1000) < {int(1000 * move_fraction)}"
        community_expr = (
            f"IF(zone = {stats.keenest} OR {is_sampled}, target, community)"
        )
        candidate = moves.select(
            "zone", "degree", *aliased_columns(community=community_expr)
        )
        candidate_moves, candidate_stats = _find_best_moves(
            edges, candidate, candidate_state
        )
        if candidate_stats.modularity > stats.modularity:
            moves = candidate_moves
            stats = candidate_stats
            move_fraction = _MOVE_FRACTION
            moved = True
            current_state, candidate_state = candidate_state, current_state
        elif int(1000 * move_fraction) == 0:
            break
        else:
            move_fraction /= 3
    return moves.select("zone", "degree", "community"), stats.modularity, moved


def _find_best_moves(
    edges: DataFrame, assignments: DataFrame, iteration: IterationState
) -> tuple[DataFrame, Row]:
    """Return each zone's best move (``target`` community, modularity ``gain``) and summary stats."""
    volumes = assignments.groupBy("community").agg(
        *aliased_columns(volume="sum(degree)")
    )
    nodes = assignments.join(volumes, "community")
    neighbours = nodes.selectExpr(
        "zone AS neighbour", "community AS other", "volume AS other_volume"
    )
    node_columns = ("zone", "degree", "community", "volume")
    community_weights = (
        edges.join(neighbours, "neighbour")
        .groupBy("zone", "other", "other_volume")
        .agg(
            *aliased_columns(
                weight="sum(weight)", loop="sum(IF(zone = neighbour, weight, 0))"
            )
        )
        .join(nodes, "zone")
    )
    scored_target = "struct(weight - degree * other_volume AS appeal, other)"
    best_targets = community_weights.groupBy(*node_columns).agg(
        *aliased_columns(
            inside="sum(IF(other = community, weight, 0))",
            loop="sum(loop)",
            best=f"max({scored_target}) FILTER (WHERE other != community)",
        )
    )
    current_score = "inside - loop - degree * (volume - degree)"
    moves = iteration.advance(
        best_targets.select(
            "*",
            *aliased_columns(
                target="best.other", gain=f"2 * (best.appeal - ({current_score}))"
            ),
        )
    )
    return moves, measure(
        moves,
        modularity="sum(inside - degree * volume)",
        promised="sum(greatest(gain, 0))",
        keenest="max(struct(gain, zone)).zone",
    )


def _merge_communities(
    edges: DataFrame, assignments: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Optimise modularity on the community graph; return the assignments and whether any merged."""
    labelled_edges = _with_communities(edges, assignments)
    community_edges = _merge_parallel_edges(
        labelled_edges.selectExpr("community AS zone", "other AS neighbour", "weight")
    )
    singletons = community_edges.groupBy("zone").agg(
        *aliased_columns(degree="sum(weight)", community="zone")
    )
    optimised, _, merged = _optimise_modularity(community_edges, singletons, tolerance)
    if merged:
        community_mapping = optimised.selectExpr(
            "zone AS community", "community AS merged"
        )
        assignments = materialise(
            assignments.join(community_mapping, "community").selectExpr(
                "zone", "degree", "merged AS community"
            )
        )
    return assignments, merged


def _with_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the communities of each edge's zone (``community``) and neighbour (``other``)."""
    return edges.join(assignments.select("zone", "community"), "zone").join(
        assignments.selectExpr("zone AS neighbour", "community AS other"), "neighbour"
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.groupBy("zone", "neighbour").agg(*aliased_columns(weight="sum(weight)"))
    )

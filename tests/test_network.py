"""Tests for the graph algorithms against in-memory reference computations on the full graph."""

import heapq
import itertools

import numpy as np
import pandas as pd
import pytest

from hailmill.network.catchments import zone_catchments
from hailmill.network.centrality import zone_flow_rank
from hailmill.network.communities import zone_communities
from hailmill.network.paths import fastest_zone_paths
from hailmill.plans import network as reports
from hailmill.plans.starts import load_zones
from hailmill.schema import ROUTE_KEYS
from tests.comparing import clean_table, collect_records, run_duckdb_query
from tests.made_up import make_clean_df, trip


def build_trip_matrix(trips):
    zones = np.union1d(trips.pulocationid, trips.dolocationid)
    counts = pd.crosstab(trips.pulocationid, trips.dolocationid)
    return zones, counts.reindex(index=zones, columns=zones, fill_value=0).to_numpy(
        dtype=float
    )


def assert_matches_pagerank(result, trips):
    zones, counts = build_trip_matrix(trips)
    departures = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, counts / np.maximum(departures, 1), 1 / len(zones)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T, np.full(len(zones), 0.15)
    )
    actual = result.toPandas().sort_values("location_id")
    assert list(actual.location_id) == list(zones)
    assert list(actual.arrivals) == list(counts.sum(axis=0))
    assert list(actual.score) == pytest.approx(exact_scores / len(zones), abs=1e-10)


def test_flow_rank_matches_exact_pagerank(spark, data_dir):
    assert_matches_pagerank(
        reports.zone_flow_rank(spark, data_dir), clean_table(data_dir)
    )


def test_flow_rank_handles_dangling_nodes_and_closed_cycles(spark):
    routes = [
        *((1, dst) for dst in range(2, 12)),
        (20, 21),
        (21, 20),
        (1, 20),
        (30, 30),
    ]
    trips = make_clean_df(spark, [trip(route=route) for route in routes])
    assert_matches_pagerank(
        zone_flow_rank(trips), pd.DataFrame(routes, columns=ROUTE_KEYS)
    )


def test_catchments_handle_long_chains_cycles_and_ties(spark):
    chain = list(itertools.pairwise(range(1, 19)))
    cycle = list(itertools.pairwise([30, *range(40, 51), 40]))
    tie = [(60, 18), (60, 45), (60, 60), (60, 60)]
    trips = make_clean_df(
        spark, [trip(route=route) for route in [*chain, *cycle, *tie, (70, 70)]]
    )
    result = {row.location_id: row[2:] for row in zone_catchments(trips).collect()}
    assert result == {
        **dict.fromkeys([*range(1, 19), 60], (1, 19)),
        **dict.fromkeys([30, *range(40, 51)], (30, 12)),
        70: (70, 1),
    }


def test_fastest_paths_match_dijkstra(spark, data_dir):
    adjacency = {}
    for (src, dst), seconds in clean_table(data_dir).groupby(list(ROUTE_KEYS)).seconds:
        if src != dst and len(seconds) >= 3:
            adjacency.setdefault(src, {})[dst] = sorted(seconds)[
                (len(seconds) - 1) // 2
            ]
    airports = run_duckdb_query(
        "SELECT location_id FROM zones WHERE service_zone = 'Airport'", data_dir
    )
    shortest_paths = {}
    queue = [(0, 0, airport, airport) for airport in sorted(airports[0].to_pylist())]
    while queue:
        seconds, hops, airport, zone = heapq.heappop(queue)
        if (airport, zone) not in shortest_paths:
            shortest_paths[airport, zone] = (seconds, hops)
            for dst, cost in adjacency.get(zone, {}).items():
                heapq.heappush(queue, (seconds + cost, hops + 1, airport, dst))
    expected = sorted(
        (*endpoints, *path_cost) for endpoints, path_cost in shortest_paths.items()
    )
    assert sorted(reports.fastest_zone_paths(spark, data_dir).collect()) == expected


def test_fastest_paths_break_ties_by_fewest_hops_with_zero_cost_cycles(
    spark, awkward_dir
):
    route_minutes = {
        (1, 2): 5,
        (2, 3): 5,
        (1, 3): 10,
        (3, 4): 0.001,
        (4, 3): 0.001,
        (1, 4): 11,
    }
    trips = make_clean_df(
        spark, [trip(route=r, minutes=m) for r, m in route_minutes.items()] * 3
    )
    paths = fastest_zone_paths(trips, load_zones(spark, awkward_dir))
    assert sorted(paths.collect()) == [
        (1, 1, 0, 0),
        (1, 2, 300, 1),
        (1, 3, 600, 1),
        (1, 4, 600, 2),
        (7, 7, 0, 0),
    ]


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    zones, counts = build_trip_matrix(
        clean_table(data_dir).query("pulocationid != dolocationid")
    )
    edge_weights = (counts + counts.T) / (2 * counts.sum())
    modularity_matrix = edge_weights - np.outer(
        edge_weights.sum(axis=1), edge_weights.sum(axis=1)
    )
    result = (
        reports.zone_communities(spark, data_dir).toPandas().sort_values("location_id")
    )
    assert list(result.location_id) == list(zones)
    assert result.community_id.equals(
        result.groupby("community_id").location_id.transform("min")
    )

    membership = pd.get_dummies(result.community_id).to_numpy(dtype=float)
    borough_membership = pd.get_dummies(result.borough).to_numpy(dtype=float)
    community_matrix = membership.T @ modularity_matrix @ membership
    assert list(result.modularity) == pytest.approx(
        [community_matrix.trace()] * len(zones), abs=1e-9
    )
    assert (
        community_matrix.trace()
        >= (borough_membership.T @ modularity_matrix @ borough_membership).trace()
        - 0.02
    )

    affinity = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ membership
    assert (
        2 * (affinity - (affinity * membership).sum(axis=1, keepdims=True)).max()
        <= 0.004
    )
    assert 2 * (community_matrix - np.diag(community_matrix.diagonal())).max() <= 0.004


@pytest.mark.parametrize(
    ("number", "bridges"),
    [(3, [(14, 20), (24, 30), (40, 40)]), (40, [])],
    ids=["joined", "many"],
)
def test_communities_recover_cliques(spark, awkward_dir, number, bridges):
    cliques = [range(start, start + 5) for start in range(10, 10 * number + 1, 10)]
    routes = [
        route for clique in cliques for route in itertools.permutations(clique, 2)
    ]
    trips = make_clean_df(spark, [trip(route=route) for route in routes + bridges])
    result = collect_records(
        zone_communities(trips, load_zones(spark, awkward_dir)), "location_id"
    )
    assert [row["community_id"] for row in result] == [
        clique[0] for clique in cliques for _ in clique
    ]

"""Tests for skew-resistant operators against brute-force results on data with one hot key."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hailmill.functions import aliased_columns
from hailmill.operators import fleet
from hailmill.operators.joins import LookupTable
from hailmill.operators.ranking import (
    lower_median,
    quantile,
    rank_distinct_values,
    with_running_totals,
)
from hailmill.operators.repeats import with_digest
from tests.comparing import assert_same_rows
from tests.made_up import NAN, at, make_edge_case_trips, make_clean_df, make_df, trip

VALUE_TYPES = {"key": "string", "x": "double", "amount": "bigint"}


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    keys = ["hot"] * 300 + ["pair"] * 2 + ["single"] + [None] * 9
    return [
        {
            "key": key,
            "x": rng.choice([5.0, rng.uniform(-20, 20)]),
            "amount": rng.randint(-3, 9),
        }
        for key in keys
    ]


@pytest.fixture(scope="module")
def trips(spark):
    return make_clean_df(
        spark, make_edge_case_trips(400, [(2023, 12), (2024, 1)], seed=5)
    )


def test_running_totals_carry_over_between_blocks(spark, values):
    totals = with_running_totals(
        make_df(spark, values, VALUE_TYPES), ["key"], "x", ["amount"], 2.5
    )
    rows = totals.collect()
    assert len(rows) == len(values)
    for row in rows:
        group = [value for value in values if value["key"] == row.key]
        assert row.amount_in_all == sum(value["amount"] for value in group)
        assert row.amount_so_far == sum(
            value["amount"] for value in group if value["x"] <= row.x
        )


@pytest.mark.parametrize("block_width", [None, 3])
def test_quantiles_are_exact(spark, values, block_width):
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    ranked = rank_distinct_values(
        make_df(spark, values, VALUE_TYPES), ["key"], "x", block_width
    )
    agg_exprs = aliased_columns(
        median=lower_median(), at=f"array({', '.join(map(quantile, probabilities))})"
    )
    rows = ranked.groupBy("key").agg(*agg_exprs).collect()
    assert len(rows) == 4
    for row in rows:
        group = sorted(value["x"] for value in values if value["key"] == row.key)
        assert row.at == pytest.approx(np.quantile(group, probabilities))
        assert row.median == group[(len(group) - 1) // 2]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_broadcast_and_salted_lookups_match_plain_join(spark, values, how):
    df = make_df(spark, values, VALUE_TYPES).repartition(5)
    labels = [{"key": "hot", "label": "h"}, {"key": "unused", "label": "u"}]
    lookup_df = make_df(spark, labels, {"key": "string", "label": "string"})
    broadcast_lookup = LookupTable(lookup_df, ["key"])
    salted_lookup = LookupTable(lookup_df, ["key"], limit_bytes=10, salts=3)
    assert broadcast_lookup.fits_in_memory and not salted_lookup.fits_in_memory
    assert_same_rows(
        broadcast_lookup.attach_to(df, how), df.join(lookup_df, "key", how)
    )
    assert_same_rows(salted_lookup.attach_to(df, how), df.join(lookup_df, "key", how))


def test_peak_concurrency_matches_brute_force_count(trips):
    intervals = trips.select("pickup_datetime", "dropoff_datetime").collect()
    counts_by_day = defaultdict(list)
    for pickup, _ in intervals:
        counts_by_day[pickup.date()].append(
            (-sum(start <= pickup < end for start, end in intervals), pickup)
        )
    expected = [
        (day, len(counts), -min(counts)[0], min(counts)[1])
        for day, counts in counts_by_day.items()
    ]
    assert sorted(fleet.peak_concurrent_trips(trips).collect()) == sorted(expected)


@pytest.mark.parametrize("horizon", [300, 3600])
def test_next_pickup_gaps_match_brute_force_search(trips, horizon):
    def to_seconds(timestamp):
        return (timestamp - at("1960-01-01")) // timedelta(seconds=1)

    rows, gaps = trips.collect(), defaultdict(list)
    for row in rows:
        pickup_times = [
            to_seconds(r.pickup_datetime)
            for r in rows
            if r.pulocationid == row.dolocationid
        ]
        waits = [pickup - to_seconds(row.dropoff_datetime) for pickup in pickup_times]
        gaps[row.year, row.dolocationid].append(
            min((w for w in waits if w > 0), default=np.inf)
        )
    result = fleet.dropoff_to_next_pickup(trips, horizon).collect()
    assert len(result) == len(gaps)
    for year, zone, dropoff_count, matched_count, mean_gap in result:
        gaps_in_horizon = [gap for gap in gaps[year, zone] if gap <= horizon]
        assert (dropoff_count, matched_count) == (
            len(gaps[year, zone]),
            len(gaps_in_horizon),
        )
        assert mean_gap == (
            pytest.approx(np.mean(gaps_in_horizon)) if gaps_in_horizon else None
        )


def test_digests_match_only_for_duplicate_trips(spark):
    duplicates = [trip(tips=0.0), trip(tips=-0.0), trip(tips=0.0, year=2030)]
    distinct_trips = [
        trip(tips=None),
        trip(tips=NAN),
        trip(tolls=None, bcf=1.0),
        trip(tolls=1.0, bcf=None),
        trip(originating_base_num=None),
        trip(originating_base_num="null"),
        trip(originating_base_num=""),
        trip(on_scene_datetime=at("2024-01-07 07:59:00.000001")),
        trip(),
    ]
    digests = [
        bytes(row.digest)
        for row in with_digest(make_df(spark, duplicates + distinct_trips)).collect()
    ]
    assert len(set(digests[: len(duplicates)])) == 1
    assert len(set(digests)) == 1 + len(distinct_trips)

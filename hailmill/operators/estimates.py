"""Approximate metrics from sketches and samples, trading accuracy for bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_HOUR, TRIP_SECONDS, month_index, month_label
from hailmill.functions.numbers import exact_mean
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS, ROUTE_KEYS


def estimate_trip_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of fare, miles and seconds.

    An estimate's rank is off by at most ``rank_error`` times the month's trip count.
    """
    accuracy = math.ceil(2 / rank_error)
    measures = {
        "fare": FARE_COLUMN,
        "miles": "trip_miles",
        "seconds": f"double({TRIP_SECONDS})",
    }
    percentile_exprs = {
        name: f"percentile_approx({expr}, array(0.5, 0.9, 0.99), {accuracy})"
        for name, expr in measures.items()
    }
    return (
        trips.groupBy(*PARTITION_KEYS)
        .agg(*aliased_columns(total_trips="count(*)", **percentile_exprs))
        .unpivot([*PARTITION_KEYS, "total_trips"], list(measures), "measure", "at")
        .selectExpr(
            *PARTITION_KEYS,
            "measure",
            "total_trips",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def estimate_distinct_routes(trips: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct routes per month, per year and overall (0.8% standard error by default).

    Each trip is added to one monthly HyperLogLog sketch; yearly and overall counts union these.
    """
    route_hash = "xxhash64(pulocationid, dolocationid)"
    monthly_sketches = trips.groupBy(*PARTITION_KEYS).agg(
        *aliased_columns(
            trips="count(*)", routes=f"hll_sketch_agg({route_hash}, {precision_bits:d})"
        )
    )
    periods = f"array({month_label(month_index())}, format_string('%04d', year), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            *aliased_columns(
                total_trips="sum(trips)",
                distinct_routes="hll_sketch_estimate(hll_union_agg(routes))",
            )
        )
    )


def approx_frequent_routes(trips: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find route and hour combinations with an estimated ``1 / one_in`` or more of all trips.

    Uses one frequent-items sketch per hour. A sketch never undercounts, and overcounts by at most
    ``3.5 / max_items_tracked`` of its trips, which is under half the threshold. So every
    combination above the threshold is reported, and none below half of it.
    """
    max_items_tracked, top_k = 8 * one_in, 2 * one_in
    route_key = "concat_ws(' ', pulocationid, dolocationid)"
    hourly_top_routes = trips.groupBy(*aliased_columns(hour=PICKUP_HOUR)).agg(
        *aliased_columns(
            trips="count(*)",
            leaders=f"approx_top_k({route_key}, {top_k}, {max_items_tracked})",
        )
    )
    return (
        hourly_top_routes.selectExpr(
            "hour", "leaders", "sum(trips) OVER () AS all_trips"
        )
        .selectExpr("hour", "all_trips", "inline(leaders) AS (route, estimated_trips)")
        .filter(f"estimated_trips * {one_in:d} >= all_trips")
        .selectExpr(
            *(
                f"bigint(split(route, ' ')[{index}]) AS {column}"
                for index, column in enumerate(ROUTE_KEYS)
            ),
            "hour",
            "estimated_trips",
            "all_trips",
        )
    )


def summarize_trip_sample(
    trips: DataFrame, row_key: Sequence[str], one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate yearly trip count, mean fare and mean distance from a ``1 / one_in`` sample.

    Rows are sampled by a hash of the ``row_key`` columns, so reruns and retried tasks get the same
    sample on any cluster. The key must distinguish duplicate trips, or they are sampled together.
    """
    is_sampled = f"pmod(xxhash64({seed:d}, {', '.join(row_key)}), {one_in:d}) = 0"
    return (
        trips.select("*", *aliased_columns(drawn=is_sampled))
        .groupBy("year")
        .agg(
            *aliased_columns(
                sample_trips="count_if(drawn)",
                est_trips=f"{one_in:d} * count_if(drawn)",
                est_avg_fare=exact_mean(f"IF(drawn, {FARE_COLUMN}, NULL)"),
                est_avg_distance=exact_mean("IF(drawn, trip_miles, NULL)"),
            )
        )
    )

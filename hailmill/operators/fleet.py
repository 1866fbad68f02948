"""Time-ordered fleet metrics: concurrent trips and idle time after a dropoff.

Both avoid a self-join by using a sweep line over events in short time buckets, so the work per
task is bounded by the bucket length rather than by the trip volume of a zone or day. The bucket is
the first window partition key, as Spark sorts fastest when the first key has high cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import epoch_seconds
from hailmill.functions.numbers import safe_divide


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's peak trip concurrency, measured at pickups, and when it first occurred.

    Each interval is summarised by its net change in active trips and its peak relative to its
    start. Timestamps roll up to minutes and minutes to dates. A final running sum over one row per
    date adds the trips carried over from earlier dates.
    """
    per_timestamp = (
        trips.selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (at, change)"
        )
        .groupBy("at")
        .agg(*aliased_columns(net="sum(change)", pickups="count_if(change > 0)"))
        .selectExpr(
            "CAST(at AS date) AS pickup_date",
            f"floor({epoch_seconds('at')} / 60) AS minute",
            "net",
            "pickups",
            "IF(pickups > 0, net, NULL) AS peak",
            "at AS peak_at",
        )
    )
    per_minute = _merge_intervals(per_timestamp, ["minute", "pickup_date"], "peak_at")
    per_date = _merge_intervals(per_minute, ["pickup_date"], "minute")
    return per_date.selectExpr(
        "pickup_date",
        "pickups AS total_trips",
        "sum(net) OVER (ORDER BY pickup_date) - net + peak AS peak_trips",
        "peak_at",
    ).filter("total_trips > 0")


def dropoff_to_next_pickup(trips: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Count dropoffs followed by a same-zone pickup within the horizon, and average the gap.

    Results are per year and zone. Events are pre-aggregated per second and split into time buckets
    of 24 horizons. Pickups in the first horizon of a bucket are replicated to the previous bucket,
    so dropoffs near the boundary can still match them.
    """
    bucket_seconds = 24 * horizon_seconds
    events = (
        trips.selectExpr(
            f"stack(2, pulocationid, {epoch_seconds('pickup_datetime')}, int(NULL), true,"
            f" dolocationid, {epoch_seconds('dropoff_datetime')}, year, false)"
            " AS (zone, second, year, is_pickup)"
        )
        .groupBy("zone", "second", "year", "is_pickup")
        .count()
    )
    first_bucket = (
        f"floor((second - IF(is_pickup, {horizon_seconds:d}, 0)) / {bucket_seconds})"
    )
    bucketed_events = events.selectExpr(
        "*",
        f"explode(sequence({first_bucket}, floor(second / {bucket_seconds}))) AS block",
    )
    # Sorting by descending time with dropoffs first keeps same-second pickups out of the frame.
    lookahead_window = "PARTITION BY block, zone ORDER BY second DESC, is_pickup ROWS UNBOUNDED PRECEDING"
    gaps = bucketed_events.selectExpr(
        "*",
        f"min(IF(is_pickup, second, NULL)) OVER ({lookahead_window}) - second AS gap",
    ).filter("NOT is_pickup")
    matched_count = f"IF(gap <= {horizon_seconds:d}, count, 0)"
    return gaps.groupBy("year", *aliased_columns(dolocationid="zone")).agg(
        *aliased_columns(
            dropoffs="sum(count)",
            followed=f"sum({matched_count})",
            avg_gap_seconds=safe_divide(
                f"sum({matched_count} * gap)", f"sum({matched_count})"
            ),
        )
    )


def _merge_intervals(
    intervals: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Roll up consecutive intervals into coarser ones, keeping the peak and its earliest time."""
    running_window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    levels = intervals.selectExpr(
        "*", f"sum(net) {running_window} - net + peak AS level"
    )
    return levels.groupBy(*by).agg(
        *aliased_columns(
            net="sum(net)",
            pickups="sum(pickups)",
            peak="max(level)",
            peak_at="min_by(peak_at, struct(-level, peak_at)) FILTER (WHERE level IS NOT NULL)",
        )
    )

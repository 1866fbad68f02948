"""K-means segmentation of trips and pickup zones."""

from pyspark.sql import DataFrame

from hailmill.functions import measure, aliased_columns
from hailmill.functions.clock import PICKUP_HOUR
from hailmill.models.kmeans import (
    Point,
    group_means,
    fit_kmeans,
    init_centroids,
    with_nearest_centroid,
)
from hailmill.models.points import TRIP_FEATURES, aggregate_to_grid
from hailmill.sources.frames import create_literal_df
from hailmill.sources.scratch import materialise

_SEGMENT_TYPES = {
    "segment": "int",
    **dict.fromkeys(TRIP_FEATURES, "double"),
    "total_trips": "bigint",
}
_AS_POINT = f"array({', '.join(TRIP_FEATURES)}) AS point"


def trip_segments(trips: DataFrame, k: int = 5, tolerance: float = 0.015) -> DataFrame:
    """Return centroids and sizes of ``k`` trip clusters by distance, duration and fare, shortest first.

    The centroids are fitted on a fine grid of aggregated trips and then refined on the full data,
    which usually takes one more pass and gives exact cluster sizes.
    """
    points = trips.select(*aliased_columns(**TRIP_FEATURES))
    cells = aggregate_to_grid(points, list(TRIP_FEATURES), width=0.05).selectExpr(
        "*", _AS_POINT
    )
    grid_clusters = fit_kmeans(
        cells, _init_centroids_by_quantile(cells, k), k, tolerance * 2 / 3, "weight"
    )
    clusters = fit_kmeans(
        points.selectExpr(_AS_POINT),
        [centroid for centroid, _ in grid_clusters],
        k,
        tolerance,
    )
    rows = [
        (segment_id, *centroid, size)
        for segment_id, (centroid, size) in enumerate(clusters, 1)
    ]
    return create_literal_df(trips.sparkSession, rows, _SEGMENT_TYPES)


def zone_demand_clusters(trips: DataFrame, k: int = 4) -> DataFrame:
    """Cluster pickup zones by hourly demand profile, weighting all zones equally.

    Clusters are numbered in order of their lowest zone id. They are seeded from high-volume zones,
    because low-volume profiles are mostly noise.
    """
    profiles = materialise(
        trips.groupBy("pulocationid", *aliased_columns(hour=PICKUP_HOUR))
        .count()
        .groupBy("pulocationid")
        .agg(
            *aliased_columns(
                total_trips="sum(count)",
                peak_hour="max_by(hour, struct(count, -hour))",
                hours="map_from_entries(collect_list(struct(hour, count)))",
            )
        )
        .selectExpr(
            "* EXCEPT (hours)",
            "transform(sequence(0, 23), hour -> coalesce(hours[hour], 0) / total_trips) AS point",
        )
    )
    clusters = fit_kmeans(
        profiles, init_centroids(profiles, k, "total_trips"), k, tolerance=1e-9
    )
    assignments = with_nearest_centroid(
        profiles, [centroid for centroid, _ in clusters]
    )
    cluster_ids = (
        assignments.groupBy("nearest")
        .agg(*aliased_columns(first_zone="min(pulocationid)"))
        .selectExpr("nearest", "row_number() OVER (ORDER BY first_zone) AS cluster")
    )
    return assignments.join(cluster_ids, "nearest").selectExpr(
        "pulocationid",
        "total_trips",
        "peak_hour",
        "cluster",
        "sqrt(squared_distance) AS centre_distance",
    )


def _init_centroids_by_quantile(cells: DataFrame, k: int) -> list[Point]:
    """Return outlier-robust initial centroids: the means of ``k`` quantile buckets by feature sum."""
    feature_sum = f"round({' + '.join(TRIP_FEATURES)}, 1)"
    quantiles = ", ".join(f"{i / k}D" for i in range(1, k + 1))
    (upper_bounds,) = measure(
        cells, limits=f"percentile({feature_sum}, array({quantiles}), weight)"
    )
    if not upper_bounds:
        return []
    bucket = " + ".join(f"int({feature_sum} > {bound}D)" for bound in upper_bounds)
    return [
        centroid
        for centroid, _ in group_means(cells, bucket, len(TRIP_FEATURES), "weight")
    ]

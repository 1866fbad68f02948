"""K-means on a DataFrame, with two guarantees that Spark ML's implementation does not provide.

No cluster is empty, and the result is independent of partitioning. Rows must have a ``point``
column holding an array of doubles. Each iteration is one aggregation with one row per cluster.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns

Point = tuple[float, ...]

# Points whose squared distance is below this differ only by rounding error.
_SAME_POINT_TOLERANCE = 1e-24
_MAX_UNROLLED_DIMENSIONS = 8


class Cluster(NamedTuple):
    """A centroid and the total weight of the points assigned to it."""

    centre: Point
    weight: float


def with_nearest_centroid(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of the ``nearest`` centroid (the first on a tie) and its ``squared_distance``."""
    distances = (
        f"CAST(array({', '.join(map(_squared_distance, centroids))}) AS array<double>)"
    )
    return points.selectExpr("*", f"{distances} AS distances").selectExpr(
        "* EXCEPT (distances)",
        "array_min(distances) AS squared_distance",
        "array_position(distances, array_min(distances)) - 1 AS nearest",
    )


def group_means(
    points: DataFrame, group_expr: str, num_dims: int, weight: str = "1"
) -> list[Cluster]:
    """Return the weighted mean point and total weight of each group, ordered by ``group_expr``."""
    sums = ", ".join(f"sum({weight} * point[{dim}])" for dim in range(num_dims))
    groups = points.groupBy(*aliased_columns(group=group_expr))
    rows = groups.agg(
        *aliased_columns(weight=f"sum({weight})", sums=f"array({sums})")
    ).collect()
    return [
        Cluster(tuple(x / total for x in sums), total)
        for _, total, sums in sorted(rows)
    ]


def init_centroids(points: DataFrame, k: int, weight: str) -> list[Point]:
    """Choose up to ``k`` initial centroids by weighted farthest-first traversal."""
    centroids: list[Point] = []
    while len(centroids) < k and (
        point := _find_highest_cost_point(points, centroids, weight)
    ):
        centroids.append(point)
    return centroids


def fit_kmeans(
    points: DataFrame,
    centroids: Sequence[Point],
    k: int,
    tolerance: float,
    weight: str = "1",
) -> list[Cluster]:
    """Run Lloyd's algorithm until each centroid is within ``tolerance`` of its cluster mean.

    Empty clusters are reseeded, so there are ``k`` clusters unless there are fewer distinct
    points. Clusters are returned in ascending centroid order.
    """
    while centroids := sorted(centroids):
        clusters = group_means(
            with_nearest_centroid(points, centroids),
            "nearest",
            len(centroids[0]),
            weight,
        )
        means = [cluster.centre for cluster in clusters]
        if len(means) < k and (
            point := _find_highest_cost_point(points, means, weight)
        ):
            means.append(point)
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, centroids, means)) <= tolerance
        ):
            return [
                Cluster(centroid, cluster.weight)
                for centroid, cluster in zip(centroids, clusters)
            ]
        centroids = means
    return []


def _find_highest_cost_point(
    points: DataFrame, centroids: Sequence[Point], weight: str
) -> Point | None:
    """Return the point with the largest weighted squared distance, or None if all lie on a centroid."""
    distance = "coalesce(squared_distance, 1)"
    top_row = (
        with_nearest_centroid(points, centroids)
        .selectExpr(
            f"IF({distance} > {_SAME_POINT_TOLERANCE}, {weight} * {distance}, 0) AS cost",
            "point",
        )
        .orderBy(["cost", "point"], ascending=False)
        .first()
    )
    return tuple(top_row.point) if top_row and top_row.cost > 0 else None


def _squared_distance(centre: Point) -> str:
    """Build SQL for the squared Euclidean distance from ``point`` to ``centre``.

    An unrolled sum runs fastest, but in high dimensions it takes longer to compile than to run.
    """
    if len(centre) <= _MAX_UNROLLED_DIMENSIONS:
        diffs = (f"(point[{dim}] - {value}D)" for dim, value in enumerate(centre))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)
    centre_sql = f"array({', '.join(f'{value}D' for value in centre)})"
    squares = f"zip_with(point, {centre_sql}, (x, y) -> (x - y) * (x - y))"
    return f"aggregate({squares}, 0D, (total, square) -> total + square)"

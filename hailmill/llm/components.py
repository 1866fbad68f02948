"""Distributed connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame

from hailmill.llm.frames import aggregate, with_group_aggregates
from hailmill.sources.scratch import IterationState

_SYMMETRIC_EDGES = (
    "inline(array(struct(node, root), struct(root AS node, node AS root)))"
)


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], "min(root) AS least", spread_by="root"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(edges_df.selectExpr(_SYMMETRIC_EDGES)).filter(
        "root > node"
    )
    return neighbours_df.selectExpr("root AS node", "least(node, least) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = _with_min_neighbour(edges_df)
    return neighbours_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    degrees_df = aggregate(
        edges_df.selectExpr(_SYMMETRIC_EDGES),
        ["node"],
        "count(*) AS degree",
        "min(root) AS least",
    )
    return degrees_df.filter("degree > 1 AND least < node").count() == 0


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is its component's minimum node.

    ``edges_df`` has the same columns, with ``root < node``. The iteration count is logarithmic in
    the component size, and no step collects all of a node's neighbours in a single task.
    """
    round_state = IterationState()
    large_star_state = IterationState()
    edges_df = round_state.advance(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = round_state.advance(
            _small_star(large_star_state.advance(_large_star(edges_df)))
        )
    return edges_df

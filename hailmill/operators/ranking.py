"""Skew-resistant top-k selection, running totals and exact quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailmill.functions import aliased_columns


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER ({_partition_by_clause(by)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {k:d}")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    block_width: float,
) -> DataFrame:
    """Add a running total ``<col>_so_far`` and group total ``<col>_in_all`` for ``sum_cols``.

    A plain window would sort a whole group in one task. Instead, the numeric ``order_col`` is split
    into blocks of ``block_width``, each summed separately and offset by the preceding block totals.
    """
    block_keys = [*by, "block"]
    with_block = df.selectExpr("*", f"floor({order_col} / {block_width}) AS block")
    block_totals = with_block.groupBy(*block_keys).agg(
        *aliased_columns(**{name: f"sum({name})" for name in sum_cols})
    )
    offsets = block_totals.selectExpr(
        *(f"{key} AS {key}_match" for key in block_keys),
        *(
            f"sum({x}) OVER ({_partition_by_clause(by)} ORDER BY block) - {x} AS {x}_before"
            for x in sum_cols
        ),
        *(
            f"sum({x}) OVER ({_partition_by_clause(by)}) AS {x}_in_all"
            for x in sum_cols
        ),
    )
    join_condition = expr(" AND ".join(f"{key} <=> {key}_match" for key in block_keys))
    block_window = f"OVER ({_partition_by_clause(block_keys)} ORDER BY {order_col})"
    return with_block.join(offsets, join_condition).selectExpr(
        *df.columns,
        *(
            f"{name}_before + sum({name}) {block_window} AS {name}_so_far"
            for name in sum_cols
        ),
        *(f"{name}_in_all" for name in sum_cols),
    )


def rank_distinct_values(
    df: DataFrame,
    by: Sequence[str],
    value_expr: str,
    block_width: float | None = None,
    **agg_exprs: str,
) -> DataFrame:
    """Build a cumulative frequency table of each group's distinct values, for ``quantile``.

    The result has ``value``, its count ``n``, ``n_so_far``, ``n_in_all`` and the aggregates in
    ``agg_exprs``. Counts are pre-aggregated before the shuffle, so the sort scales with cardinality
    rather than row count. That is enough for whole seconds. For high-cardinality values, also pass
    ``block_width`` to distribute each group's sort across tasks.
    """
    value_counts = df.groupBy(*by, *aliased_columns(value=value_expr)).agg(
        *aliased_columns(n="count(*)", **agg_exprs)
    )
    if block_width is not None:
        return with_running_totals(value_counts, by, "value", ["n"], block_width)
    window_prefix = f"{_partition_by_clause(by)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return value_counts.selectExpr(
        "*",
        f"sum(n) OVER ({window_prefix} CURRENT ROW) AS n_so_far",
        f"sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n_in_all",
    )


def quantile(share: float) -> str:
    """Build an exact, linearly interpolated quantile aggregate over ``rank_distinct_values``."""
    position = f"{share}D * (n_in_all - 1)"
    lower = _value_at_rank(f"floor({position})")
    upper = _value_at_rank(f"ceil({position})")
    return f"({lower} + ({upper} - {lower}) * (max({position}) % 1))"


def lower_median() -> str:
    """Build a median aggregate over ``rank_distinct_values``; even counts use the lower value."""
    return _value_at_rank("(n_in_all - 1) div 2")


def _value_at_rank(position: str) -> str:
    return f"min(IF(n_so_far > {position}, value, NULL))"


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""

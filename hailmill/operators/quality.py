"""Data quality reports: cleaning pass rates and statistics for the clean trips.

Each report scans the raw rows once, using conditional aggregation instead of filtering the clean
trips and counting them separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailmill.functions import aliased_columns
from hailmill.functions.clock import TRIP_SECONDS
from hailmill.functions.numbers import (
    exact_sum,
    or_zero,
    percent,
    safe_divide,
    round_two_places,
)
from hailmill.functions.text import normalise_code
from hailmill.operators.cleaning import (
    DEFAULT_RULES,
    HAS_KEYS,
    IN_TIME_ORDER,
    CleaningRules,
)
from hailmill.operators.layouts import add_missing_columns
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS

QUALITY_SCORE_EXPRS = {
    "removed_records": "original_records - clean_records",
    "quality_score_percent": round_two_places(
        percent("clean_records", "original_records")
    ),
}


def cleaning_funnel(
    raw: DataFrame,
    by: Sequence[str] = PARTITION_KEYS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows remaining after each successive cleaning rule."""
    return raw.groupBy(*by).agg(
        *aliased_columns(
            original_records="count(*)",
            with_keys=f"count_if({HAS_KEYS})",
            with_time_order=f"count_if({HAS_KEYS} AND {IN_TIME_ORDER})",
            clean_records=f"count_if({rules.is_clean})",
        )
    )


def quality_report(
    raw: DataFrame,
    by: Sequence[str] = PARTITION_KEYS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report the percentage of clean rows and their trip statistics (zero if none are clean)."""

    def zero_unless_clean(value_expr: str) -> str:
        return f"IF(is_clean, {value_expr}, 0)"

    def average_per_trip(total: str, denominator: str = "clean_records") -> str:
        return round_two_places(f"coalesce({safe_divide(total, denominator)}, 0D)")

    flagged_trips = add_missing_columns(raw, {"tips": "double"}).select(
        "*", *aliased_columns(is_clean=rules.is_clean)
    )
    totals = flagged_trips.groupBy(*by).agg(
        *aliased_columns(
            original_records="count(*)",
            clean_records="count_if(is_clean)",
            miles=exact_sum(zero_unless_clean("trip_miles")),
            seconds=f"sum({zero_unless_clean(TRIP_SECONDS)})",
            fares=exact_sum(zero_unless_clean(FARE_COLUMN)),
            tips=exact_sum(zero_unless_clean(or_zero("tips"))),
        )
    )
    return totals.select(
        *by,
        "original_records",
        "clean_records",
        *aliased_columns(
            **QUALITY_SCORE_EXPRS,
            total_trips="clean_records",
            avg_trip_miles=average_per_trip("miles"),
            avg_trip_duration_min=average_per_trip("seconds", "60 * clean_records"),
            avg_fare_usd=average_per_trip("fares"),
            avg_tips_usd=average_per_trip("tips"),
            total_revenue_usd=round_two_places("fares"),
        ),
    )


def base_quality_ranking(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rank each year's dispatching bases by the share of their rows that cleaning removes.

    Malformed values can give the base column unbounded cardinality, with nearly all bases tied, so
    the distinct shares are ranked and joined back.
    """
    base_stats = (
        raw.groupBy(
            "year", *aliased_columns(base=normalise_code("dispatching_base_num"))
        )
        .agg(
            *aliased_columns(
                original_records="count(*)",
                removed_records=f"count(*) - count_if({rules.is_clean})",
            )
        )
        .selectExpr("*", "removed_records / original_records AS removed_share")
    )
    cumulative_count = "sum(count) OVER (PARTITION BY year ORDER BY removed_share DESC)"
    ranks = (
        base_stats.groupBy("year", "removed_share")
        .count()
        .select(
            *aliased_columns(
                of_year="year",
                share="removed_share",
                rank=f"int({cumulative_count} - count + 1)",
            )
        )
    )
    return base_stats.join(
        ranks, expr("year <=> of_year AND removed_share <=> share")
    ).selectExpr(*base_stats.columns, "rank AS worst_rank")

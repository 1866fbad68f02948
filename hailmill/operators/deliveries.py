"""Versioning of redelivered monthly files.

A delivery is the set of rows that share ``year``, ``month`` and ``delivered_at``. It is a full
snapshot of the month, so versions replace each other and are never merged. The initial version of a
month has a null ``delivered_at`` and is treated as the oldest.
"""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.operators.joins import LookupTable
from hailmill.operators.layouts import union_by_name
from hailmill.periods import Month, month_predicate, collect_distinct_months
from hailmill.schema import PARTITION_KEYS, PARTITION_SCHEMA, RAW_SCHEMA
from hailmill.sources.scratch import materialise

DELIVERY_TYPES = {**PARTITION_SCHEMA, "delivered_at": "timestamp_ntz"}

# The struct makes the join key null-safe, so initial versions (null delivered_at) still match.
_VERSION_KEY = "struct(delivered_at) AS version"

Versions = Mapping[Month, datetime | None]
"""Maps each month to the ``delivered_at`` of one of its versions."""


def union_versions(raw: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Union the initial versions with later deliveries."""
    return union_by_name([raw, redelivered])


def get_latest_versions(deliveries: DataFrame) -> Versions:
    """Return the latest version of each month in ``deliveries``."""
    latest = deliveries.groupBy(*PARTITION_KEYS).agg(
        *aliased_columns(delivered_at="max(delivered_at)")
    )
    return {
        Month(year, month): delivered_at
        for year, month, delivered_at in latest.collect()
    }


def find_newer_versions(incoming: Versions, current: Versions) -> Versions:
    """Return the incoming versions that supersede the current one or belong to a new month."""
    return {
        month: version
        for month, version in incoming.items()
        if month not in current
        or (version or datetime.min) > (current[month] or datetime.min)
    }


def filter_by_versions(deliveries: DataFrame, versions: Versions) -> DataFrame:
    """Keep only the rows of the given versions, using a filter to avoid a shuffle."""
    months_by_version = defaultdict(list)
    for month, version in versions.items():
        months_by_version[version].append(month)
    predicates = [
        f"delivered_at <=> {_timestamp_literal(version)} AND {month_predicate(months)}"
        for version, months in months_by_version.items()
    ]
    return deliveries.filter(" OR ".join(predicates) or "false")


def diff_redeliveries(raw: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Count each delivery's unchanged, removed and added rows relative to the previous version.

    Versions are compared as multisets by counting each distinct row on both sides. That takes one
    shuffle, of the redelivered months only, and no join between trips.
    """
    next_versions = materialise(_get_next_versions(redelivered))
    versions = union_versions(
        raw.filter(month_predicate(collect_distinct_months(next_versions))), redelivered
    )
    diff_sides_expr = "stack(2, version.delivered_at, true, successor, false) AS (delivered_at, is_new)"
    row_counts = (
        LookupTable(next_versions, [*PARTITION_KEYS, "version"])
        .attach_to(versions.selectExpr(*PARTITION_KEYS, _VERSION_KEY, *RAW_SCHEMA))
        .selectExpr("*", diff_sides_expr)
        .filter("delivered_at IS NOT NULL")
        .groupBy(*DELIVERY_TYPES, *RAW_SCHEMA)
        .agg(*aliased_columns(before="count_if(NOT is_new)", now="count_if(is_new)"))
    )
    return row_counts.groupBy(*DELIVERY_TYPES).agg(
        *aliased_columns(
            previous_rows="sum(before)",
            delivered_rows="sum(now)",
            unchanged_rows="sum(least(before, now))",
            removed_rows="sum(before) - sum(least(before, now))",
            added_rows="sum(now) - sum(least(before, now))",
        )
    )


def _get_next_versions(redelivered: DataFrame) -> DataFrame:
    """Return each ``version`` of a redelivered month with the timestamp of the next delivery."""
    deliveries = redelivered.select(*DELIVERY_TYPES).distinct()
    all_versions = deliveries.selectExpr(
        *PARTITION_KEYS, "explode(array(NULL, delivered_at)) AS delivered_at"
    )
    successor = (
        "lead(delivered_at) OVER (PARTITION BY year, month ORDER BY delivered_at)"
    )
    return all_versions.distinct().selectExpr(
        *PARTITION_KEYS, _VERSION_KEY, f"{successor} AS successor"
    )


def _timestamp_literal(value: datetime | None) -> str:
    return (
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS timestamp_ntz)"
    )

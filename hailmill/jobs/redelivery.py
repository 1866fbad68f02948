"""Ingest redelivered monthly files and recompute only the affected outputs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailmill.errors import raise_on_errors
from hailmill.functions import aliased_columns
from hailmill.jobs.analysis import analyse_months, read_summaries
from hailmill.jobs.cleaning import write_clean, write_quality_report
from hailmill.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from hailmill.operators.deliveries import (
    DELIVERY_TYPES,
    find_newer_versions,
    get_latest_versions,
    filter_by_versions,
)
from hailmill.operators.documents import analysis_index, year_analysis
from hailmill.operators.layouts import cast_known_columns
from hailmill.operators.quality import quality_report
from hailmill.periods import DEFAULT_YEARS, Month, year_predicate
from hailmill.sources.lake import Lake
from hailmill.sources.scratch import materialise

log = logging.getLogger(__name__)


def replace_redelivered_months(
    lake: Lake, redelivered_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> list[Month]:
    """Overwrite each month's trips and report from its latest delivery; return the months replaced.

    The quality report records the published delivery and is written last. An older or duplicate
    delivery is therefore a no-op, and an interrupted run is completed by the next one.
    """
    incoming = get_latest_versions(redelivered_df)
    new_versions = find_newer_versions(
        incoming, get_latest_versions(lake.quality_reports.read(incoming))
    )
    if new_versions:
        raw_df = cast_known_columns(filter_by_versions(redelivered_df, new_versions))
        write_clean(clean_trips(raw_df.drop("delivered_at"), rules), lake, new_versions)
        write_quality_report(quality_report(raw_df, list(DELIVERY_TYPES), rules), lake)
    log.info("redelivery: %d of %d months replaced", len(new_versions), len(incoming))
    return sorted(new_versions)


def refresh_changed_years(
    lake: Lake, indexed_years: Sequence[int] = DEFAULT_YEARS
) -> list[int]:
    """Reanalyse and return the years whose documents are stale after a redelivery.

    Their yearly documents and index entries are replaced, or deleted if no trips remain, as are
    any existing documents for the redelivered months. Trips from other years are not read. Each new
    yearly document records its source deliveries in ``revision`` and is written last, so an
    interrupted refresh is completed by the next one.
    """
    revisions_df = materialise(_get_pending_revisions(lake))
    changed_months = revisions_df.selectExpr(
        "year", "explode(revision.deliveries.month)"
    ).collect()
    years = sorted({year for year, _ in changed_months})
    if years:
        stale_months = set(lake.month_documents.periods()).intersection(
            map(tuple, changed_months)
        )
        raise_on_errors(analyse_months(lake, stale_months))
        documents_df = materialise(
            year_analysis(lake.scan_clean_years(years)).join(revisions_df, "year")
        )
        refreshed_df = documents_df.filter(year_predicate(indexed_years)).select(
            "summary.*"
        )
        unchanged_df = read_summaries(lake, set(indexed_years) - set(years))
        lake.index.write(analysis_index(unchanged_df.unionByName(refreshed_df)))
        lake.year_documents.write(documents_df, [(year,) for year in years])
    log.info("refresh: analysed %s anew", years or "no year")
    return years


def _get_pending_revisions(lake: Lake) -> DataFrame:
    """Return ``year, revision`` for years whose document does not reflect published deliveries."""
    deliveries_expr = "collect_list(struct(month, delivered_at)) FILTER (WHERE delivered_at IS NOT NULL)"
    published_df = (
        lake.quality_reports.read()
        .groupBy("year")
        .agg(
            *aliased_columns(
                deliveries=f"sort_array({deliveries_expr})",
                has_trips="sum(data_quality.clean_records) > 0",
            )
        )
        .filter("size(deliveries) > 0")
    )
    analysed_df = lake.year_documents.read().select("year", "summary", "revision")
    previous_trips_expr = "coalesce(revision.previous_trips, summary.total_trips, 0)"
    return (
        published_df.join(analysed_df, "year", "left")
        .filter(
            "IF(summary IS NULL, has_trips, NOT deliveries <=> revision.deliveries)"
        )
        .selectExpr(
            "year",
            f"struct({previous_trips_expr} AS previous_trips, deliveries) AS revision",
        )
    )

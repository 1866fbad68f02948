"""Build the nested documents published as JSON, and flatten them back into tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_HOUR, PICKUP_MONTH, PICKUP_WEEKDAY, day_name
from hailmill.operators.metrics import (
    YEAR_KEYS,
    measure_exprs,
    merge_totals_exprs,
    aggregate_trip_totals,
)
from hailmill.schema import PARTITION_KEYS, ColumnTypes
from hailmill.shapes import (
    DATA_QUALITY_SCHEMA,
    HOURLY_ENTRY_SCHEMA,
    MONTHLY_ENTRY_SCHEMA,
    STATISTICS_SCHEMA,
    SUMMARY_SCHEMA,
    WEEKDAY_ENTRY_SCHEMA,
    YEAR_SUMMARY_SCHEMA,
)


class _Section(NamedTuple):
    """An array field of a document, with one entry per pickup time bucket."""

    bucket: str
    expression: str
    fields: ColumnTypes


_MONTH_SECTIONS = {
    "hourly_patterns": _Section("hour", PICKUP_HOUR, HOURLY_ENTRY_SCHEMA),
    "day_of_week_patterns": _Section(
        "day_of_week", PICKUP_WEEKDAY, WEEKDAY_ENTRY_SCHEMA
    ),
}
_YEAR_SECTIONS = {
    "monthly_metrics": _Section("month", PICKUP_MONTH, MONTHLY_ENTRY_SCHEMA),
    **_MONTH_SECTIONS,
}


def year_analysis(trips: DataFrame) -> DataFrame:
    """Build one document per year: summary, monthly metrics, hourly and day-of-week patterns."""
    return _build_analysis_documents(
        trips, YEAR_KEYS, YEAR_SUMMARY_SCHEMA, _YEAR_SECTIONS
    )


def month_analysis(trips: DataFrame) -> DataFrame:
    """Build one document per monthly file: summary, hourly and day-of-week patterns."""
    return _build_analysis_documents(
        trips, PARTITION_KEYS, SUMMARY_SCHEMA, _MONTH_SECTIONS
    )


def analysis_index(summaries: DataFrame) -> DataFrame:
    """Build a single index document listing the yearly summaries in ascending order."""
    return summaries.agg(
        *aliased_columns(
            total_years="CAST(count(*) AS int)",
            years_analyzed="sort_array(collect_list(year))",
            yearly_summaries=f"sort_array(collect_list({_struct_expr(YEAR_SUMMARY_SCHEMA)}))",
        )
    )


def build_quality_documents(report: DataFrame) -> DataFrame:
    """Nest the columns of a quality report into ``data_quality`` and ``statistics`` structs."""
    keys = [
        name
        for name in report.columns
        if name not in {**DATA_QUALITY_SCHEMA, **STATISTICS_SCHEMA}
    ]
    return report.select(
        *keys,
        *aliased_columns(
            data_quality=_struct_expr(DATA_QUALITY_SCHEMA),
            statistics=_struct_expr(STATISTICS_SCHEMA),
        ),
    )


def explode_section(documents: DataFrame, section: str) -> DataFrame:
    """Explode one section of the year or month documents into rows, keeping the period columns."""
    fields = _YEAR_SECTIONS[section].fields
    keys = [
        name
        for name in PARTITION_KEYS
        if name in documents.columns and name not in fields
    ]
    return documents.selectExpr(*keys, f"inline({section})")


def explode_index_summaries(index: DataFrame) -> DataFrame:
    """Explode the index's summaries into rows, each with its 1-based list position."""
    return index.selectExpr(
        "total_years", "posexplode(yearly_summaries) AS (place, entry)"
    ).selectExpr(
        "entry.year",
        "place + 1 AS list_position",
        "total_years",
        *(f"entry.{name}" for name in SUMMARY_SCHEMA),
    )


def flatten_analysis(documents: DataFrame) -> DataFrame:
    """Flatten year or month documents into rows of ``section``, ``bucket`` and measures."""
    column_types = {"day_name": "string", **SUMMARY_SCHEMA}

    def row_expr(section: str, entry: str, bucket: str, fields: ColumnTypes) -> str:
        values = [
            f"{f'{entry}.{name}' if name in fields else f'CAST(NULL AS {data_type})'} AS {name}"
            for name, data_type in column_types.items()
        ]
        return _struct_expr([f"'{section}' AS section", f"{bucket} AS bucket", *values])

    array_exprs = [f"array({row_expr('summary', 'summary', '0', SUMMARY_SCHEMA)})"]
    for name, section in _YEAR_SECTIONS.items():
        if name in documents.columns:
            entry = row_expr(name, "entry", f"entry.{section.bucket}", section.fields)
            array_exprs.append(
                f"transform(coalesce({name}, array()), entry -> {entry})"
            )
    keys = [name for name in PARTITION_KEYS if name in documents.columns]
    return documents.selectExpr(*keys, f"inline(concat({', '.join(array_exprs)}))")


def _build_analysis_documents(
    trips: DataFrame,
    group_keys: Sequence[str],
    summary_schema: ColumnTypes,
    sections: Mapping[str, _Section],
) -> DataFrame:
    """Build every section from one scan.

    Trips are pre-aggregated by all bucket columns (at most 12 x 24 x 7 rows a year), so the
    grouping sets expand only those rows rather than every trip.
    """
    buckets = {section.bucket: section.expression for section in sections.values()}
    entries = (
        aggregate_trip_totals(trips, group_keys, **buckets)
        .groupingSets(
            [list(group_keys), *([*group_keys, bucket] for bucket in buckets)],
            *group_keys,
            *buckets,
        )
        .agg(*merge_totals_exprs())
        .select(
            *group_keys,
            *buckets,
            *aliased_columns(day_name=day_name("day_of_week")),
            *measure_exprs(),
        )
    )
    is_summary_row = f"coalesce({', '.join(buckets)}) IS NULL"
    array_exprs = {
        name: f"sort_array(collect_list({_struct_expr(fields)}) FILTER (WHERE {bucket} IS NOT NULL))"
        for name, (bucket, _, fields) in sections.items()
    }
    return entries.groupBy(*group_keys).agg(
        *aliased_columns(
            summary=f"any_value({_struct_expr(summary_schema)}) FILTER (WHERE {is_summary_row})",
            **array_exprs,
        )
    )


def _struct_expr(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"

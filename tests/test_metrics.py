"""Tests for metrics, analysis documents and dashboard KPIs against hand-computed values."""

import pytest

from hailmill.operators import display, documents, insights, metrics
from hailmill.plans.starts import load_clean_trips
from hailmill.shapes import (
    HOURLY_ENTRY_SCHEMA,
    WEEKDAY_ENTRY_SCHEMA,
    YEAR_SUMMARY_SCHEMA,
)
from tests.comparing import assert_same_rows, collect_records
from tests.made_up import make_boundary_trips, make_clean_df, make_df, trip


def test_summary_and_patterns_for_boundary_trips(spark):
    trips = make_clean_df(spark, make_boundary_trips())
    expected_summary = (2024, 7, 120.0, 17.14, 5.0, 25.72, 14.0, 2.0, 1, 14.29)
    assert metrics.trip_summary(trips).collect() == [expected_summary]
    assert metrics.hourly_patterns(trips).collect() == [(2024, 8, 7, 17.14, 5.0)]
    assert metrics.weekday_patterns(trips).collect() == [
        (2024, 1, "Domingo", 7, 17.14, 5.0)
    ]


def test_metrics_are_null_when_source_columns_are_missing(spark):
    trips = make_clean_df(spark, [trip()]).drop("tips", "shared_request_flag")
    assert metrics.trip_summary(trips).first()[-4:] == (None,) * 4


def test_mixed_schema_year_uses_total_trips_as_denominator(spark):
    full_schema_df = make_clean_df(spark, [trip(tips=3.0, shared_request_flag="Y")])
    trips = full_schema_df.unionByName(
        full_schema_df.drop("tips", "shared_request_flag"), allowMissingColumns=True
    )
    assert metrics.trip_summary(trips).first()[-4:] == (3.0, 1.5, 1, 50.0)


def test_monthly_metrics_group_by_file_year_and_pickup_month(spark):
    trips = make_clean_df(spark, [trip("2023-12-31 23:00", year=2024, month=1)])
    assert metrics.monthly_metrics(trips).select("year", "month").collect() == [
        (2024, 12)
    ]


@pytest.mark.parametrize(
    ("section", "report"),
    [
        ("monthly_metrics", metrics.monthly_metrics),
        ("hourly_patterns", metrics.hourly_patterns),
        ("day_of_week_patterns", metrics.weekday_patterns),
    ],
)
def test_section_matches_report_and_sums_to_year_total(
    spark, small_sample_dir, section, report
):
    trips = load_clean_trips(spark, small_sample_dir)
    year_documents = documents.year_analysis(trips.repartition(5))
    assert_same_rows(documents.explode_section(year_documents, section), report(trips))
    for document in year_documents.collect():
        assert document[section] == sorted(document[section])
        assert (
            sum(entry.total_trips for entry in document[section])
            == document.summary.total_trips
        )


def test_overall_average_fare_is_weighted_by_trip_count(spark):
    summaries = [
        {"year": 2021, "total_trips": 10, "total_revenue": 100.0},
        {"year": 2022, "total_trips": 30, "total_revenue": 600.0},
    ]
    assert insights.overall_kpis(
        make_df(spark, summaries, YEAR_SUMMARY_SCHEMA)
    ).first() == (40, 700.0, 17.5, 2)
    assert insights.overall_kpis(make_df(spark, [], YEAR_SUMMARY_SCHEMA)).first() == (
        0,
        0.0,
        0.0,
        0,
    )


def test_monthly_run_rate_rounds_trip_count_down(spark):
    summary_df = make_df(
        spark,
        [{"year": 2021, "total_trips": 35, "total_revenue": 120.0}],
        YEAR_SUMMARY_SCHEMA,
    )
    expected = [(2021, month, f"2021-{month:02d}", 2, 10.0) for month in range(1, 13)]
    assert insights.compute_monthly_run_rate(summary_df).collect() == expected


def test_weekday_vs_weekend_supports_both_weekend_definitions(spark):
    rows = [
        {"year": 2024, "day_of_week": day, "total_trips": day * day, "avg_fare": 10.0}
        for day in range(1, 8)
    ]
    weekends = (insights.SATURDAY_SUNDAY, insights.FRIDAY_SATURDAY)
    weekly_df = make_df(spark, rows, {"year": "int", **WEEKDAY_ENTRY_SCHEMA})
    result = insights.weekday_vs_weekend(weekly_df, weekends=weekends)
    assert sorted(result.drop("year").collect()) == [
        ("1,7", "weekday", 90, 180.0),
        ("1,7", "weekend", 50, 250.0),
        ("6,7", "weekday", 55, 110.0),
        ("6,7", "weekend", 85, 425.0),
    ]


def test_hour_rankings_break_ties_by_earliest_hour(spark):
    rows = [
        {"year": 2024, "hour": hour, "total_trips": trip_count, "avg_fare": fare}
        for hour, trip_count, fare in [(18, 9, 21.5), (8, 9, 21.5), (3, 1, 20.0)]
    ]
    hourly_df = make_df(spark, rows, {"year": "int", **HOURLY_ENTRY_SCHEMA})
    assert [
        row.hour for row in sorted(insights.peak_hours(hourly_df, k=2).collect())
    ] == [8, 18]
    assert insights.busiest_hour(hourly_df).collect() == [(2024, 8, 9)]
    assert insights.highest_fare_hour(hourly_df).collect() == [(2024, 8, 21.5)]


def test_weekly_table_has_formatted_values_and_column_labels(spark):
    row = dict(zip(WEEKDAY_ENTRY_SCHEMA, (4, "Miércoles", 1234, 24.1, 4.2)), year=2024)
    table = display.format_weekly_table(
        make_df(spark, [row], {"year": "int", **WEEKDAY_ENTRY_SCHEMA})
    )
    assert collect_records(display.with_column_labels(table)) == [
        {
            "Año": 2024,
            "Día": "Miércoles",
            "Viajes": "1,234",
            "Ingresos": "$29,739.40",
            "Tarifa Promedio": "$24.10",
            "Distancia Promedio": "4.20 mi",
        }
    ]

"""Tests for publishing analysis documents, reading them in the dashboard, and end-to-end runs."""

import json
from pathlib import Path

import pytest

from hailmill.errors import DocumentError
from hailmill.jobs.analysis import analyse_all, analyse_months, analyse_years
from hailmill.jobs.cleaning import write_clean
from hailmill.jobs.dashboard import Dashboard
from hailmill.jobs.end_to_end import run_end_to_end
from hailmill.periods import Month
from hailmill.shapes import YEAR_DOCUMENT_SCHEMA
from hailmill.sources.documents import read_documents
from tests.made_up import make_clean_df, corrupt_data_pages, data_files, land, trip


@pytest.fixture
def stocked(spark, lake):
    rows = [trip("2023-05-01 09:00"), trip(), trip("2024-02-05 18:00", fare=40.0)]
    write_clean(make_clean_df(spark, rows), lake)
    return lake


def document(lake, name):
    return json.loads(
        Path(lake.root, "analysis-results/fhvhv", name).read_text(encoding="utf-8")
    )


def write_document(path, content):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2)
    )
    return path


def corrupt_year_partition(lake, year):
    for path, _ in data_files(f"{lake.clean_trips.path}/year={year}"):
        corrupt_data_pages(path)


def test_documents_match_published_schema(stocked):
    assert analyse_all(stocked) == analyse_months(stocked) == {}
    pattern_keys = ["hourly_patterns", "day_of_week_patterns"]

    year_doc = document(stocked, "by-year/2024_analysis.json")
    assert list(year_doc) == [
        "year",
        "timestamp",
        "summary",
        "monthly_metrics",
        *pattern_keys,
    ]
    assert [day["day_name"] for day in year_doc["day_of_week_patterns"]] == [
        "Domingo",
        "Lunes",
    ]

    month_doc = document(stocked, "monthly/2024-02_analysis.json")
    assert list(month_doc) == ["year", "month", "timestamp", "summary", *pattern_keys]
    assert month_doc["hourly_patterns"] == [
        {"hour": 18, "total_trips": 1, "avg_fare": 40.0, "avg_distance": 5.0}
    ]

    index_doc = document(stocked, "index.json")
    assert list(index_doc) == [
        "timestamp",
        "total_years",
        "years_analyzed",
        "yearly_summaries",
    ]
    assert (index_doc["total_years"], index_doc["years_analyzed"]) == (2, [2023, 2024])
    assert index_doc["yearly_summaries"][1] == year_doc["summary"]


def test_document_omits_metrics_for_missing_columns(spark, lake):
    write_clean(make_clean_df(spark, [trip()]).drop("tips"), lake)
    analyse_years(lake)
    summary = document(lake, "by-year/2024_analysis.json")["summary"]
    assert "shared_trips" in summary and not {"total_tips", "avg_tips"} & set(summary)


def test_analysis_reads_and_overwrites_only_requested_period(stocked):
    analyse_years(stocked)
    analyse_months(stocked)
    files_before = data_files(f"{stocked.root}/analysis-results")
    corrupt_year_partition(stocked, 2023)

    assert (
        analyse_years(stocked, [2024])
        == analyse_months(stocked, [Month(2024, 2)])
        == {}
    )
    files_after = data_files(f"{stocked.root}/analysis-results")
    assert len(files_after) == len(files_before)
    assert {path.stem for path, _ in files_after - files_before} == {
        "2024_analysis",
        "2024-02_analysis",
    }


def test_failed_year_is_reported_and_excluded_from_index(stocked):
    analyse_all(stocked)
    corrupt_year_partition(stocked, 2023)
    assert list(analyse_all(stocked, [2023, 2024])) == [2023]
    assert document(stocked, "index.json")["years_analyzed"] == [2024]


def test_available_years_come_from_index_without_scanning_trips(spark, stocked):
    write_clean(make_clean_df(spark, [trip("2026-02-01")]), stocked)
    analyse_all(stocked)
    for year in (2023, 2024, 2026):
        corrupt_year_partition(stocked, year)
    dashboard = Dashboard(stocked)
    assert dashboard.available_years == [2023, 2024]
    assert dashboard.year == dashboard.year_headlines().first().year == 2024


def test_overview_tolerates_malformed_document(stocked):
    analyse_all(stocked)
    # The JSON is deliberately truncated.
    stocked.storage.replace_text(
        stocked.year_documents.path((2023,)), '{"year": 2023, "summ'
    )
    assert Dashboard(stocked).year_overview().collect() == [
        (2023, False, "missing_document", 1, 20.0, 3.0, None, None),
        (2024, True, "ok", 2, 60.0, 3.0, 8, 1),
    ]


def test_document_is_deleted_when_year_becomes_empty(spark, stocked):
    analyse_all(stocked)
    write_clean(make_clean_df(spark, []), stocked, [Month(2023, 5)])
    analyse_all(stocked)
    assert Dashboard(stocked).available_years == [2024]
    with pytest.raises(DocumentError, match="no document"):
        Dashboard(stocked, 2023).year_headlines()


def test_dashboard_needs_only_documents_and_accepts_multiline_json(lake):
    def make_year_document(year, peak_hour):
        hourly_rows = [(peak_hour, 9, 10.0), (23, 1, 50.5)]
        return {
            "year": year,
            "hourly_patterns": [
                dict(zip(("hour", "total_trips", "avg_fare"), row))
                for row in hourly_rows
            ],
            "day_of_week_patterns": [
                {"day_of_week": d, "total_trips": d} for d in (1, 3, 6)
            ],
        }

    write_document(
        lake.index.path(), {"yearly_summaries": [{"year": 2021}, {"year": 2022}]}
    )
    write_document(
        lake.year_documents.path((2021,)), make_year_document(2021, peak_hour=7)
    )
    path = write_document(
        lake.year_documents.path((2022,)), make_year_document(2022, peak_hour=8)
    )

    assert Dashboard(lake).year_headlines().first() == (
        2022,
        "2021,2022",
        8,
        9,
        23,
        50.5,
        9,
        1,
    )
    dashboard_2021 = Dashboard(lake, 2021, weekend=(6, 7))
    assert dashboard_2021.year_headlines().first() == (
        2021,
        "2021,2022",
        7,
        9,
        23,
        50.5,
        4,
        6,
    )
    assert read_documents(lake.spark, path, YEAR_DOCUMENT_SCHEMA).first().year == 2022
    with pytest.raises(DocumentError, match="lacks monthly_metrics"):
        dashboard_2021.monthly_page()


# The malformed documents are synthetic test data.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "no document"),
        ('{"total_years": ', "unreadable"),
        ({}, "lacks yearly_summaries"),
    ],
)
def test_missing_or_malformed_index_raises(lake, content, complaint):
    if content is not None:
        write_document(lake.index.path(), content)
    with pytest.raises(DocumentError, match=complaint):
        run_end_to_end(lake, start_at="figures")


def test_each_stage_resumes_from_persisted_upstream_output(spark, lake):
    land(lake, 2024, 1, [trip(), trip(fare=-1.0)])
    assert run_end_to_end(lake).figures.first() == (1, 20.0, 20.0, 1)

    land(lake, 2024, 2, [trip()])
    write_clean(make_clean_df(spark, [trip("2022-01-01", fare=10.0)]), lake)
    assert run_end_to_end(lake, start_at="figures").figures.first() == (
        1,
        20.0,
        20.0,
        1,
    )
    assert run_end_to_end(lake, start_at="analysis").figures.first() == (
        2,
        30.0,
        15.0,
        2,
    )

"""Tests for merging redelivered files and refreshing the affected years."""

import json
from pathlib import Path

import pytest

from hailmill.jobs.analysis import analyse_all, analyse_months
from hailmill.jobs.cleaning import backfill, clean_months, write_clean
from hailmill.jobs.dashboard import Dashboard
from hailmill.jobs.redelivery import refresh_changed_years, replace_redelivered_months
from hailmill.periods import Month
from hailmill.sources.documents import DocumentStore
from tests.made_up import (
    DELIVERED_TYPES,
    at,
    make_clean_df,
    data_files,
    make_df,
    land,
    trip,
)

EARLIER = at("2026-03-08 02:30:00")
LATER = at("2026-03-08 02:30:00.000001")


@pytest.fixture
def stocked(spark, lake):
    rows = [
        trip(f"{month}-07") for month in ("2021-01", "2022-03", "2024-01", "2024-02")
    ]
    write_clean(make_clean_df(spark, rows), lake)
    return lake


@pytest.fixture
def deliveries(spark):
    rows = [
        *[trip("2024-01-07", fare=7.0, delivered_at=LATER)] * 2,
        trip("2024-01-07", fare=99.0, delivered_at=EARLIER),
        trip("2022-03-07", fare=-1.0, delivered_at=EARLIER),
        trip("2023-07-07", fare=5.0, delivered_at=EARLIER),
    ]
    return make_df(spark, rows, DELIVERED_TYPES)


def test_latest_delivery_overwrites_month_partition_idempotently(stocked, deliveries):
    unaffected_files = data_files(f"{stocked.clean_trips.path}/year=2024/month=2")
    assert replace_redelivered_months(stocked, deliveries) == [
        (2022, 3),
        (2023, 7),
        (2024, 1),
    ]

    fares = (
        stocked.clean_trips.read().groupBy("year", "month").sum("base_passenger_fare")
    )
    assert sorted(fares.collect()) == [
        (2021, 1, 20),
        (2023, 7, 5),
        (2024, 1, 14),
        (2024, 2, 20),
    ]
    assert unaffected_files <= data_files(stocked.root)
    quality_reports = stocked.quality_reports.read().select(
        "year", "delivered_at", "statistics.total_trips"
    )
    assert sorted(quality_reports.collect()) == [
        (2022, EARLIER, 0),
        (2023, EARLIER, 1),
        (2024, LATER, 2),
    ]

    files_before = data_files(stocked.root)
    assert replace_redelivered_months(stocked, deliveries) == []
    assert (
        replace_redelivered_months(
            stocked, deliveries.filter("base_passenger_fare = 99")
        )
        == []
    )
    assert data_files(stocked.root) == files_before


def test_backfill_skips_redelivered_months_unless_forced(lake, deliveries):
    def collect_fares():
        return sorted(
            lake.clean_trips.read().select("year", "base_passenger_fare").collect()
        )

    land(lake, 2022, 3, [trip()])
    land(lake, 2024, 1, [trip()])
    backfill(lake)
    replace_redelivered_months(lake, deliveries)
    assert str(backfill(lake)).endswith("3 kept as redelivered")
    assert collect_fares() == [(2023, 5), (2024, 7), (2024, 7)]
    clean_months(lake, [Month(2024, 1)], force=True)
    assert collect_fares() == [(2023, 5), (2024, 20)]


def test_refresh_recomputes_only_changed_years_and_is_idempotent(stocked, deliveries):
    analyse_all(stocked)
    analyse_months(stocked, [(2022, 3), (2024, 1)])
    unaffected_document = stocked.year_documents.load((2021,)).first()
    replace_redelivered_months(stocked, deliveries)

    assert refresh_changed_years(stocked) == [2022, 2023, 2024]
    year_documents = stocked.year_documents.read()
    year_totals = year_documents.select(
        "year", "revision.previous_trips", "summary.total_trips"
    )
    assert sorted(year_totals.collect()) == [
        (2021, None, 1),
        (2023, 0, 1),
        (2024, 2, 3),
    ]
    dashboard_totals = Dashboard(stocked).summaries.select("year", "total_trips")
    assert dashboard_totals.collect() == [(2021, 1), (2023, 1), (2024, 3)]
    assert stocked.year_documents.load((2021,)).first() == unaffected_document
    month_totals = stocked.month_documents.read().select(
        "year", "month", "summary.total_trips"
    )
    assert month_totals.collect() == [(2024, 1, 2)]
    parsed = {
        path.name: json.loads(path.read_text())
        for path in Path(stocked.root).rglob("*.json")
    }
    assert parsed["2022_analysis.json"] is parsed["2022-03_analysis.json"] is None

    files_before = data_files(stocked.root)
    assert refresh_changed_years(stocked) == []
    assert data_files(stocked.root) == files_before


def test_retry_completes_merge_interrupted_before_report_write(
    stocked, deliveries, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DocumentStore, "write", raise_interrupted)
        replace_redelivered_months(stocked, deliveries)
    assert len(replace_redelivered_months(stocked, deliveries)) == 3
    assert stocked.clean_trips.read().count() == 5

"""Tests for the monthly cleaning job: outputs, partition overwrites and bad file handling."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hailmill.errors import SPARK_ERRORS
from hailmill.jobs.cleaning import backfill, clean_month, clean_months
from hailmill.jobs.isolation import run_isolating_failures
from hailmill.periods import Month
from hailmill.schema import CLEAN_SCHEMA, RAW_SCHEMA
from hailmill.sources.inputs import read_table
from hailmill.sources.raw_files import export_monthly_files, scan_raw_months
from tests.comparing import assert_same_rows
from tests.made_up import (
    EARLY_SCHEMA,
    RECENT_SCHEMA,
    make_boundary_trips,
    corrupt_data_pages,
    data_files,
    make_df,
    land,
    trip,
    omit_columns,
)


def count_rows_by_month(table):
    return dict(table.read().groupBy("month").count().collect())


def test_publishes_month_with_quality_report(lake):
    land(lake, 2024, 1, make_boundary_trips())
    status = clean_month(lake, 2024, 1)
    assert (status.status, status.clean_records, status.quality_score) == (
        "success",
        7,
        41.18,
    )
    assert data_files(
        f"{lake.root}/processed-data/cleaned/dataset=fhvhv/year=2024/month=1"
    )

    path = Path(lake.root, "processed-data/quality-reports/fhvhv/2024-01.json")
    report = json.loads(path.read_text())
    assert list(report) == ["year", "month", "timestamp", "data_quality", "statistics"]
    assert datetime.fromisoformat(report["timestamp"])
    assert report["data_quality"]["removed_records"] == 10


def test_rerun_overwrites_only_target_partition(lake):
    land(lake, 2024, 1, [trip(), trip()])
    land(lake, 2024, 2, [trip()])
    backfill(lake, [2024])
    february_files = data_files(f"{lake.clean_trips.path}/year=2024/month=2")

    clean_month(lake, 2024, 1)
    assert count_rows_by_month(lake.clean_trips) == {1: 2, 2: 1}
    assert data_files(f"{lake.clean_trips.path}/year=2024/month=2") == february_files
    assert lake.quality_reports.read().count() == 2


@pytest.mark.parametrize(
    "rows", [[trip(fare=-1.0)], []], ids=["all rejected", "no rows"]
)
def test_month_without_clean_trips_clears_partition(lake, rows):
    land(lake, 2024, 1, [trip()])
    clean_month(lake, 2024, 1)
    land(lake, 2024, 1, rows)
    status = clean_month(lake, 2024, 1)
    assert (status.status, status.clean_records, status.quality_score) == (
        "success",
        0,
        0,
    )
    assert lake.clean_trips.read().count() == 0
    assert lake.quality_reports.read().first().data_quality.original_records == len(
        rows
    )


def test_reports_bad_files_and_publishes_valid_files_with_unified_schema(lake):
    mixed_case_schema = {
        **omit_columns(RAW_SCHEMA, "pulocationid"),
        "PULocationID": "bigint",
    }
    land(lake, 2024, 1, [trip(airport_fee=None)], EARLY_SCHEMA)
    land(lake, 2024, 2, [trip(cbd_congestion_fee=1.5)], RECENT_SCHEMA)
    land(lake, 2024, 3, [trip(PULocationID=9)], mixed_case_schema)
    # The next four files are deliberately invalid.
    land(lake, 2024, 4, []).write_text("<html>Access denied</html>")
    land(lake, 2024, 5, []).write_bytes(b"")
    land(lake, 2024, 6, [trip()], omit_columns(RAW_SCHEMA, "trip_miles"))
    corrupt_data_pages(land(lake, 2024, 7, [trip()]))

    result = clean_months(lake, [Month(2024, month) for month in range(1, 9)])
    assert [status.failure for status in result.statuses] == [
        *[None] * 3,
        *["unreadable", "unreadable", "missing_column", "unreadable", "missing_file"],
    ]
    assert all(status.error for status in result.statuses[3:])
    assert (
        str(result)
        == "3 months succeeded, 5 failed: 2024/04, 2024/05, 2024/06, 2024/07, 2024/08"
    )

    assert (
        lake.clean_trips.partitions()
        == lake.quality_reports.periods()
        == result.succeeded
    )
    published_df = lake.spark.read.option("mergeSchema", True).parquet(
        lake.clean_trips.path
    )
    assert dict(published_df.dtypes) == CLEAN_SCHEMA
    rows = published_df.select(
        "month", "pulocationid", "tips", "shared_match_flag"
    ).collect()
    assert sorted(rows) == [(1, 1, None, False), (2, 1, 3.0, None), (3, 9, 3.0, False)]


def test_corrupt_file_leaves_published_partition_intact(lake):
    path = land(lake, 2024, 1, [trip()])
    clean_month(lake, 2024, 1)
    corrupt_data_pages(path)
    assert clean_month(lake, 2024, 1).status == "failed"
    assert count_rows_by_month(lake.clean_trips) == {1: 1}


def test_invalid_cast_fails_month_instead_of_silently_dropping_value(lake):
    land(
        lake, 2024, 1, [trip(trip_miles="five")], RAW_SCHEMA | {"trip_miles": "string"}
    )
    land(lake, 2024, 2, [trip(trip_miles="5.0")], RAW_SCHEMA | {"trip_miles": "string"})
    january_status, february_status = backfill(lake, [2024]).statuses[:2]
    assert (january_status.failure, february_status.clean_records) == ("job_error", 1)
    assert "five" in january_status.error


@pytest.mark.parametrize("message", ["[SPARK_JOB_CANCELLED]", "Permission denied"])
def test_error_not_attributable_to_input_aborts_without_retry(spark, message):
    attempts = []

    def failing_job(months):
        attempts.append(months)
        spark.sql(f"SELECT raise_error('{message}, made up for the test')").collect()

    with pytest.raises(SPARK_ERRORS):
        run_isolating_failures([1, 2, 3], failing_job, "/{}.parquet".format)
    assert attempts == [[1, 2, 3]]


def test_new_columns_remain_readable_across_type_changes(lake):
    def load_and_read_back(**typed_values_by_month):
        months = [Month(2024, int(name[1:])) for name in typed_values_by_month]
        for month, (dtype, value) in zip(months, typed_values_by_month.values()):
            land(
                lake,
                *month,
                [trip(**{"Meter id": value})],
                RAW_SCHEMA | {"Meter id": dtype},
            )
        assert clean_months(lake, months).failed == []
        return [
            row["meter id"]
            for row in lake.scan_clean_years([2024]).sort("month").collect()
        ]

    land(lake, 2024, 1, [trip()])
    clean_month(lake, 2024, 1)
    assert load_and_read_back(m2=("int", 7), m3=("bigint", 2**60 + 1)) == [
        None,
        7,
        2**60 + 1,
    ]
    files_before = data_files(f"{lake.clean_trips.path}/year=2024")
    assert load_and_read_back(m4=("string", "x"), m5=("int", -6)) == [
        None,
        "7",
        str(2**60 + 1),
        "x",
        "-6",
    ]
    assert files_before < data_files(lake.clean_trips.path)
    assert (
        len(lake.spark.read.parquet(lake.clean_trips.path, mergeSchema=True).collect())
        == 5
    )


def test_quarantine_reflects_latest_raw_file(lake):
    land(lake, 2024, 1, make_boundary_trips())
    clean_months(lake, [Month(2024, 1)], keep_rejected=True)
    assert count_rows_by_month(lake.rejected_trips) == {1: 10}
    land(lake, 2024, 1, [trip()])
    clean_months(lake, [Month(2024, 1)], keep_rejected=True)
    assert count_rows_by_month(lake.rejected_trips) == {}


def test_export_splits_duplicate_rows_evenly_across_part_files(spark, lake, tmp_path):
    duplicates_df = make_df(spark, [trip()]).selectExpr(
        "*", "explode(sequence(1, 150000)) AS copy"
    )
    duplicates_df.drop("copy").write.parquet(f"{tmp_path}/copies")
    export_monthly_files(
        spark.read.parquet(f"{tmp_path}/copies"), lake, rows_per_part=50_000
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path, _ in data_files(lake.raw_folder)
    ]
    assert sum(row_counts) == 150_000 and max(row_counts) < 55_000


def test_exported_files_round_trip_and_are_never_overwritten(spark, lake, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_trips")
    months = export_monthly_files(raw_df, lake)
    with pytest.raises(FileExistsError):
        export_monthly_files(raw_df, lake)
    assert_same_rows(scan_raw_months(lake, months), raw_df)

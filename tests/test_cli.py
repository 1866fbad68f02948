"""Tests for the CLI, from seeding an empty lake to displaying the dashboard."""

import pytest

from hailmill.cli import main
from hailmill.jobs.redelivery import replace_redelivered_months
from tests.made_up import DELIVERED_TYPES, at, make_df, land, trip


@pytest.fixture
def run(lake, awkward_dir, capsys):
    def run_command(command, exit_code=0):
        placeholders = {"LAKE": ["--root", lake.root], "DATA": ["--data", awkward_dir]}
        assert (
            main(
                [
                    arg
                    for token in command.split()
                    for arg in placeholders.get(token, [token])
                ]
            )
            == exit_code
        )
        return "".join(capsys.readouterr())

    return run_command


def test_end_to_end_from_seed_to_dashboard(run):
    assert "no document" in run("dashboard home LAKE", exit_code=1)
    assert "7 monthly files" in run("seed LAKE DATA")
    assert "too_small" in run("audit LAKE")
    assert "1 months succeeded, 0 failed" in run("clean LAKE 2024 01")
    assert "11 failed: 2025/02, 2025/03" in run("clean LAKE 2025", exit_code=1)
    run("analyse LAKE 2024 1")
    run("analyse LAKE")
    assert "Tarifa Promedio" in run("dashboard home LAKE --spanish")
    assert "2025-12" in run("dashboard monthly LAKE")
    assert "08:00" in run("dashboard hourly LAKE --year 2024")
    assert "6,7" in run("dashboard weekly LAKE --weekend 6 7")
    assert "years_count" in run("run LAKE --start-at figures")
    assert "3 months replaced, 2 years refreshed" in run("redeliver LAKE DATA")
    assert "stale" not in run("check LAKE")
    assert "total_minutes" in run("stream ingest LAKE")
    assert "stale" in run("check LAKE", exit_code=1)


@pytest.mark.parametrize(
    ("job", "sign"), [("borough-demand", "North"), ("redeliveries", "02:30:00.000001")]
)
def test_streams_with_input_tables_require_data_option(run, lake, job, sign):
    land(lake, 2024, 1, [trip()])
    with pytest.raises(SystemExit, match="needs --data"):
        run(f"stream {job} LAKE")
    assert sign in run(f"stream {job} LAKE DATA")


def test_land_single_batch(run):
    assert "next_index=4" in run("land LAKE DATA --start 1 --batch-size 3 --batches 1")


def test_land_checks_stored_files_unless_prepared_listing_is_set(run, lake):
    for month in (2, 3):
        land(lake, 2021, month, [trip()])
    command = "land LAKE DATA --batch-size 3 --batches 1 --min-bytes"
    assert "'ok': 0, 'skipped': 2, 'not_found': 1" in run(f"{command} 100")
    assert "'ok': 1, 'skipped': 1" in run(
        f"{command} 1000000 --prepared-listing --name again"
    )


def test_dashboard_reads_custom_documents_directory(run, tmp_path):
    (tmp_path / "index.json").write_text(
        '{"yearly_summaries": [{"year": 2019, "total_trips": 77}]}'
    )
    assert "missing_document|77" in run(f"dashboard overview --documents {tmp_path}")


def test_long_audit_output_is_not_truncated(run, spark, tmp_path):
    assert "2025/12.parquet" in run("audit LAKE --first-year 2000")
    run(f"audit LAKE --first-year 2000 --output {tmp_path}/pending")
    assert spark.read.parquet(f"{tmp_path}/pending").count() == 312


def test_reports_are_listed_and_written(run, spark, tmp_path):
    assert "peak_hours: The five busiest hours" in run("reports")
    run(f"report trip_summary DATA --output {tmp_path}/summary")
    assert spark.read.parquet(f"{tmp_path}/summary").count() == 5


def test_reverting_redelivered_month_to_raw_file_requires_force(run, spark, lake):
    land(lake, 2024, 1, [trip(fare=20.0)])
    corrected_trip = trip(fare=7.0, delivered_at=at("2024-03-01"))
    replace_redelivered_months(lake, make_df(spark, [corrected_trip], DELIVERED_TYPES))
    for option, expected_fare in (("", 7.0), ("--force", 20.0)):
        run(f"clean LAKE 2024 1 {option}")
        assert [
            row.base_passenger_fare for row in lake.clean_trips.read().collect()
        ] == [expected_fare]

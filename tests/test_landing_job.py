"""Tests for the partition manifest, the landing file audit and the resumable landing job."""

from pathlib import Path

import pytest

from hailmill.jobs.landing import LandingJob
from hailmill.operators.landing import audit_landing_files, build_partition_manifest
from hailmill.sources.inputs import read_table
from hailmill.sources.raw_files import list_raw_files
from tests.comparing import collect_records
from tests.made_up import data_files

YEAR_2021 = range(2021, 2022)


@pytest.fixture
def logs(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, name)
        for name in ("landing_files", "download_attempts")
    ]


def collect_outcomes(job):
    return [
        (row["batch_no"], row["outcome"])
        for row in collect_records(job.outcomes(), "job_index")
    ]


def test_manifest_is_ordered_by_dataset_year_and_month(spark):
    manifest = build_partition_manifest(spark, ["yellow", "green"], range(2023, 2025))
    assert [row["path"] for row in collect_records(manifest, "job_index")] == [
        f"raw-data/{dataset}/{year}/{month:02d}.parquet"
        for dataset in ("yellow", "green")
        for year in (2023, 2024)
        for month in range(1, 13)
    ]


def test_audit_checks_size_of_files_and_part_file_directories(spark, lake):
    assert list_raw_files(lake).count() == 0
    sizes = {
        "01.parquet": 1_000_000,
        "02.parquet": 999_999,
        "03.parquet/part-0": 500_000,
        "03.parquet/part-1": 500_000,
        "4.parquet": 1_000_000,
    }
    for name, size in sizes.items():
        path = Path(lake.raw_folder, "2021", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(size))
    manifest = build_partition_manifest(spark, years=YEAR_2021)
    listing = list_raw_files(lake)
    audit = collect_records(audit_landing_files(manifest, listing), "month")[:4]
    assert [row["status"] for row in audit] == [
        "valid",
        "too_small",
        "valid",
        "missing",
    ]
    assert [row["pending"] for row in audit] == [False, True, False, True]
    assert (
        audit_landing_files(manifest, listing, force=True).filter("pending").count()
        == 12
    )


def test_partial_run_resumes_and_rerun_after_completion_is_noop(spark, tmp_path, logs):
    def make_job():
        return LandingJob(spark, str(tmp_path), years=YEAR_2021)

    (first_report,) = make_job().run(*logs, max_batches=1)
    assert first_report.outcomes == {"ok": 2, "skipped": 1, "not_found": 1, "failed": 1}
    assert (first_report.next_index, first_report.completed) == (5, False)

    resumed_reports = make_job().run(*logs)
    assert [(r.first_index, r.next_index, r.completed) for r in resumed_reports] == [
        (5, 10, False),
        (10, 12, True),
    ]
    first_batch = [
        (0, outcome) for outcome in ("skipped", "ok", "not_found", "ok", "failed")
    ]
    assert (
        collect_outcomes(make_job())
        == first_batch + [(1, "failed")] * 5 + [(2, "failed")] * 2
    )

    files_before = data_files(tmp_path)
    assert make_job().run(*logs) == []
    assert data_files(tmp_path) == files_before


def test_batch_size_can_change_between_runs(spark, tmp_path, logs):
    LandingJob(spark, str(tmp_path), years=YEAR_2021, batch_size=2).run(
        *logs, max_batches=1
    )
    job = LandingJob(spark, str(tmp_path), years=YEAR_2021, batch_size=50)
    job.run(*logs)
    assert [batch_no for batch_no, _ in collect_outcomes(job)] == [0] * 2 + [1] * 10


def test_force_reprocesses_all_partitions_after_completed_run(spark, tmp_path, logs):
    LandingJob(spark, str(tmp_path), years=YEAR_2021, batch_size=12).run(*logs)
    forced_job = LandingJob(
        spark, str(tmp_path), years=YEAR_2021, batch_size=12, force=True
    )
    (report,) = forced_job.run(*logs)
    assert report.outcomes == {"ok": 2, "skipped": 0, "not_found": 2, "failed": 8}

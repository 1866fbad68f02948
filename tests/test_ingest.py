"""Tests that the ingest stream loads each file exactly once or reports it as failed."""

from pathlib import Path

import pytest

from hailmill.jobs.cleaning import clean_month, write_quality_report
from hailmill.jobs.redelivery import replace_redelivered_months
from hailmill.operators.quality import quality_report
from hailmill.periods import Month
from hailmill.schema import RAW_SCHEMA
from hailmill.sources.raw_files import stream_part_files
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.ingest import Ingest
from tests.made_up import (
    DELIVERED_TYPES,
    EARLY_SCHEMA,
    RECENT_SCHEMA,
    at,
    run_with_injected_failure,
    corrupt_data_pages,
    data_files,
    make_df,
    land,
    trip,
    omit_columns,
    write_parquet_file,
)


def write_landing_file(lake, name, fare, schema=RAW_SCHEMA):
    path = Path(lake.raw_file(Month(2024, 1)), f"{name}.parquet")
    return write_parquet_file(path, [trip(fare=fare)], schema)


def stored(lake, column="base_passenger_fare"):
    return sorted(
        value for (value,) in lake.clean_trips.read().select(column).collect()
    )


def test_ingests_five_files_per_batch_with_mixed_schemas_idempotently(lake):
    for month in range(1, 8):
        schema = {2: EARLY_SCHEMA, 7: RECENT_SCHEMA}.get(month, RAW_SCHEMA)
        land(lake, 2024, month, [trip(airport_fee=None)], schema)
    write_parquet_file(Path(lake.raw_folder, "2024/8.parquet"), [trip()], RAW_SCHEMA)

    assert [
        progress.numInputRows for progress in Ingest(lake).run().recentProgress
    ] == [5, 2]
    files_before = data_files(lake.clean_trips.path)
    Ingest(lake).run()
    assert data_files(lake.clean_trips.path) == files_before
    assert stored(lake, "month") == list(range(1, 8))


@pytest.mark.parametrize(
    "stop_after",
    [(PartitionedTable, "replace"), (PartitionedTable, "append"), (Ingest, "apply", 2)],
    ids=["first part stored", "second part stored", "recorded"],
)
def test_replayed_batch_adds_no_duplicates(lake, stop_after):
    for fare in (1.0, 2.0, 3.0):
        write_landing_file(lake, f"part{fare}", fare)
    run_with_injected_failure(Ingest(lake), stream_part_files(lake, 1), *stop_after)
    Ingest(lake).run(files_per_batch=1)
    assert stored(lake) == [1, 2, 3]


def test_quality_report_alone_does_not_mark_month_as_published(spark, lake):
    land(lake, 2024, 1, [trip()] * 3)
    write_quality_report(quality_report(make_df(spark, [trip()] * 3)), lake)
    Ingest(lake).run()
    assert stored(lake) == [20] * 3


def test_late_part_file_is_appended_and_modified_file_replaces_its_rows(lake):
    write_landing_file(lake, "a", 1.0)
    clean_month(lake, 2024, 1)
    published_files = data_files(lake.clean_trips.path)
    write_landing_file(lake, "b", 2.0)
    Ingest(lake).run()
    assert stored(lake) == [1, 2] and published_files < data_files(
        lake.clean_trips.path
    )
    write_landing_file(lake, "a", 3.0)
    Ingest(lake).run()
    assert stored(lake) == [2, 3]


def test_bad_files_are_reported_and_skipped_then_ingested_once_repaired(lake):
    # The first three files are deliberately invalid.
    write_landing_file(lake, "a", 1.0, omit_columns(RAW_SCHEMA, "trip_miles"))
    corrupt_data_pages(write_landing_file(lake, "b", 2.0))
    land(lake, 2024, 2, []).write_text("<html>Access denied</html>")
    write_landing_file(lake, "c", 3.0)
    land(lake, 2024, 3, [trip()])
    job = Ingest(lake)
    job.run()
    assert stored(lake) == [3, 20]
    assert (
        len(job.failures()) == 3
        and "trip_miles" in job.failures()["2024/01.parquet/a.parquet"]
    )

    write_landing_file(lake, "a", 1.0)
    write_landing_file(lake, "b", 2.0)
    land(lake, 2024, 2, [trip(fare=4.0)])
    job.run()
    assert stored(lake) == [1, 2, 3, 4, 20] and job.failures() == {}


def test_skips_redelivered_month(spark, lake):
    land(lake, 2024, 1, [trip()])
    corrected_trips = [trip(fare=7.0, delivered_at=at("2026-03-08"))]
    replace_redelivered_months(lake, make_df(spark, corrected_trips, DELIVERED_TYPES))
    Ingest(lake).run()
    assert stored(lake) == [7]

"""Tests that clean table compaction reduces file counts and preserves rows, even if interrupted."""

from itertools import count

import pytest

from hailmill.cli import main
from hailmill.jobs import compaction
from hailmill.jobs.compaction import compact
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.layouts import add_missing_columns
from hailmill.schema import CLEAN_SCHEMA
from hailmill.sources.storage import Storage
from tests.comparing import assert_same_rows
from tests.made_up import make_df, trip


def load(lake, trips, *extra_columns, per_file=1):
    df = add_missing_columns(
        clean_trips(make_df(lake.spark, trips)), CLEAN_SCHEMA
    ).selectExpr("*", *extra_columns)
    writer = lake.clean_trips.writer(df.coalesce(1)).option(
        "maxRecordsPerFile", per_file
    )
    writer.mode("append").parquet(lake.clean_trips.path)


def test_compacts_small_files_to_target_file_count(lake):
    table = lake.clean_trips
    load(lake, [trip()] * 7 + [trip("2024-02-01 09:00")] * 4, per_file=2)
    load(lake, [trip(fare=7.0)] * 2, "1 AS position", "'a' AS `odd.name`")
    load(
        lake,
        [trip(fare=9.0)] + [trip("2024-03-01 09:00")] * 7,
        "'x' AS position",
        per_file=9,
    )
    rows_before = table.read().toArrow()
    february_files = table.data_files((2024, 2))

    skipped_outcomes = [(2024, 2, 2, 2, False), (2024, 3, 1, 1, False)]
    assert compact(lake, trips_per_file=3) == [(2024, 1, 7, 4, True), *skipped_outcomes]
    assert_same_rows(table.read(), rows_before)
    assert table.data_files((2024, 2)) == february_files
    assert len(lake.storage.find(lake.compaction_folder, "*/*/*/*.parquet")) == 7

    january_files = table.data_files((2024, 1))
    assert compact(lake, trips_per_file=3) == [
        (2024, 1, 4, 4, False),
        *skipped_outcomes,
    ]
    assert table.data_files((2024, 1)) == january_files


@pytest.mark.parametrize("renames", [1, 2, 5])
def test_failure_between_renames_causes_no_data_loss_or_duplicates(
    lake, monkeypatch, renames
):
    load(lake, [trip(), trip("2024-02-01 09:00")] * 2)
    rows_before = lake.clean_trips.read().toArrow()
    original_move = Storage.move
    call_counter = count()

    def failing_move(*args, **kwargs):
        if next(call_counter) >= renames:
            raise OSError("the store is gone")
        original_move(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Storage, "move", failing_move)
        compact(lake)
    assert [outcome.files_after for outcome in compact(lake)] == [1, 1]
    assert_same_rows(lake.clean_trips.read(), rows_before)


def test_partition_is_preserved_if_rewrite_is_incomplete_or_stale(lake, monkeypatch):
    load(lake, [trip()] * 2)
    original_rewrite = compaction._rewrite

    def rewrite_then_append(*args):
        original_rewrite(*args)
        load(lake, [trip()])

    for faulty_rewrite, message in (
        (lambda *_: None, "differ in size"),
        (rewrite_then_append, "meanwhile"),
    ):
        monkeypatch.setattr(compaction, "_rewrite", faulty_rewrite)
        with pytest.raises(RuntimeError, match=message):
            compact(lake)
    assert (
        lake.clean_trips.read().count()
        == len(lake.clean_trips.data_files((2024, 1)))
        == 3
    )


def test_compact_command_handles_empty_and_fragmented_lake(lake):
    command = ["compact", "--root", lake.root, "--trips-per-file", "2"]
    assert main(command) == 0
    load(lake, [trip()] * 3)
    assert main(command) == 0
    assert len(lake.clean_trips.data_files((2024, 1))) == 2

"""Tests for streaming jobs with multiple micro-batches, out-of-order data, failures and replays."""

from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from hailmill.plans import streams
from hailmill.plans.starts import load_zones
from hailmill.schema import to_ddl
from hailmill.sources.inputs import read_as_stored, stream_table
from hailmill.sources.lake import Lake
from hailmill.sources.storage import Storage
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.distinct import DistinctTrips
from hailmill.streaming.lateness import LateTrips
from hailmill.streaming.quality import QualityMonitor
from hailmill.streaming.redelivery import Redeliveries
from hailmill.streaming.spells import BusySpells
from hailmill.streaming.totals import BoroughDemand, HourlyPatterns, SlidingRevenue
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.made_up import (
    DELIVERED_TYPES,
    TRIP_TYPES,
    at,
    make_edge_case_tables,
    run_with_injected_failure,
    data_files,
    trip,
    write_parquet_file,
)


class FileStreamSource:
    """A Parquet streaming source that reads one file per micro-batch from an input directory."""

    def __init__(self, lake, types=TRIP_TYPES):
        self.spark = lake.spark
        self.folder = f"{lake.root}/inbox"
        self.types = types
        self.count = 0

    def receive(self, *batches):
        for rows in batches:
            self.count += 1
            write_parquet_file(
                Path(self.folder, f"{self.count}.parquet"), rows, self.types
            )
        reader = self.spark.readStream.schema(to_ddl(self.types)).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self.folder)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (QualityMonitor, streams.STREAM_QUALITY_REPORT_SQL),
        (HourlyPatterns, streams.STREAM_HOURLY_PATTERNS_SQL),
        (BoroughDemand, streams.STREAM_BOROUGH_DEMAND_SQL),
        (SlidingRevenue, streams.STREAM_SLIDING_REVENUE_SQL),
        (DistinctTrips, streams.STREAM_DISTINCT_TRIPS_SQL),
        (BusySpells, streams.STREAM_ZONE_BUSY_SPELLS_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_out_of_order_batches_with_replay_match_batch_result(
    lake, awkward_dir, kind, expected
):
    job_kwargs = (
        {"zones": load_zones(lake.spark, awkward_dir)} if kind is BoroughDemand else {}
    )
    rows = make_edge_case_tables()["raw_trips"]
    source = FileStreamSource(lake)

    run_with_injected_failure(
        kind(lake, **job_kwargs),
        source.receive(rows[::3], rows[1::3]),
        kind,
        "apply",
        after_calls=2,
    )
    job = kind(lake, **job_kwargs)
    job.catch_up(source.receive(rows[2::3]))

    assert_same_rows(job.result(), run_duckdb_query(expected, awkward_dir))
    if kind is QualityMonitor:
        reported_counts = (
            job.result().groupBy().sum("clean_records", "removed_records").first()
        )
        assert (
            job.clean.read().count(),
            job.rejected.read().count(),
        ) == reported_counts


@pytest.mark.parametrize(
    "stop_after",
    [(Storage, "write_empty_file", 2), (PartitionedTable, "replace", 1)],
    ids=["staged", "published"],
)
def test_totals_are_updated_exactly_once_after_mid_batch_failure(lake, stop_after):
    stream_df = FileStreamSource(lake).receive([trip()], [trip()])
    run_with_injected_failure(SlidingRevenue(lake), stream_df, *stop_after)
    job = SlidingRevenue(lake)
    job.catch_up(stream_df)
    assert [row.total_trips for row in job.result().collect()] == [2] * 7


def test_duplicate_batch_adds_no_rows(lake):
    rows = [trip(), trip(), trip(year=2025), trip(tips=None), trip(tips=0.0)]
    job = DistinctTrips(lake)
    job.catch_up(FileStreamSource(lake).receive(rows, rows))
    assert job.trips.read().count() == 3


def test_deduplication_shuffles_once_and_reads_only_keys_for_batch_minutes(
    lake, monkeypatch, capsys
):
    job = DistinctTrips(lake)
    source = FileStreamSource(lake)
    job.catch_up(
        source.receive([trip(), trip("2024-01-07 09:00"), trip("2024-01-08 08:00")])
    )
    original_known_trips = job.known_trips
    original_replace = PartitionedTable.replace
    known_counts = []

    def spy_known_trips(minutes_df):
        known_counts.append(original_known_trips(minutes_df).count())
        return original_known_trips(minutes_df)

    def explain_and_replace(table, df, outdated):
        df.explain("formatted")
        original_replace(table, df, outdated)

    monkeypatch.setattr(job, "known_trips", spy_known_trips)
    monkeypatch.setattr(PartitionedTable, "replace", explain_and_replace)
    job.catch_up(source.receive([trip(), trip(fare=1.0)]))
    assert known_counts == [1] and job.trips.read().count() == 4
    plan = capsys.readouterr().out
    assert "EqualTo(pickup_date,2024-01-07)" in plan
    assert (
        plan.count("hashpartitioning(pickup_datetime") == 1 and "REBALANCE" not in plan
    )


@pytest.fixture
def wide_lake(lake):
    """An empty lake whose session has far more shuffle partitions than a small batch needs."""
    session = lake.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "false"
    )
    return Lake(session, lake.root)


def test_pickup_minute_lookup_has_few_rows_and_one_partition(wide_lake, monkeypatch):
    def make_trips(minute_offsets):
        return [
            trip(at("2024-01-07 22:00") + timedelta(minutes=offset))
            for offset in minute_offsets
        ]

    job = DistinctTrips(wide_lake)
    source = FileStreamSource(wide_lake)
    job.catch_up(source.receive(make_trips(range(0, 300, 3))))
    original_known_trips = job.known_trips
    lookup_stats = []

    def spy_known_trips(minutes_df):
        lookup_stats.append(
            (
                minutes_df.count(),
                minutes_df.rdd.getNumPartitions(),
                original_known_trips(minutes_df).count(),
            )
        )
        return original_known_trips(minutes_df)

    monkeypatch.setattr(job, "known_trips", spy_known_trips)
    job.catch_up(source.receive(make_trips(range(0, 300, 2))))
    ((row_count, partition_count, known_count),) = lookup_stats
    assert row_count <= 7 and partition_count == 1
    assert known_count == 50 and job.trips.read().count() == 200


def state_partitions(job):
    return len(list(Path(job.checkpoint, "state", "0").glob("[0-9]*")))


def test_borough_demand_uses_its_own_state_partition_count(wide_lake, awkward_dir):
    job = BoroughDemand(wide_lake, zones=load_zones(wide_lake.spark, awkward_dir))
    original_conf = wide_lake.spark.conf.getAll
    job.catch_up(FileStreamSource(wide_lake).receive([trip(), trip()]))
    assert state_partitions(job) == 8 and wide_lake.spark.conf.getAll == original_conf
    assert [row.total_trips for row in job.result().collect()] == [2]


def test_hourly_patterns_uses_its_own_state_partition_count(wide_lake):
    job = HourlyPatterns(wide_lake)
    job.catch_up(FileStreamSource(wide_lake).receive([trip(fare=10.0)]))
    assert state_partitions(job) == 8
    assert job.result().collect() == [(2024, 8, 1, 10.0, 5.0)]


def test_merging_totals_leaves_new_session_conf_unchanged(spark, tmp_path):
    lake = Lake(spark.newSession(), str(tmp_path))
    job = HourlyPatterns(lake)
    original_conf = lake.spark.conf.getAll
    job.catch_up(FileStreamSource(lake).receive([trip(fare=10.0)]))
    assert lake.spark.conf.getAll == original_conf
    assert job.result().collect() == [(2024, 8, 1, 10.0, 5.0)]


def test_restart_from_checkpoint_keeps_original_state_partition_count(lake):
    job = HourlyPatterns(lake)
    source = FileStreamSource(lake)
    HourlyPatterns(lake, state_partitions=3).catch_up(source.receive([trip(fare=10.0)]))
    job.catch_up(source.receive([trip(fare=20.0)]))
    assert state_partitions(job) == 3
    assert job.result().collect() == [(2024, 8, 2, 15.0, 5.0)]


def test_busy_periods_batch_appends_without_rewriting_files(lake):
    job = BusySpells(lake)
    source = FileStreamSource(lake)
    job.catch_up(source.receive([trip()] * 3))
    files_before = data_files(job.spells.path)
    job.catch_up(source.receive([trip("2024-02-01")] * 3))
    assert files_before < data_files(job.spells.path)
    assert job.spells.read().count() == job.result().count() == 2


def test_late_trip_merges_busy_periods_across_year_boundary(lake):
    def make_trips(*minute_offsets):
        return [
            trip(at("2024-01-01") + timedelta(minutes=offset))
            for offset in minute_offsets
        ]

    job = BusySpells(lake)
    source = FileStreamSource(lake)
    job.catch_up(source.receive(make_trips(-21, -20, 10, 11, 26.000001)))
    assert job.result().count() == 0
    job.catch_up(source.receive(make_trips(-5)))
    assert job.result().collect() == [
        (1, at("2023-12-31 23:39"), at("2024-01-01 00:11"), 5, 100.0)
    ]


@pytest.mark.parametrize("backwards", [False, True], ids=["in order", "backwards"])
def test_lateness_cutoffs_persist_across_restarts_and_multi_batch_months(
    lake, awkward_dir, backwards
):
    rows = sorted(
        make_edge_case_tables()["raw_trips"],
        key=itemgetter("year", "month"),
        reverse=backwards,
    )
    source = FileStreamSource(lake)
    run_with_injected_failure(
        LateTrips(lake),
        source.receive(rows[:200], rows[200:450]),
        LateTrips,
        "apply",
        2,
    )
    job = LateTrips(lake)
    job.catch_up(source.receive(rows[450:]))

    assert_same_rows(
        job.result(), run_duckdb_query(streams.STREAM_LATE_TRIPS_SQL, awkward_dir)
    )
    reported_counts = job.result().groupBy().sum("on_time_trips", "late_trips").first()
    assert (job.on_time_trips().count(), job.late.read().count()) == reported_counts


def test_keeps_latest_delivery_regardless_of_arrival_order(lake):
    def delivered_trip(month, delivery_day, fare):
        delivered_at = at(f"2026-03-0{delivery_day} 02:30") if delivery_day else None
        return trip(f"2024-0{month}-07", fare=fare, delivered_at=delivered_at)

    source = FileStreamSource(lake, DELIVERED_TYPES)
    stream_df = source.receive(
        [
            delivered_trip(1, 8, 1.0),
            delivered_trip(2, None, 50.0),
            delivered_trip(3, None, 50.0),
            delivered_trip(4, None, 4.0),
        ],
        [
            delivered_trip(1, 8, 2.0),
            delivered_trip(1, 7, 50.0),
            delivered_trip(2, 7, -1.0),
            delivered_trip(3, 7, 8.0),
            delivered_trip(4, None, 5.0),
        ],
    )
    run_with_injected_failure(
        Redeliveries(lake), stream_df, Redeliveries, "apply", after_calls=2
    )
    job = Redeliveries(lake)
    job.catch_up(
        source.receive(
            [
                delivered_trip(1, None, 50.0),
                delivered_trip(2, None, 50.0),
                delivered_trip(3, 7, 16.0),
            ]
        )
    )

    assert sorted(
        job.result().select("month", "delivered_at", "total_revenue").collect()
    ) == [
        (1, at("2026-03-08 02:30"), 3.0),
        (3, at("2026-03-07 02:30"), 24.0),
        (4, None, 9.0),
    ]


def test_stream_table_includes_partition_columns(lake, awkward_dir, tmp_path):
    raw_df = read_as_stored(lake.spark, awkward_dir, "raw_trips")
    raw_df.write.partitionBy("file_year").parquet(f"{tmp_path}/raw_trips.parquet")
    job = HourlyPatterns(lake)
    job.catch_up(
        stream_table(lake.spark, str(tmp_path), "raw_trips", files_per_batch=4)
    )
    assert_same_rows(
        job.result(), run_duckdb_query(streams.STREAM_HOURLY_PATTERNS_SQL, awkward_dir)
    )


def test_running_query_updates_table_as_files_arrive(lake):
    job = HourlyPatterns(lake)
    source = FileStreamSource(lake)
    query = job.follow(source.receive([trip(fare=10.0)]), every="0 seconds")
    try:
        query.processAllAvailable()
        assert job.result().collect() == [(2024, 8, 1, 10.0, 5.0)]
        source.receive([trip(fare=-1.0)], [trip(fare=20.0)])
        query.processAllAvailable()
        assert job.result().collect() == [(2024, 8, 2, 15.0, 5.0)]
    finally:
        query.stop()

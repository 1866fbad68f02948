"""Tests for cluster readiness: efficient plans, shared scratch space and config independence."""

import re
import uuid
from types import SimpleNamespace

import pytest

from hailmill.jobs.end_to_end import run_end_to_end
from hailmill.operators.repeats import find_duplicate_candidates
from hailmill.plans import reports
from hailmill.plans.starts import load_raw_trips
from hailmill.sources.lake import Lake
from hailmill.sources.scratch import IterationState, materialise, create_scratch_folder
from hailmill.sources.storage import Storage
from hailmill.streaming.ingest import Ingest
from tests.made_up import land, trip

SINGLE_SCAN_REPORTS = [
    "cleaning_funnel",
    "numeric_column_profile",
    "base_quality_ranking",
    "weekday_vs_weekend",
    "period_rollup",
    "peak_concurrent_trips",
    "fare_percentiles",
    "zone_metrics",
    "zone_hourly_balance",
    "route_travel_times",
    "dropoff_to_next_pickup",
    "approx_frequent_routes",
]


def get_executed_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def build_report_and_count_jobs(spark, name, data_dir):
    """Return the report DataFrame and the number of Spark jobs triggered while building it."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, name)
    result = reports()[name](spark, data_dir)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_trips_are_scanned_once_without_python_udfs(spark, small_sample_dir, name):
    result, job_count = build_report_and_count_jobs(spark, name, small_sample_dir)
    plan = get_executed_plan(result)
    assert job_count == 0
    assert len(re.findall(r"FileScan parquet \[[^\]]*trip_miles", plan)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_full_rows_are_shuffled_only_for_duplicate_candidates(spark, sample_dir):
    result, job_count = build_report_and_count_jobs(spark, "repeated_trips", sample_dir)
    plan = get_executed_plan(result)
    assert job_count == 0 and plan.count("FileScan") == 2
    assert plan.index("Exchange hashpartitioning(hvfhs") < plan.index(
        "BroadcastHashJoin"
    )
    duplicate_count = sum(row.copies for row in result.collect())
    assert (
        duplicate_count
        <= find_duplicate_candidates(load_raw_trips(spark, sample_dir)).count()
        < 1.1 * duplicate_count
    )
    assert (
        find_duplicate_candidates(load_raw_trips(spark, sample_dir), words=1).count()
        > 1.1 * duplicate_count
    )


def test_overall_kpis_pipeline_triggers_few_spark_jobs(spark, small_sample_dir):
    assert build_report_and_count_jobs(spark, "overall_kpis", small_sample_dir)[1] < 25


def test_cleaning_does_not_shuffle(spark, small_sample_dir):
    assert "Exchange" not in get_executed_plan(
        reports()["clean_trips"](spark, small_sample_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_sample_dir, capsys
):
    reports()["hourly_patterns"](spark, small_sample_dir).explain("formatted")
    scan = dict(
        re.findall(r"^(PushedFilters|ReadSchema): (.*)$", capsys.readouterr().out, re.M)
    )
    assert "GreaterThan(trip_miles,0.0)" in scan["PushedFilters"]
    assert "LessThan(base_passenger_fare,1000.0)" in scan["PushedFilters"]
    assert scan["ReadSchema"].count(":") == 7


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        pytest.skip("this session names no shared folder")
    assert create_scratch_folder(spark).startswith(checkpoint_dir)


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep").write_text("")
    with Storage(spark, str(tmp_path)).temporary_folder(str(tmp_path)) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


@pytest.mark.parametrize("can_swap", [True, False])
def test_move_overwrites_only_when_replace_is_set(spark, tmp_path, can_swap):
    session = spark.newSession()
    source = tmp_path / "new"
    target = tmp_path / "old"
    if not can_swap:
        session.conf.set("fs.AbstractFileSystem.file.impl", "")
    source.write_text("new")
    target.write_text("old")
    storage = Storage(session, str(tmp_path))
    with pytest.raises(FileExistsError):
        storage.move(str(source), str(target))
    storage.move(str(source), str(target), replace=True)
    assert target.read_text() == "new"


def test_lake_root_accepts_uri_with_special_characters(spark, tmp_path):
    root = tmp_path / "raw-data" / "fhvhv" / "año=1 (copy)"
    for month in (1, 2):
        land(Lake(spark, str(root)), 2024, month, [trip()])
    lake = Lake(spark, f"file://{root}/")
    Ingest(lake).run()
    for _ in range(2):
        assert run_end_to_end(lake).figures.first() == (2, 40.0, 20.0, 1)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_materialise_keeps_multiple_partitions_for_small_input(spark):
    materialised_df = materialise(spark.range(100, numPartitions=4))
    assert materialised_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_iteration_keeps_only_latest_state(spark):
    iteration = IterationState()
    first_state = iteration.advance(spark.range(3))
    stale_file = first_state.inputFiles()[0]
    second_state = iteration.advance(first_state.selectExpr("id + 1 AS id"))
    assert sorted(second_state.collect()) == [(1,), (2,), (3,)]
    assert not Storage(spark, stale_file).exists(stale_file)

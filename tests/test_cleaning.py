"""Tests for cleaning rules, schema conformance and quality metrics against hand-computed values."""

from collections import Counter

import pytest

from hailmill.operators.cleaning import CleaningRules, clean_trips, rejected_trips
from hailmill.operators.layouts import conform_trip_schemas, detect_schema_drift
from hailmill.operators.quality import cleaning_funnel, quality_report
from hailmill.schema import (
    CHARGE_COLUMNS,
    CONFORMED_SCHEMA,
    PARTITION_SCHEMA,
    FLAG_COLUMNS,
)
from tests.comparing import collect_records
from tests.made_up import (
    EARLY_SCHEMA,
    NAN,
    RECENT_SCHEMA,
    TRIP_TYPES,
    make_boundary_trips,
    make_clean_df,
    make_df,
    trip,
    omit_columns,
    write_parquet_file,
)


@pytest.fixture
def boundary(spark):
    return make_df(spark, make_boundary_trips())


def test_derives_duration_and_total_for_boundary_trips(boundary):
    valid_rows = (
        clean_trips(boundary).select("trip_duration_minutes", "total_amount").collect()
    )
    assert Counter(map(tuple, valid_rows)) == {
        (30, 28.75): 3,
        (30, 8.75): 1,
        (30, 20.0): 1,
        (30, 24.75): 1,
        (1 / 60, 28.75): 1,
    }


def test_rejection_reason_is_first_failed_rule(spark):
    rows = [*make_boundary_trips(), trip(minutes=-1, trip_miles=0.0, fare=-1.0)]
    reason_counts = Counter(
        row.reason for row in rejected_trips(make_df(spark, rows)).collect()
    )
    assert reason_counts == {
        "missing_key": 2,
        "time_order": 3,
        "miles_range": 4,
        "fare_range": 2,
    }


def test_rejects_nan_not_reflected_in_parquet_statistics(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "trips.parquet", [trip(), trip(fare=NAN)], TRIP_TYPES
    )
    raw_df = spark.read.parquet(str(path))
    assert (clean_trips(raw_df).count(), rejected_trips(raw_df).count()) == (1, 1)


def test_flag_is_true_only_for_exact_uppercase_y(spark):
    flag_values = ["Y", "y", "Y ", "YES", "Ｙ", "N", "", None]
    trips_df = make_clean_df(
        spark, [trip(**dict.fromkeys(FLAG_COLUMNS, flag)) for flag in flag_values]
    )
    assert [set(row) for row in trips_df.select(*FLAG_COLUMNS).collect()] == [
        {True}
    ] + [{False}] * 7


def test_nan_charges_become_zero(spark):
    (row,) = collect_records(
        make_clean_df(spark, [trip(**dict.fromkeys(CHARGE_COLUMNS, NAN))])
    )
    assert ({row[charge] for charge in CHARGE_COLUMNS}, row["total_amount"]) == (
        {0.0},
        20.0,
    )


def test_total_skips_missing_charge_and_unknown_columns_pass_through(spark):
    schema = {**omit_columns(TRIP_TYPES, "tips", "wav_match_flag"), "note": "string"}
    (row,) = collect_records(clean_trips(make_df(spark, [trip(note="kept")], schema)))
    assert (row["total_amount"], row["note"], "tips" in row) == (25.75, "kept", False)


def test_cleaning_thresholds_are_configurable(boundary):
    assert (
        clean_trips(
            boundary, CleaningRules(max_miles=float("inf"), min_fare=-1)
        ).count()
        == 9
    )


def test_cleaning_funnel(boundary):
    assert tuple(cleaning_funnel(boundary).first()) == (2024, 1, 17, 15, 13, 7)


def test_quality_report(boundary):
    assert collect_records(quality_report(boundary, by=[])) == [
        {
            "original_records": 17,
            "clean_records": 7,
            "removed_records": 10,
            "quality_score_percent": 41.18,
            "total_trips": 7,
            "avg_trip_miles": 5.0,
            "avg_trip_duration_min": 25.72,
            "avg_fare_usd": 17.14,
            "avg_tips_usd": 2.0,
            "total_revenue_usd": 120.0,
        }
    ]


def test_month_without_clean_trips_reports_zeros(spark):
    report = quality_report(make_df(spark, make_boundary_trips()[1:11])).first()
    assert tuple(report) == (2024, 1, 10, 0, 10, 0, 0, 0, 0, 0, 0, 0)


def test_schemas_conform_by_name_regardless_of_case_order_and_type(spark):
    mixed_case_schema = {
        **omit_columns(TRIP_TYPES, "pulocationid"),
        "PULocationID": "int",
        "tolls": "void",
    }
    conformed_df = conform_trip_schemas(
        make_df(
            spark,
            [trip(route=(1.0, 2.5), airport_fee=None)],
            PARTITION_SCHEMA | EARLY_SCHEMA,
        ),
        make_df(
            spark,
            [trip(route=(2, 2), cbd_congestion_fee=1.5)],
            PARTITION_SCHEMA | RECENT_SCHEMA,
        ),
        make_df(spark, [trip(PULocationID=3, tolls=None)], mixed_case_schema),
    )
    assert dict(conformed_df.dtypes) == PARTITION_SCHEMA | CONFORMED_SCHEMA
    rows = conformed_df.select(
        "pulocationid", "dolocationid", "tips", "cbd_congestion_fee"
    ).collect()
    assert sorted(rows) == [(1, None, None, None), (2, 2, 3.0, 1.5), (3, 2, 3.0, None)]


def test_schema_drift_detection_handles_arbitrary_column_names(spark):
    schema = {"Trip_Miles": "int", "rider's note.1": "string"}
    source_df = make_df(spark, [{"Trip_Miles": 1, "rider's note.1": ""}, {}], schema)
    drift_df = detect_schema_drift(
        {"new": source_df}, {"trip_miles": "double", "tips": "double"}
    )
    assert sorted(drift_df.drop("source_table").collect()) == [
        ("rider's note.1", "string", None, "extra", False, 1),
        ("tips", None, "double", "absent", False, 0),
        ("trip_miles", "int", "double", "retyped", True, 1),
    ]

"""Tests that approximate aggregations stay within their documented error bounds."""

import math

from hailmill.operators import estimates
from hailmill.plans import estimates as reports
from hailmill.schema import ROUTE_KEYS
from tests.comparing import clean_table, collect_records
from tests.made_up import trip, write_tables


def test_quantiles_are_within_rank_error(spark, data_dir):
    trips_pdf = clean_table(data_dir).rename(columns={"trip_miles": "miles"})
    trips_by_month = trips_pdf.groupby(["year", "month"])
    rows = reports.approx_trip_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(trips_by_month)
    for row in rows:
        values = trips_by_month.get_group((row.year, row.month))[row.measure]
        assert row.total_trips == len(values)
        assert values.min() <= row.p50 <= row.p90 <= row.p99 <= values.max()
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_quantiles_are_within_rank_error_after_merging_many_sketches(spark):
    num_rows = 300_007
    trips_df = spark.range(num_rows, numPartitions=40).selectExpr(
        "2024 AS year",
        "1 AS month",
        f"double(id * 7919 % {num_rows}) AS base_passenger_fare",
        "double(id) AS trip_miles",
        "TIMESTAMP_NTZ '2024-01-01' AS pickup_datetime",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS dropoff_datetime",
    )
    for row in estimates.estimate_trip_quantiles(trips_df).collect():
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert abs(estimate - quantile * num_rows) <= 0.001 * num_rows


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    trips_pdf = clean_table(data_dir)
    trips_by_period = {
        "all": trips_pdf,
        **{str(year): rows for year, rows in trips_pdf.groupby("year")},
        **{
            f"{y}-{m:02d}": rows
            for (y, m), rows in trips_pdf.groupby(["year", "month"])
        },
    }
    rows = reports.approx_distinct_routes(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(trips_by_period)
    for period, total_trips, estimate in rows:
        exact_count = len(trips_by_period[period].groupby(list(ROUTE_KEYS)))
        assert total_trips == len(trips_by_period[period])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_frequent_routes_have_no_false_negatives_and_bounded_error(spark, data_dir):
    trips_pdf = clean_table(data_dir)
    exact_counts = trips_pdf.groupby([*ROUTE_KEYS, "hour"]).size()
    total_trips = len(trips_pdf)
    frequent_routes = {
        row[:3]: row
        for row in reports.approx_frequent_routes(spark, data_dir).collect()
    }
    assert set(exact_counts[exact_counts >= total_trips / 2000].index) <= set(
        frequent_routes
    )
    for key, row in frequent_routes.items():
        assert (
            exact_counts[key]
            >= total_trips / 4000
            >= abs(row.estimated_trips - exact_counts[key])
        )
        assert row.all_trips == total_trips


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    trips_df = spark.range(100_000, numPartitions=20).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 45 = 1 THEN -2 ELSE id END AS pulocationid",
        "7L AS dolocationid",
        "TIMESTAMP_NTZ '2024-01-01' AS pickup_datetime",
    )
    second_route, top_route = collect_records(
        estimates.approx_frequent_routes(trips_df, one_in=50), "pulocationid"
    )
    assert (second_route["pulocationid"], top_route["pulocationid"]) == (-2, -1)
    assert (
        abs(second_route["estimated_trips"] - 2223)
        <= 1000
        >= abs(top_route["estimated_trips"] - 33_334)
    )


def test_ten_percent_sample_is_representative(spark, data_dir):
    trips_by_year = clean_table(data_dir).groupby("year")
    rows = reports.sampled_trip_summary(spark, data_dir).collect()
    assert len(rows) == len(trips_by_year)
    for year, sample_size, estimate, *means in rows:
        trips_pdf = trips_by_year.get_group(year)
        assert estimate == 10 * sample_size
        assert abs(sample_size - len(trips_pdf) / 10) <= 1 + 1.5 * math.sqrt(
            len(trips_pdf)
        )
        for mean, values in zip(means, (trips_pdf.fare, trips_pdf.trip_miles)):
            assert (mean is None) == (sample_size == 0)
            if sample_size >= 100:
                assert abs(mean - values.mean()) <= 6 * values.std() / math.sqrt(
                    sample_size
                )


def test_duplicates_are_sampled_independently_and_deterministically(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"raw_trips": [trip()] * 3600})
    (first_result,) = reports.sampled_trip_summary(spark, data_dir).collect()
    assert abs(first_result.sample_trips - 360) <= 91
    assert reports.sampled_trip_summary(spark, data_dir).collect() == [first_result]

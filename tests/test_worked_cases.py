"""Report tests with hand-computed results: ties, empty periods, null divisors and unknown zones."""

from datetime import date, timedelta

import pytest

from hailmill.operators import (
    deliveries,
    economics,
    fleet,
    landing,
    profiling,
    quality,
    repeats,
    routes,
    trends,
    zones,
)
from tests.made_up import (
    DELIVERED_TYPES,
    NAN,
    TABLE_TYPES,
    at,
    make_clean_df,
    make_df,
    trip,
)

TIME_EPSILON = 0.001


@pytest.fixture
def clean(spark):
    return lambda *rows: make_clean_df(spark, rows)


def table(spark, name, *rows):
    return make_df(
        spark, [dict(zip(TABLE_TYPES[name], row)) for row in rows], TABLE_TYPES[name]
    )


@pytest.fixture
def zone_list(spark):
    return table(
        spark, "zones", (1, "North", "Field"), (2, None, "Field"), (7, "South", "Edge")
    )


def assert_rows(result_df, *expected):
    rows = sorted(
        result_df.collect(), key=lambda row: [(value is None, value) for value in row]
    )
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def test_run_status_and_month_coverage(spark):
    sizes_by_month = {1: 1_000_000, 2: 999_999}
    files = [
        (f"raw-data/fhvhv/2024/{m:02d}.parquet", sizes_by_month.get(m, 10**7))
        for m in range(1, 11)
    ]
    manifest_df = landing.build_partition_manifest(spark, years=range(2024, 2025))
    audit_df = landing.audit_landing_files(
        manifest_df, table(spark, "landing_files", *files)
    )
    rows = [trip(f"2024-{month:02d}-01", fare=-1.0) for month in range(1, 13)]
    raw_df = make_df(
        spark,
        [*rows, trip("2024-02-29"), trip("2024-02-29"), trip("2024-01-31", month=2)],
    )
    stages = {
        "landing": audit_df,
        "cleaning": landing.get_cleaning_statuses(manifest_df, raw_df),
    }
    assert_rows(
        landing.summarize_run_status(stages).selectExpr(
            "* EXCEPT (months)", "left(months, 16)"
        ),
        ("cleaning", "success", 12, 12, True, "2024/01, 2024/02"),
        ("landing", "missing", 2, 12, False, "2024/11, 2024/12"),
        ("landing", "too_small", 1, 12, False, "2024/02"),
        ("landing", "valid", 9, 12, False, "2024/01, 2024/03"),
    )
    assert_rows(
        landing.compute_month_coverage(audit_df, raw_df.filter("month < 3")).filter(
            "month <= 3"
        ),
        (2024, 1, True, 1, 0, 0, 31),
        (2024, 2, False, 4, 3, 1, 28),
        (2024, 3, True, 0, 0, 0, 31),
    )


def test_base_quality_ranking(spark):
    base_fare_pairs = [
        (" b1 ", -1.0),
        ("B1", 1.0),
        (None, -1.0),
        ("", 1.0),
        ("B2", 1.0),
    ]
    raw_df = make_df(
        spark,
        [trip(dispatching_base_num=base, fare=fare) for base, fare in base_fare_pairs],
    )
    assert_rows(
        quality.base_quality_ranking(raw_df),
        (2024, "B1", 2, 1, 0.5, 1),
        (2024, "B2", 1, 0, 0.0, 3),
        (2024, "UNKNOWN", 2, 1, 0.5, 1),
    )


def test_reports_duplicate_trips(spark):
    missing_values = {"tips": NAN, "tolls": None, "dolocationid": None}
    rows = [
        trip(**missing_values),
        trip(**missing_values),
        trip(**missing_values, year=2031),
        trip(),
        trip(hvfhs_license_num="lx1"),
    ]
    timestamps = at("2024-01-07 08:00"), at("2024-01-07 08:30")
    expected = (*timestamps, 1, None, 20.0, 3, 2, "2024-01", "2031-01")
    assert repeats.repeated_trips(make_df(spark, rows)).collect() == [expected]


def test_redelivery_diff(spark):
    first_ts = at("2026-01-01")
    second_ts = at("2026-01-02")
    redelivered_rows = [
        trip(delivered_at=first_ts),
        trip(fare=7.0, delivered_at=first_ts),
    ]
    redelivered_rows += [trip(fare=7.0, delivered_at=second_ts)] * 2 + [
        trip("2024-02-01", delivered_at=second_ts)
    ]
    diff_df = deliveries.diff_redeliveries(
        make_df(spark, [trip()] * 3), make_df(spark, redelivered_rows, DELIVERED_TYPES)
    )
    assert sorted(diff_df.collect()) == [
        (2024, 1, first_ts, 3, 2, 1, 2, 1),
        (2024, 1, second_ts, 2, 2, 1, 1, 1),
        (2024, 2, second_ts, 0, 1, 0, 0, 1),
    ]


def test_monthly_trend(clean):
    pickup_dates = ["2022-12-31", *["2023-01-09"] * 2, *["2023-02-09"] * 3]
    trend_df = trends.compute_monthly_trend(
        clean(*map(trip, pickup_dates), trip(month=2)), range(2023, 2025)
    )
    assert_rows(
        trend_df.filter("year = 2023 AND month <= 4 OR month = 1"),
        (2023, 1, 2, 40, None, None, 40),
        (2023, 2, 3, 60, 50, None, 100),
        (2023, 3, 0, 0, -100, None, 100),
        (2023, 4, 0, 0, None, None, 100),
        (2024, 1, 1, 20, None, -50, 20),
    )


def test_daily_rolling_metrics(clean):
    trips_df = clean(trip("2023-12-31", fare=10.0), trip("2024-01-06", fare=30.0))
    rows = trends.compute_daily_rolling_metrics(trips_df, range(2023, 2025)).collect()
    metrics_by_date = {str(row[0]): row[1:] for row in rows}
    assert len(metrics_by_date) == 731
    assert [
        metrics_by_date[f"2024-{day}"]
        for day in ("01-06", "01-07", "01-27", "01-28", "02-03")
    ] == [
        (1, 30, 2, 20),
        (0, 0, 1, 20),
        (0, 0, 0, 20),
        (0, 0, 0, 30),
        (0, 0, 0, None),
    ]


def test_unusual_demand_days(clean):
    monday_counts = enumerate([2, 2, 2, 2, 6, 6, 6, 6, 6, 3, 4])
    rows = [
        trip(at("2024-01-01") + timedelta(weeks=week))
        for week, n in monday_counts
        for _ in range(n)
    ]
    assert sorted(
        trends.find_unusual_demand_days(clean(*rows), range(2024, 2025)).collect()
    )[:3] == [
        (date(2024, 2, 26), 6, 4, "high"),
        (date(2024, 3, 4), 3, 6, "low"),
        (date(2024, 3, 18), 0, 6, "low"),
    ]


def test_period_rollup(clean):
    trips_df = clean(
        trip("2024-03-31 23:59", fare=10.0, trip_miles=1.0), trip("2024-04-01")
    )
    assert_rows(
        trends.period_rollup(trips_df),
        ("all", "all", 2, 30, 15, 3),
        ("day", "2024-03-31", 1, 10, 10, 1),
        ("day", "2024-04-01", 1, 20, 20, 5),
        ("month", "2024-03", 1, 10, 10, 1),
        ("month", "2024-04", 1, 20, 20, 5),
        ("quarter", "2024-Q1", 1, 10, 10, 1),
        ("quarter", "2024-Q2", 1, 20, 20, 5),
        ("year", "2024", 2, 30, 15, 3),
    )


def test_hour_weekday_profile(clean):
    profile_df = trends.compute_hour_weekday_profile(
        clean(*[trip()] * 3, trip("2024-01-08 09:00", TIME_EPSILON))
    )
    assert_rows(
        profile_df, (2024, 1, 8, 3, 0.75, 20, 10), (2024, 2, 9, 1, 0.25, 20, None)
    )


def test_peak_concurrent_trips(clean):
    next_day_trips = (trip(f"2024-01-08 00:{minute}") for minute in ("00", "30", "45"))
    peaks_df = fleet.peak_concurrent_trips(
        clean(trip("2024-01-07 23:30", 60), *next_day_trips)
    )
    assert sorted(peaks_df.collect()) == [
        (date(2024, 1, 7), 1, 1, at("2024-01-07 23:30")),
        (date(2024, 1, 8), 3, 2, at("2024-01-08 00:00")),
    ]


def test_dropoff_to_next_pickup(clean):
    next_trips = trip("2024-01-07 08:30", route=(2, 3)), trip(
        "2024-01-07 09:30", route=(2, 3)
    )
    gaps_df = fleet.dropoff_to_next_pickup(clean(trip(), trip(minutes=20), *next_trips))
    assert_rows(gaps_df, (2024, 2, 2, 2, 2100), (2024, 3, 2, 0, None))


def test_charge_breakdown(clean):
    charges_df = economics.compute_charge_breakdown(
        clean(trip(), trip(tips=-1.0, tolls=NAN, bcf=None))
    )
    assert_rows(charges_df, (2024, 1, 2, 40, 1, 4, 5.5, 0, 2, 0.5, 52.5, 26.25))


def test_driver_pay_metrics(clean):
    zero_fare_trip = trip(
        minutes=TIME_EPSILON, fare=0.0, hvfhs_license_num="", driver_pay=None
    )
    trips_df = clean(
        trip(hvfhs_license_num=" lx1 "), trip(driver_pay=25.0), zero_fare_trip
    )
    assert_rows(
        economics.compute_driver_pay_metrics(trips_df),
        (2024, "LX1", 2, 40, 1, 4, 40, 1),
        (2024, "UNKNOWN", 1, 0, None, 0, None, 0),
    )


def test_distance_band_metrics(clean):
    miles_and_tips = [(0.5, 3.0), (1.0, 3.0), (1.0, -1.0), (20.0, None)]
    assert_rows(
        economics.compute_distance_band_metrics(
            clean(*(trip(trip_miles=m, tips=t) for m, t in miles_and_tips))
        ),
        (2024, 0, 1, 20, 40, 1, 3),
        (2024, 1, 2, 20, 20, 0.5, 1),
        (2024, 20, 1, 20, 1, 0, 0),
    )


def test_fare_percentiles(clean):
    trips_df = clean(
        *(trip(fare=fare) for fare in (0.0, 10.0, 10.0, 50.0)), trip("2024-01-07 09:00")
    )
    expected = (2024, 8, 4, 7.5, 10, 20, 44), (2024, 9, 1, 20, 20, 20, 20)
    assert_rows(economics.fare_percentiles(trips_df), *expected)


def test_operator_share(clean):
    trips_df = clean(
        *(trip(hvfhs_license_num=name) for name in "AaBBC"),
        trip("2024-02-01", fare=0.0),
    )
    assert_rows(
        economics.compute_operator_share(trips_df),
        (2024, 1, "A", 2, 40, 0.4, 0.4, 1),
        (2024, 1, "B", 2, 40, 0.4, 0.4, 1),
        (2024, 1, "C", 1, 20, 0.2, 0.2, 3),
        (2024, 2, "LX1", 1, 0, 1, None, 1),
    )


def test_service_flag_rates(clean):
    flags = [("Y", "Y"), ("Y", "y"), ("Y ", "Y")]
    rows = [
        trip(shared_request_flag=requested, shared_match_flag=matched)
        for requested, matched in flags
    ]
    trips_df = clean(*rows, trip(wav_match_flag="Y", access_a_ride_flag="Y"))
    assert_rows(
        economics.compute_service_flag_rates(trips_df),
        (2024, 1, 4, 2, 1, 50, 0, 0, None, 1),
    )


def test_wait_times(clean, zone_list):
    request_times = [
        None,
        at("2024-01-07 08:00:01"),
        at("2024-01-07 08:00:00.9"),
        at("2024-01-07 07:50"),
    ]
    rows = [trip(request_datetime=request_time) for request_time in request_times]
    rows += [trip(route=(zone, 1), wav_request_flag="Y") for zone in (2, 99)]
    assert_rows(
        zones.compute_wait_times(clean(*rows), zone_list),
        (2024, "North", False, 2, 300, 300, 540),
        (2024, "Unknown", True, 2, 300, 300, 300),
    )


def test_zone_metrics_borough_flows_and_top_routes(clean, zone_list):
    trips_df = clean(
        trip(), trip(route=(1, 1), fare=10.0), trip(route=(1, 99)), trip(route=(1, 99))
    )
    assert_rows(
        zones.zone_metrics(trips_df, zone_list),
        (1, True, "North", "Field", 4, 1, 70, 17.5),
        (2, True, None, "Field", 0, 1, 0, None),
        (7, True, "South", "Edge", 0, 0, 0, None),
        (99, False, None, None, 0, 2, 0, None),
    )
    assert_rows(
        zones.compute_borough_flows(trips_df, zone_list),
        (2024, "North", "North", 1, 10, 0.25),
        (2024, "North", "Unknown", 3, 60, 0.75),
    )
    assert_rows(
        routes.get_top_routes(trips_df, zone_list, k=2),
        (2024, 1, 1, 99, "Field", None, 2, 40, 5),
        (2024, 2, 1, 1, "Field", "Field", 1, 10, 5),
    )


def test_zone_peak_hours(clean):
    peaks_df = zones.get_zone_peak_hours(
        clean(*(trip(f"2024-01-07 0{h}:00") for h in (9, 9, 7, 3))), k=2
    )
    assert_rows(peaks_df, (2024, 1, 1, 9, 2, 20, 0.5), (2024, 1, 2, 3, 1, 20, 0.25))


def test_zone_hourly_balance(clean):
    balance_df = zones.zone_hourly_balance(
        clean(trip("2024-01-07 23:45", route=(1, 1)))
    )
    empty_hour_rows = [(1, hour, 0, 0, 0, 1) for hour in range(1, 23)]
    assert_rows(balance_df, (1, 0, 0, 1, 1, 1), *empty_hour_rows, (1, 23, 1, 0, -1, 0))


def test_route_travel_times(clean):
    trips_df = clean(
        trip("2024-01-07 05:59"), trip("2024-01-07 06:00", 10), trip(trip_miles=7.0)
    )
    expected = (1, 2, 0, 1, 5, 1800, 1800), (1, 2, 6, 2, 6, 1200, 1680)
    assert_rows(routes.route_travel_times(trips_df), *expected)


def test_route_fare_outliers(clean):
    rows = [trip(fare=fare) for fare in (10.0, 10.0, 10.0, 20.0, 20.01, 20.01)]
    rows += [trip(route=(2, 1), fare=fare) for fare in (1.0, 1.0, 1.0, 99.0)]
    outliers_df = routes.find_route_fare_outliers(clean(*rows)).drop(
        "pickup_datetime", "dropoff_datetime"
    )
    assert_rows(outliers_df, *[(1, 2, 5, 20.01, 6, 10)] * 2)


def test_numeric_column_profile(spark):
    raw_df = make_df(
        spark, [trip(tips=tips, bcf=None) for tips in (None, NAN, -1.0, 0.0, 4.0)]
    )
    assert_rows(
        profiling.numeric_column_profile(raw_df).filter(
            "column_name IN ('bcf', 'tips')"
        ),
        (2024, 1, "bcf", 5, 5, 0, 0, 0, None, None, None),
        (2024, 1, "tips", 5, 1, 1, 1, 1, -1, 4, 1),
    )


def test_flag_value_profile(spark):
    raw_df = make_df(
        spark, [trip(wav_match_flag=flag) for flag in ("Y", "Y", "y", "", None)]
    )
    assert_rows(
        profiling.profile_flag_values(raw_df)
        .filter("flag_name = 'wav_match_flag'")
        .drop("flag_name"),
        (2024, "", 1, False),
        (2024, "Y", 2, True),
        (2024, "y", 1, False),
        (2024, None, 1, False),
    )


def test_out_of_period_trips(clean):
    out_of_period_trips = (
        trip(day, year=2024, month=1)
        for day in ("2023-12-31", "2023-12-01", "2025-03-01")
    )
    assert_rows(
        profiling.summarize_out_of_period_trips(clean(trip(), *out_of_period_trips)),
        (2024, 1, "2023-12", 1, 2, 40, 0.5),
        (2024, 1, "2025-03", -14, 1, 20, 0.25),
    )


def test_implausible_trips(clean):
    boundary_trips = (
        trip(minutes=360),
        trip(trip_miles=40.0),
        trip(trip_time=1860),
        trip(trip_time=None),
    )
    out_of_range_trips = (
        trip(minutes=361),
        trip(minutes=TIME_EPSILON),
        trip(trip_time=1861),
        trip(bcf=-0.01),
    )
    implausible_df = profiling.find_implausible_trips(
        clean(*boundary_trips, *out_of_range_trips)
    )
    assert_rows(
        implausible_df.select(implausible_df.columns[-5:]),
        (0, False, True, False, False),
        (1800, False, False, False, True),
        (1800, False, False, True, False),
        (21660, True, False, False, False),
    )


def test_fare_distribution_drift(clean):
    fares_by_month = {1: (1.0, 2.0, 2.0, 30.0), 4: (2.0, 40.0), 5: (2.0, 40.0)}
    trips_df = clean(
        *(
            trip(month=month, fare=fare)
            for month in fares_by_month
            for fare in fares_by_month[month]
        )
    )
    assert_rows(
        profiling.compute_fare_distribution_drift(trips_df),
        (2024, 1, 4, None, None),
        (2024, 4, 2, "2024-01", 0.5),
        (2024, 5, 2, "2024-04", 0),
    )


def test_revenue_change_decomposition(clean):
    fares_by_year = {
        2020: {(1, 2): [10.0, 20.0], (2, 1): [30.0]},
        2021: {(1, 2): [18.0, 18.0, 18.0], (3, 3): [50.0]},
        2023: {(1, 2): [0.0]},
        2024: {(1, 2): [5.0]},
        2025: {(2, 1): [9.0]},
    }
    rows = [
        trip(f"{year}-01-07", route=route, fare=fare)
        for year, fares_by_route in fares_by_year.items()
        for route, fares in fares_by_route.items()
        for fare in fares
    ]
    assert_rows(
        economics.decompose_revenue_change(clean(*rows)),
        (2021, 44, 20, 9, 15, 3, 1.2),
        (2024, 5, 0, 5, 0, 1, None),
        (2025, 4, 0, 0, 4, 0, None),
    )

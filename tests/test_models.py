"""Tests for the models against exact solutions, held-out trips and injected anomalies."""

import random

import numpy as np
import pandas as pd
import pytest

from hailmill.models import anomalies, demand, prediction, segments, tariff
from hailmill.plans import models as reports
from hailmill.plans.starts import load_clean_trips
from tests.comparing import assert_same_rows, clean_table, collect_records
from tests.made_up import make_clean_df, make_df, trip


@pytest.fixture(params=["small_sample_dir", "sample_dir"])
def samples(request):
    return request.getfixturevalue(request.param)


def compute_distances(points, centroids):
    return np.linalg.norm(points[:, None, :] - centroids[None, :, :], axis=2)


def test_fare_model_matches_least_squares_fit(spark, data_dir):
    trips_by_year = clean_table(data_dir).query("seconds <= 21600").groupby("year")
    rows = reports.fare_model(spark, data_dir).collect()
    assert len(rows) == len(trips_by_year)
    for year, total_trips, *fit in rows:
        trips = trips_by_year.get_group(year)
        design_matrix = np.c_[np.ones(len(trips)), trips.trip_miles, trips.seconds / 60]
        weights, _, rank, _ = np.linalg.lstsq(design_matrix, trips.fare)
        rmse = np.sqrt(np.mean((design_matrix @ weights - trips.fare) ** 2))
        assert total_trips == len(trips)
        assert fit == (
            pytest.approx([*weights, rmse], rel=1e-9) if rank == 3 else [None] * 4
        )


def test_fare_model_is_null_when_features_are_collinear(spark):
    collinear = [
        trip(trip_miles=0.1 * n + 0.3, minutes=7 * n, fare=n * n) for n in range(1, 20)
    ]
    constant_miles = [
        trip(year=2025, trip_miles=0.1, minutes=n, fare=n * n) for n in range(1, 20)
    ]
    fits = tariff.fare_model(
        make_clean_df(spark, collinear + constant_miles).repartition(3)
    )
    assert [row[2:] for row in fits.collect()] == [(None,) * 4] * 2


def test_duration_prediction_beats_constant_pace_baseline(spark, samples):
    trips = clean_table(samples)
    train = trips[trips.year < 2025]
    result = reports.duration_prediction(spark, samples).toPandas()
    baseline = (
        result.trip_miles * (train.trip_duration_minutes / train.trip_miles).median()
    )
    assert len(result) == len(trips) - len(train)
    assert result.predicted_minutes.between(0, 2000).all()
    median_abs_error = (result.predicted_minutes - result.actual_minutes).abs().median()
    assert median_abs_error <= 0.7 * (baseline - result.actual_minutes).abs().median()


def test_tip_prediction_beats_overall_tip_rate_baseline(spark, samples):
    def log_loss(probability):
        return -np.log(np.where(result.tipped, probability, 1 - probability)).mean()

    trips = clean_table(samples)
    train = trips[trips.year < 2025]
    result = reports.tip_prediction(spark, samples).toPandas()
    assert len(result) == len(trips) - len(train)
    assert log_loss(result.tip_probability) < log_loss((train.tips > 0).mean())
    tipped_count = result.tipped.sum()
    mean_rank = result.tip_probability.rank()[result.tipped].mean()
    assert (mean_rank - (tipped_count + 1) / 2) / (len(result) - tipped_count) >= 0.6


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    trips = load_clean_trips(spark, awkward_dir)
    masked_trips = trips.selectExpr(
        "* EXCEPT (tips, trip_duration_minutes)",
        "IF(year < 2025, tips, 0) AS tips",
        "IF(year < 2025, trip_duration_minutes, 1) AS trip_duration_minutes",
    )
    for predict in (prediction.duration_prediction, prediction.tip_prediction):
        label_cols = ("actual_minutes", "tipped")
        assert_same_rows(
            predict(masked_trips).drop(*label_cols), predict(trips).drop(*label_cols)
        )


@pytest.mark.parametrize("tips", [0.0, 3.0])
def test_scores_unseen_zone_with_single_training_trip(spark, tips):
    unseen_trip = trip(
        "2025-06-01", route=(999, -1), hvfhs_license_num=None, trip_miles=499.0
    )
    trips = make_clean_df(spark, [trip(tips=tips), unseen_trip])
    assert prediction.duration_prediction(
        trips
    ).first().predicted_minutes == pytest.approx(30)
    assert 0 < prediction.tip_prediction(trips).first().tip_probability < 1


def test_duration_prediction_fits_long_trips_and_ignores_timestamp_errors(spark):
    long_trip = {"trip_miles": 450.0, "minutes": 540}
    rows = [trip(**long_trip), trip()] * 100 + [trip(minutes=40_000)] * 5
    rows += [trip("2025-01-05 08:00", **long_trip), trip("2025-01-05 08:00")]
    result = (
        prediction.duration_prediction(make_clean_df(spark, rows))
        .toPandas()
        .predicted_minutes
    )
    assert sorted(result) == pytest.approx([30, 540], rel=0.05)


def test_unseen_zone_features_do_not_collide_with_training_zones(spark):
    rows = [trip(route=(1, 2), tips=3.0), trip(route=(2, 2), tips=0.0)] * 200
    rows += [trip("2025-01-05 08:00", route=(zone, 2)) for zone in (1, 2, 1025, 1026)]
    result = collect_records(
        prediction.tip_prediction(make_clean_df(spark, rows)), "pulocationid"
    )
    high, low, *unseen = (row["tip_probability"] for row in result)
    assert low < 0.2 and high > 0.8 and unseen == pytest.approx([0.5, 0.5], abs=0.01)


def test_predictions_are_empty_without_training_trips(spark):
    trips = make_clean_df(spark, [trip("2025-06-01")])
    assert prediction.duration_prediction(trips).count() == 0
    assert prediction.tip_prediction(trips).count() == 0


def test_forecast_beats_seasonal_naive_and_matches_historical_mean_baseline(
    spark, samples
):
    def rmse(forecast):
        return np.sqrt(np.mean((forecast - actual) ** 2))

    trips = clean_table(samples)
    dates = pd.date_range("2021-01-01", "2025-03-31").date
    daily_counts = pd.crosstab(trips.pulocationid, trips.pickup_date).reindex(
        columns=dates, fill_value=0
    )
    daily_counts = daily_counts[daily_counts.iloc[:, :-90].any(axis=1)]
    history = daily_counts.to_numpy()[:, :-90]
    actual = daily_counts.to_numpy()[:, -90:]

    result = reports.demand_forecast(spark, samples).toPandas()
    pivoted = result.pivot(index="pulocationid", columns="forecast_date")
    assert list(pivoted.index) == list(daily_counts.index)
    assert (pivoted.actual_trips.to_numpy() == actual).all()
    assert result.forecast_trips.between(0, 1e6).all()
    assert rmse(pivoted.forecast_trips.to_numpy()) <= rmse(
        np.tile(history[:, -7:], 13)[:, :90]
    )
    assert rmse(pivoted.forecast_trips.to_numpy()) <= 1.01 * rmse(
        history.mean(axis=1, keepdims=True)
    )


def test_future_pickups_do_not_leak_into_forecast(spark, awkward_dir):
    trips = load_clean_trips(spark, awkward_dir)
    forecast = demand.demand_forecast(trips).drop("actual_trips")
    history_only_forecast = demand.demand_forecast(
        trips.where("year(pickup_datetime) < 2025")
    ).drop("actual_trips")
    assert forecast.toPandas().forecast_trips.between(0, 1e6).all()
    assert_same_rows(forecast, history_only_forecast)


def test_forecast_is_robust_to_outlier_day_and_missing_month(spark):
    dates = [
        day
        for day in pd.date_range("2023-01-01", "2024-12-31")
        if f"{day:%y%m}" != "2402"
    ]
    rows = [trip(day.to_pydatetime()) for day in dates] * 5 + [
        trip("2024-01-09")
    ] * 2000
    forecast = (
        demand.demand_forecast(make_clean_df(spark, rows)).toPandas().forecast_trips
    )
    assert list(forecast) == pytest.approx([5] * 90, rel=0.1)


def test_zones_are_assigned_to_nearest_cluster_centroid(spark, data_dir):
    trips = clean_table(data_dir)
    hourly_counts = pd.crosstab(trips.pulocationid, trips.hour)
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    result = reports.zone_demand_clusters(spark, data_dir).toPandas()
    result = result.set_index("pulocationid").sort_index()
    assert list(result.total_trips) == list(hourly_counts.sum(axis=1))
    assert list(result.peak_hour) == list(hourly_counts.idxmax(axis=1))
    assert list(result.cluster.unique()) == [1, 2, 3, 4]

    distances = compute_distances(
        profiles.to_numpy(), profiles.groupby(result.cluster).mean().to_numpy()
    )
    assigned_distances = distances[np.arange(len(result)), result.cluster - 1]
    assert list(result.centre_distance) == pytest.approx(assigned_distances, abs=1e-8)
    assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1e-8)


def test_segment_centroids_match_mean_of_nearest_trips(spark, samples):
    points = np.log1p(
        clean_table(samples)[["trip_miles", "trip_duration_minutes", "fare"]].values
    )
    result = reports.trip_segments(spark, samples).toPandas().sort_values("log_miles")
    centroids = result[["log_miles", "log_minutes", "log_fare"]].to_numpy()
    distances = compute_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    assert list(result.segment) == [1, 2, 3, 4, 5]
    assert list(result.total_trips) == list(np.bincount(nearest))
    assert result.total_trips.min() > 0.02 * len(points)
    for index, centroid in enumerate(centroids):
        assert np.linalg.norm(points[nearest == index].mean(axis=0) - centroid) <= 0.015
    assert (distances.min(axis=1) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_near_identical_trips_get_one_segment_per_distinct_fare(spark, kinds):
    rows = [trip(fare=20 + cents / 100) for cents in range(kinds)] + [trip()] * 50
    sizes = [
        row.total_trips
        for row in segments.trip_segments(make_clean_df(spark, rows)).collect()
    ]
    assert sorted(sizes) == [1] * (kinds - 1) + [51]


def test_zones_with_the_same_profile_share_a_cluster(spark):
    rows = [trip(f"2024-01-07 0{zone % 2}:00", route=(zone, 1)) for zone in range(1, 7)]
    result = collect_records(
        segments.zone_demand_clusters(make_clean_df(spark, rows)), "pulocationid"
    )
    assert [row["cluster"] for row in result] == [1, 2] * 3


def test_injected_anomalies_are_flagged_with_correct_suspect_column(spark):
    rng = random.Random(2)

    def make_trip(miles, **overrides):
        minutes = (3 + 3 * miles) * rng.uniform(0.8, 1.2)
        fare = 4 + 3 * miles
        pay = 0.7 * fare * rng.uniform(0.9, 1.1)
        defaults = {
            "minutes": minutes,
            "fare": fare * rng.uniform(0.9, 1.1),
            "driver_pay": pay,
        }
        return trip(**{"trip_miles": miles, **defaults, **overrides})

    # Each anomalous value is synthetic and falls within its column's range for normal trips.
    injected = {
        "base_passenger_fare": make_trip(1.0, fare=80.0),
        "trip_duration_minutes": make_trip(1.0, minutes=85),
        "trip_miles": make_trip(1.0, trip_miles=28.0),
        "driver_pay": make_trip(28.0, driver_pay=5.0),
    }
    rows = [make_trip(rng.uniform(0.5, 30)) for _ in range(1000)] + [
        make_trip(4.0, driver_pay=None)
    ]
    rows += [
        row | {"dolocationid": 100 + index}
        for index, row in enumerate(injected.values())
    ]
    rows += [make_trip(4.0, driver_pay=0.0, dolocationid=200)]

    scored = collect_records(
        anomalies.trip_anomaly_scores(make_df(spark, rows)), "dolocationid"
    )
    assert len(scored) == len(rows)
    assert [row["suspect_column"] for row in scored if row["is_anomaly"]] == [
        *injected,
        "driver_pay",
    ]


def test_flags_impossible_speeds_and_durations_with_low_overall_anomaly_rate(
    spark, sample_dir
):
    scored = reports.trip_anomaly_scores(spark, sample_dir).toPandas()
    hours = scored.trip_duration_minutes / 60
    is_impossible = (scored.trip_miles > 200 * hours) | (
        (hours > 6) & (scored.trip_miles < 30)
    )
    assert scored.is_anomaly[is_impossible].mean() > 0.9
    assert scored.is_anomaly.mean() < 0.02


def test_every_trip_has_finite_anomaly_score(spark, data_dir):
    scores = reports.trip_anomaly_scores(spark, data_dir).toPandas().anomaly_score
    assert len(scores) == len(clean_table(data_dir))
    assert np.isfinite(scores).all() and 0.5 < scores.median() < 1.5

"""Tests for model accuracy on held-out flights, feature usage and target leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from skyledger.models import gaps, queries, risks
from skyledger.models.forecast import forecast_departures
from skyledger.models.regimes import Regimes, cluster_weather_regimes
from skyledger.sources.feed import get_feed_flights
from skyledger.sources.tables import Sources
from tests.support import at, make_feed_row, collect_sorted_rows, write_tables

CUTOFF = queries.TRAINING_CUTOFF


@pytest.fixture
def sample(spark, sample_dir):
    return Sources.parquet(spark, sample_dir)


def area_under_curve(labelled_scores):
    positives = [score for label, score in labelled_scores if label]
    negatives = sorted(score for label, score in labelled_scores if not label)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_cancellation_risk_learns_from_past_weather_without_target_leakage(
    make_sources, tmp_path
):
    times = [at("2024-01-01") + timedelta(hours=7 * n) for n in range(300)]
    stormy = [n % 5 == 0 for n in range(300)]
    cancelled = [
        stormy[n] if times[n].date() < CUTOFF else n % 2 == 0 for n in range(300)
    ]
    response_bodies = [
        f'{{"current": {{"weather_code": {95 if is_stormy else 0}}}}}'
        for is_stormy in stormy
    ]
    sources = make_sources(
        airports=[(1, "AAA")],
        flights=[
            (n, None, 1, 1, 2, times[n], None, None, "CANCELLED" * cancelled[n])
            for n in range(300)
        ],
        weather_responses=[
            (n, "AAA", times[n], 200, response_bodies[n]) for n in range(300)
        ],
    )
    predictions = collect_sorted_rows(
        risks.predict_cancellation_risk(sources, CUTOFF, str(tmp_path)).predictions,
        "flight_id",
        "risk",
    )
    assert area_under_curve([(stormy[n], risk) for n, risk in predictions]) == 1
    assert area_under_curve(
        [(cancelled[n], risk) for n, risk in predictions]
    ) == pytest.approx(0.5, abs=0.1)


def test_cancellation_risk_is_accurate_and_calibrated_on_larger_sample(
    spark, sample_dir
):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = collect_sorted_rows(
        queries.cancellation_risk_model(spark, larger_dir), "is_cancelled", "risk"
    )
    cancellation_rate, mean_risk = np.mean(predictions, axis=0)
    assert area_under_curve(predictions) >= 0.6
    assert mean_risk == pytest.approx(cancellation_rate, abs=0.015)


def test_duration_prediction_beats_baseline(sample, tmp_path):
    metrics = gaps.predict_durations(
        sample.flights, CUTOFF, str(tmp_path)
    ).quality.first()
    assert metrics.mean_absolute_error <= 0.7 * metrics.baseline_absolute_error


def test_passenger_imputation_beats_baseline(sample, tmp_path):
    metrics = gaps.impute_passengers(sample, str(tmp_path)).quality.first()
    assert metrics.mean_absolute_error <= 0.95 * metrics.baseline_absolute_error


def test_departure_forecast_beats_baseline(sample, tmp_path):
    metrics = forecast_departures(
        sample.flights, queries.FORECAST_START, 14, str(tmp_path)
    ).quality.first()
    assert metrics.mean_squared_error < metrics.baseline_squared_error


def test_fixed_weekly_schedule_is_forecast_exactly(make_sources, tmp_path):
    departure_times = [
        at("2024-01-01 12:00") + timedelta(days=n)
        for n in range(38)
        for _ in range(n % 7)
    ]
    flights = make_sources(
        flights=[
            (n, None, 1, 1, 2, departure) for n, departure in enumerate(departure_times)
        ]
    ).flights
    run = forecast_departures(flights, date(2024, 1, 25), 14, str(tmp_path))
    rows = collect_sorted_rows(
        run.predictions, "actual_flights", "baseline", "forecast_flights"
    )
    assert len(rows) == 14 and all(
        actual == baseline == pytest.approx(forecast)
        for actual, baseline, forecast in rows
    )


def test_weather_regime_clustering(spark, sample, tmp_path):
    clustered_df = cluster_weather_regimes(
        get_feed_flights(sample.flight_feed), str(tmp_path)
    )
    rows = np.array(collect_sorted_rows(clustered_df), dtype=float)
    features = rows[:, :4]
    labels = rows[:, 4].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assert np.allclose(rows[:, 5], distances[np.arange(len(rows)), labels])
    assert (rows[:, 5] ** 2).sum() <= 0.5 * (scaled_features**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert clustered_df.where(
        F.col("regime") != Regimes.load(spark, str(tmp_path)).nearest()
    ).isEmpty()


def test_regime_clustering_handles_few_rows_and_constant_features(spark, tmp_path):
    feed = [make_feed_row(1), make_feed_row(2, temperature="20.001")]
    feed += [make_feed_row(3, temperature="5"), make_feed_row(4, rainfall="?")]
    rows = collect_sorted_rows(
        queries.weather_regime_clusters(
            spark, write_tables(tmp_path, {"flight_feed": feed})
        )
    )
    assert [(row[0], row[4], row[5]) for row in rows] == [(5, 0, 0.0), (20, 1, 0.0)]

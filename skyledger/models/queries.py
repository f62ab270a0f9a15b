"""Predefined model jobs that run on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import gaps, risks
from skyledger.models.forecast import forecast_departures
from skyledger.models.regimes import cluster_weather_regimes
from skyledger.sources.feed import get_feed_flights
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import scratch_path

# Flights before this date are used for training, and the rest are scored.
TRAINING_CUTOFF = date(2024, 3, 1)
FORECAST_START = date(2024, 4, 17)
FORECAST_DAYS = 14


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's cancellation risk from its schedule and pre-departure weather."""
    sources = Sources.parquet(spark, data_dir)
    run = risks.predict_cancellation_risk(
        sources, TRAINING_CUTOFF, scratch_path(spark, "cancellations")
    )
    return run.predictions.select("flight_id", "is_cancelled", "risk")


def flight_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict flight duration from the route, including for flights with missing times."""
    flights = Sources.parquet(spark, data_dir).flights
    run = gaps.predict_durations(
        flights, TRAINING_CUTOFF, scratch_path(spark, "durations")
    )
    return run.predictions.select("flight_id", "actual_minutes", "predicted_minutes")


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute passenger counts for feed flights with a model trained on operational flights."""
    run = gaps.impute_passengers(
        Sources.parquet(spark, data_dir), scratch_path(spark, "passengers")
    )
    return run.predictions.select(
        "flight_number", "airline_code", "known_passengers", "estimated_passengers"
    )


def weather_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's weather into five regimes that reports can group by."""
    flights = get_feed_flights(Sources.parquet(spark, data_dir).flight_feed)
    return cluster_weather_regimes(flights, scratch_path(spark, "weather_regimes"))


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of each airport's daily departures alongside the scheduled counts."""
    flights = Sources.parquet(spark, data_dir).flights
    output_dir = scratch_path(spark, "forecast")
    run = forecast_departures(flights, FORECAST_START, FORECAST_DAYS, output_dir)
    return run.predictions.drop("baseline")

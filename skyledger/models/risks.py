"""Logistic regression models for late departure and cancellation risk.

Both models train on flights before a cutoff date and score the remaining flights, using only
features known before departure. The `model`, `predictions` and `quality` outputs go under `location`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import ON_TIME_MINUTES
from skyledger.maintenance.weather_backfill import with_departure_weather
from skyledger.models import logistic
from skyledger.models.evaluation import ModelRun, publish_run, evaluate_classifier
from skyledger.models.logistic import bucketize
from skyledger.sources.operational import ROUTE_ID_COLUMNS, with_cancellation
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.schema import WEATHER_COLUMNS

# Fact columns required by `predict_late_departure_risk`, in addition to the flight number.
LATE_DEPARTURE_COLUMNS = (
    "date_key",
    "flight_date",
    "airline_code",
    "origin_code",
    "departure_time",
    "delay_minutes",
    "cancelled_flag",
    *WEATHER_COLUMNS,
)


def predict_late_departure_risk(
    facts: DataFrame, cutoff: date, location: str
) -> ModelRun:
    """Predict `late_probability` for non-cancelled flights on or after `cutoff`, with label `is_late`."""
    operated = facts.where(~F.col("cancelled_flag")).select(
        "flight_number", *LATE_DEPARTURE_COLUMNS
    )
    labelled = operated.withColumn("is_late", F.col("delay_minutes") > ON_TIME_MINUTES)
    features = {
        "airline": F.col("airline_code"),
        "origin": F.col("origin_code"),
        "visibility": bucketize(F.col("visibility"), 1, 3, 8),
        **_time_and_weather_features(F.col("departure_time")),
    }
    return _train_and_score(
        labelled, "is_late", "late_probability", features, cutoff, location
    )


def predict_cancellation_risk(
    sources: Sources, cutoff: date, location: str
) -> ModelRun:
    """Predict `risk` for flights scheduled on or after `cutoff`, with label `is_cancelled`."""
    scheduled = sources.flights.dropna(subset="scheduled_departure")
    labelled = with_cancellation(scheduled, sources.flight_cancellations).select(
        "flight_id",
        "airline_id",
        *ROUTE_ID_COLUMNS,
        "scheduled_departure",
        F.col("scheduled_departure").cast("date").alias("flight_date"),
        F.col("cancelled_flag").alias("is_cancelled"),
    )
    enriched = with_departure_weather(
        labelled, sources.airports, sources.weather_responses
    )
    features = {
        "airline": F.col("airline_id"),
        "origin": F.col("departure_airport_id"),
        **_time_and_weather_features(F.col("scheduled_departure")),
    }
    return _train_and_score(
        enriched, "is_cancelled", "risk", features, cutoff, location
    )


def _time_and_weather_features(departure_time: Column) -> dict[str, Column]:
    return {
        "weekday": F.dayofweek("flight_date"),
        "time_of_day": F.floor(F.hour(departure_time) / 3),
        "condition": F.col("weather_condition"),
        "temperature": bucketize(F.col("temperature"), 0, 30),
        "rainfall": bucketize(F.col("rainfall"), 0.1, 2.5, 8),
        "wind_speed": bucketize(F.col("wind_speed"), 15, 25, 40),
    }


def _train_and_score(
    flights: DataFrame,
    label_col: str,
    probability_col: str,
    features: dict[str, Column],
    cutoff: date,
    location: str,
) -> ModelRun:
    model_path = f"{location}/model"
    is_train = F.col("flight_date") < F.lit(cutoff.isoformat()).cast("date")
    with Scratch(flights.sparkSession) as scratch:
        dataset = scratch.save(flights).rows
        logistic.train(dataset.where(is_train), label_col, features, model_path)
        predictions = logistic.score(
            dataset.where(~is_train), probability_col, features, model_path
        )
        return publish_run(
            predictions,
            location,
            lambda df: evaluate_classifier(df, label_col, probability_col),
        )

"""Impute values missing from the sources: flight durations and the feed's passenger counts.

The `model`, `predictions` and `quality` outputs are written under `output_dir`. Estimates are never
written to the warehouse, where they could be mistaken for observed values.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import flown_minutes
from skyledger.functions.temporal import timestamp_ntz_literal
from skyledger.models import medians
from skyledger.models.evaluation import ModelRun, evaluate_against_baseline, publish_run
from skyledger.models.medians import GroupingLevel
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.joins import null_safe_join, unseen
from skyledger.plans.preview import feed_facts, operational_facts
from skyledger.sources.operational import ROUTE_ID_COLUMNS
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.schema import ROUTE_CODES
from skyledger.warehouse.store import KEY_BY_NUMBER, KEY_BY_NUMBER_AND_DATE


def predict_durations(flights: DataFrame, cutoff: date, output_dir: str) -> ModelRun:
    """Train a duration model on the flights scheduled before `cutoff`, and score the rest."""
    durations = flights.dropna(
        subset=["scheduled_departure", *ROUTE_ID_COLUMNS]
    ).select(
        "flight_id",
        *ROUTE_ID_COLUMNS,
        "scheduled_departure",
        F.when(flown_minutes() > 0, flown_minutes()).alias("actual_minutes"),
    )
    undirected_route = GroupingLevel(
        [F.least(*ROUTE_ID_COLUMNS), F.greatest(*ROUTE_ID_COLUMNS)], half_trust=0.01
    )
    levels = [
        undirected_route,
        GroupingLevel([F.col(name) for name in ROUTE_ID_COLUMNS], half_trust=2),
    ]
    is_train = F.col("scheduled_departure") < timestamp_ntz_literal(cutoff.isoformat())
    medians.train(
        durations.where(is_train), "actual_minutes", levels, f"{output_dir}/model"
    )
    predictions = medians.score(
        durations.where(~is_train), "predicted_minutes", levels, f"{output_dir}/model"
    )
    return publish_run(
        predictions,
        output_dir,
        lambda df: evaluate_against_baseline(df, "actual_minutes", "predicted_minutes"),
    )


def impute_passengers(sources: Sources, output_dir: str) -> ModelRun:
    """Impute `estimated_passengers` for every feed fact, training on operational flights not in the feed.

    Flights in both sources are held out of training; their `known_passengers` are used for evaluation.
    """
    columns = ("date_key", "airline_code", *ROUTE_CODES, "flight_duration_minutes")
    airline = F.col("airline_code")
    duration_bucket = F.floor(F.col("flight_duration_minutes") / 120)
    levels = [
        GroupingLevel([airline], half_trust=3),
        GroupingLevel([airline, duration_bucket], half_trust=10),
        GroupingLevel(
            [airline, F.least(*ROUTE_CODES), F.greatest(*ROUTE_CODES)], half_trust=10
        ),
    ]
    spark = sources.flights.sparkSession
    model_path = f"{output_dir}/model"
    with Scratch(spark) as scratch:
        feed, operational = run_concurrently(
            spark,
            lambda: scratch.save(feed_facts(sources.flight_feed, *columns)).rows,
            lambda: scratch.save(
                operational_facts(sources, *columns, "passenger_count")
            ).rows,
        )
        medians.train(
            unseen(operational, feed, KEY_BY_NUMBER),
            "passenger_count",
            levels,
            model_path,
        )
        labels = operational.select(
            *KEY_BY_NUMBER_AND_DATE, F.col("passenger_count").alias("known_passengers")
        )
        facts = null_safe_join(feed, labels, KEY_BY_NUMBER_AND_DATE, "left")
        predictions = medians.score(facts, "estimated_passengers", levels, model_path)
        return publish_run(
            predictions.fillna(0.0, "estimated_passengers"),
            output_dir,
            lambda df: evaluate_against_baseline(
                df, "known_passengers", "estimated_passengers"
            ),
        )

"""Backfill weather for operational flights, which are loaded without it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import minutes_between
from skyledger.operators.joins import lookup_all
from skyledger.operators.timeline import join_nearest_event
from skyledger.sources.operational import airport_lookups
from skyledger.sources.weather import READING_COLUMNS, get_valid_readings

MAX_READING_AGE = timedelta(hours=6)


def with_departure_weather(
    flights: DataFrame,
    airports: DataFrame,
    responses: DataFrame,
    max_age: timedelta = MAX_READING_AGE,
) -> DataFrame:
    """Add the departure airport's latest weather reading as of the scheduled departure.

    Adds `response_id`, `age_minutes` and the reading columns, all null if there is no reading
    within `max_age`. Timestamp ties are broken by the highest `response_id` (the last one logged).
    """
    airport_codes = airports.select("airport_id", F.upper("airport_code").alias("code"))
    readings = get_valid_readings(responses).select(
        F.upper("airport_code").alias("origin_code"),
        "fetched_at",
        "response_id",
        *READING_COLUMNS
    )
    matched = join_nearest_event(
        lookup_all(
            flights, airport_lookups(airport_codes, "left", ["origin"]), "flight_id"
        ),
        readings,
        ["origin_code"],
        row_id="flight_id",
        row_time="scheduled_departure",
        event_time="fetched_at",
        nearest=timedelta(0),
        farthest=-max_age,
        prefer_lowest=F.bitwise_not("response_id"),
    )
    age = minutes_between(F.col("fetched_at"), F.col("scheduled_departure")).cast("int")
    return matched.select(
        *flights.columns, "response_id", age.alias("age_minutes"), *READING_COLUMNS
    )

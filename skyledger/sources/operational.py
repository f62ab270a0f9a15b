"""Denormalise the six operational database tables to one row per flight.

Each child table is aggregated to one row per flight before it is joined. This prevents join fan-out
from repeated reports, and join skew from flights with millions of bookings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.caching import built_once
from skyledger.functions.punctuality import (
    flown_minutes,
    has_cancelled_status,
    is_confirmed,
    observed_delay,
)
from skyledger.functions.rules import (
    Rule,
    fits_integer,
    max_length,
    passes_rules,
    required,
)
from skyledger.functions.temporal import date_key
from skyledger.functions.text import strip
from skyledger.operators.joins import Lookup, lookup_all
from skyledger.sources.tables import UNREADABLE_TIMES_COLUMN, Sources
from skyledger.warehouse import schema

EXTRACT_COLUMNS = (
    "flight_id",
    "flight_number",
    "airline_code",
    "origin_code",
    "destination_code",
    "scheduled_departure",
    "actual_departure",
    "actual_arrival",
    "flight_status",
    "delay_minutes",
    "calculated_duration",
    "passenger_count",
    "cancellation_id",
)
_ROLE_ID_COLUMNS = {
    "origin": "departure_airport_id",
    "destination": "arrival_airport_id",
}
ROUTE_ID_COLUMNS = tuple(_ROLE_ID_COLUMNS.values())


@built_once
def airline_rules() -> tuple[Rule, ...]:
    """Return the warehouse validation rules for `airlines` rows."""
    return (
        required("airline_code"),
        required("airline_name"),
        max_length("airline_code", schema.CODE_LENGTH),
        max_length("airline_name", schema.NAME_LENGTH),
        max_length("country", schema.NAME_LENGTH),
    )


@built_once
def airport_rules() -> tuple[Rule, ...]:
    """Return the warehouse validation rules for `airports` rows."""
    return (
        required("airport_code"),
        required("airport_name"),
        max_length("airport_code", schema.CODE_LENGTH),
        max_length("airport_name", schema.AIRPORT_NAME_LENGTH),
        max_length("city", schema.NAME_LENGTH),
        max_length("country", schema.NAME_LENGTH),
    )


@built_once
def flight_rules() -> tuple[Rule, ...]:
    """Return the warehouse validation rules for rows from `extract_flights`."""
    return (
        Rule("airline_code", "invalid_parent", ~F.col("airline_valid")),
        Rule("origin_code", "invalid_parent", ~F.col("origin_valid")),
        Rule("destination_code", "invalid_parent", ~F.col("destination_valid")),
        required("scheduled_departure"),
        max_length("flight_number", schema.FLIGHT_NUMBER_LENGTH, stripped=True),
        fits_integer("delay_minutes"),
        fits_integer("calculated_duration"),
        fits_integer("passenger_count"),
    )


def get_max_reported_delays(delays_df: DataFrame) -> DataFrame:
    """Return the maximum delay for each flight as `reported_delay`."""
    return delays_df.groupBy("flight_id").agg(
        F.max("delay_minutes").alias("reported_delay")
    )


def get_latest_cancellations(cancellations_df: DataFrame) -> DataFrame:
    """Return the highest `cancellation_id` for each flight."""
    max_cancellation_id = F.max("cancellation_id").alias("cancellation_id")
    return cancellations_df.groupBy("flight_id").agg(max_cancellation_id)


def passenger_counts(bookings_df: DataFrame) -> DataFrame:
    """Count confirmed bookings per flight as `passenger_count`. Pre-aggregated snapshots are returned as is."""
    if "passenger_count" in bookings_df.columns:
        return bookings_df
    confirmed_df = bookings_df.where(is_confirmed())
    return confirmed_df.groupBy("flight_id").agg(F.count("*").alias("passenger_count"))


def effective_delay(observed_minutes: Column) -> Column:
    """Return `reported_delay`, falling back to the observed delay and then to 0."""
    return F.coalesce(
        F.col("reported_delay"), observed_minutes.cast("bigint"), F.lit(0)
    )


def with_delay(flights_df: DataFrame, delays_df: DataFrame) -> DataFrame:
    """Add `reported_delay` and the effective `delay_minutes`."""
    joined_df = flights_df.join(get_max_reported_delays(delays_df), "flight_id", "left")
    return joined_df.withColumn("delay_minutes", effective_delay(observed_delay()))


def with_cancellation(flights_df: DataFrame, cancellations_df: DataFrame) -> DataFrame:
    """Add `cancellation_id` and `cancelled_flag`, which is true for a cancelled status or any cancellation record."""
    joined_df = flights_df.join(
        get_latest_cancellations(cancellations_df), "flight_id", "left"
    )
    is_cancelled = has_cancelled_status() | F.col("cancellation_id").isNotNull()
    return joined_df.withColumn("cancelled_flag", is_cancelled)


def with_passengers(flights_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Add `passenger_count`, defaulting to 0 for flights without confirmed bookings."""
    joined_df = flights_df.join(passenger_counts(bookings_df), "flight_id", "left")
    return joined_df.withColumn("passenger_count", F.zeroifnull("passenger_count"))


def exclude_cancelled(flights_df: DataFrame, cancellations_df: DataFrame) -> DataFrame:
    """Filter out flights that have a cancelled status or a cancellation record."""
    cancelled_ids_df = cancellations_df.select("flight_id").distinct()
    return flights_df.where(~has_cancelled_status()).join(
        cancelled_ids_df, "flight_id", "left_anti"
    )


def airport_lookups(
    airports_df: DataFrame, how: str, roles: Sequence[str] = tuple(_ROLE_ID_COLUMNS)
) -> list[Lookup]:
    """Build lookups that join the airport columns to flights as `origin_*` and `destination_*`."""

    def build_lookup(role: str) -> Lookup:
        aliases = [
            _ROLE_ID_COLUMNS[role] if name == "airport_id" else f"{role}_{name}"
            for name in airports_df.columns
        ]
        return Lookup(airports_df.toDF(*aliases), [_ROLE_ID_COLUMNS[role]], how)

    return [build_lookup(role) for role in roles]


def extract_flights(sources: Sources) -> DataFrame:
    """Return one row per flight whose airline and airports exist.

    The result contains `EXTRACT_COLUMNS`, `cancelled_flag`, and the flags `airline_valid`, `origin_valid`
    and `destination_valid`, which indicate whether each parent row passes validation. If the source
    timestamps were strings, `unreadable_times` is also retained.
    """
    airlines_df = sources.airlines.select(
        "airline_id",
        "airline_code",
        passes_rules(airline_rules()).alias("airline_valid"),
    )
    airports_df = sources.airports.select(
        "airport_id",
        F.col("airport_code").alias("code"),
        passes_rules(airport_rules()).alias("valid"),
    )
    parent_lookups = [
        Lookup(airlines_df, ["airline_id"], "inner"),
        *airport_lookups(airports_df, "inner"),
    ]
    flights_df = lookup_all(sources.flights, parent_lookups, "flight_id")
    flights_df = with_delay(flights_df, sources.flight_delays)
    flights_df = with_cancellation(flights_df, sources.flight_cancellations)
    flights_df = with_passengers(flights_df, sources.bookings)
    derived_columns = {
        "flight_status": F.col("status"),
        "calculated_duration": F.zeroifnull(flown_minutes()),
    }
    optional_columns = {UNREADABLE_TIMES_COLUMN} & set(flights_df.columns)
    return flights_df.withColumns(derived_columns).select(
        *EXTRACT_COLUMNS,
        "cancelled_flag",
        "airline_valid",
        "origin_valid",
        "destination_valid",
        *optional_columns,
    )


def get_valid_flights(sources: Sources) -> DataFrame:
    """Extract flights and apply `get_operational_flights`, for callers that may not need passenger counts.

    If the total number of bookings fits in a 32-bit integer, the `passenger_count` range check is skipped
    to avoid aggregating bookings just for validation.
    """
    rules = flight_rules()
    if (
        "booking_status" in sources.bookings.columns
        and sources.bookings.count() < 2**31
    ):
        rules = [rule for rule in rules if rule.column != "passenger_count"]
    return get_operational_flights(extract_flights(sources), rules)


def get_operational_flights(
    extract_df: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the extract's valid rows, using the same column names as converted feed rows.

    The flight date comes from the scheduled departure, while departure and arrival times are the actual
    ones. There are no weather columns.
    """
    return extract_df.where(passes_rules(rules or flight_rules())).select(
        "flight_id",
        strip(F.col("flight_number")).alias("flight_number"),
        F.col("scheduled_departure").cast("date").alias("flight_date"),
        date_key(F.col("scheduled_departure")).alias("date_key"),
        *(
            F.upper(name).alias(name)
            for name in ("airline_code", "origin_code", "destination_code")
        ),
        F.col("actual_departure").alias("departure_time"),
        F.col("actual_arrival").alias("arrival_time"),
        F.col("delay_minutes").try_cast("int").alias("delay_minutes"),
        F.col("calculated_duration").try_cast("int").alias("flight_duration_minutes"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        "cancelled_flag",
    )

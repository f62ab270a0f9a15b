"""Passenger connection analyses: onward flights, missed transfers and rebooking options."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import is_confirmed
from skyledger.functions.temporal import minutes_between
from skyledger.operators.joins import lookup, prefilter_by_keys
from skyledger.operators.ordered import with_running_aggregates
from skyledger.operators.timeline import (
    TIME_RESOLUTION,
    aggregate_events_in_range,
    join_nearest_event,
)
from skyledger.sources.operational import (
    ROUTE_ID_COLUMNS,
    with_cancellation,
    with_passengers,
)
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import materialize


def onward_flights(
    flights: DataFrame,
    min_transfer: timedelta = timedelta(minutes=45),
    max_transfer: timedelta = timedelta(minutes=180),
) -> DataFrame:
    """For each arrival, count the other flights that depart its airport within the transfer window.

    Counts are computed along a timeline, so the cost for a hub scales with its number of flights
    rather than its number of arrival-departure pairs.
    """
    legs = materialize(
        flights.select(
            "flight_id",
            "airline_id",
            *ROUTE_ID_COLUMNS,
            "actual_departure",
            "actual_arrival",
        )
    )
    arrivals = legs.withColumn("airport_id", F.col("arrival_airport_id"))
    departure_stats = aggregate_events_in_range(
        arrivals.dropna(subset=["airport_id", "actual_arrival"]),
        legs.withColumn("airport_id", F.col("departure_airport_id")),
        {"any": ["airport_id"], "same": ["airport_id", "airline_id"]},
        row_id="flight_id",
        row_time="actual_arrival",
        event_time="actual_departure",
        start=min_transfer,
        end=max_transfer,
    )

    # A flight with invalid timestamps and the same origin and destination can match itself.
    self_gap = F.col("actual_departure") - F.col("actual_arrival")
    is_self_match = (
        F.col("departure_airport_id") == F.col("airport_id")
    ) & self_gap.between(F.lit(min_transfer), F.lit(max_transfer))
    first_is_self_match = is_self_match & (
        F.col("any.first") == F.col("actual_departure")
    )

    def count_excluding_self(stats_col: str) -> Column:
        return F.zeroifnull(
            F.col(stats_col)["count"] - F.when(is_self_match, 1).otherwise(0)
        )

    return departure_stats.select(
        "flight_id",
        "airport_id",
        count_excluding_self("any").alias("onward_flights"),
        count_excluding_self("same").alias("same_airline_flights"),
        F.when(first_is_self_match, F.col("any.second"))
        .otherwise(F.col("any.first"))
        .alias("first_departure"),
    )


def find_transfers(
    sources: Sources,
    min_transfer_minutes: int = 30,
    max_gap: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each passenger's transfers between consecutive flights, with their outcomes.

    The `outcome` is `cancelled`, `unknown` (a timestamp is missing), `missed` (less than
    `min_transfer_minutes` to connect) or `made`. Itineraries are sorted in slices to handle skew,
    so a group account with a large share of all bookings is distributed across many tasks.
    """
    order_cols = ["scheduled_departure", "flight_id"]
    scheduled = sources.flights.where(F.col("scheduled_departure").isNotNull())
    flights = with_cancellation(scheduled, sources.flight_cancellations).select(
        *order_cols,
        *ROUTE_ID_COLUMNS,
        "actual_departure",
        "actual_arrival",
        "cancelled_flag",
    )
    bookings = (
        sources.bookings.where(is_confirmed())
        .select("booking_id", "passenger_id", "flight_id")
        .dropna()
    )
    legs = lookup(bookings, materialize(flights), ["flight_id"], "booking_id", "inner")
    leg = F.struct(
        *order_cols, "arrival_airport_id", "actual_arrival", "cancelled_flag"
    )
    leg_pairs = with_running_aggregates(
        legs, ["passenger_id"], [*order_cols, "booking_id"], maxima={"inbound": leg}
    )

    inbound = F.col("inbound")
    is_connection = (inbound["arrival_airport_id"] == F.col("departure_airport_id")) & (
        F.col("scheduled_departure") - inbound["scheduled_departure"] <= F.lit(max_gap)
    )
    transfer_minutes = minutes_between(
        inbound["actual_arrival"], F.col("actual_departure")
    )
    outcome = (
        F.when(inbound["cancelled_flag"] | F.col("cancelled_flag"), "cancelled")
        .when(transfer_minutes.isNull(), "unknown")
        .when(transfer_minutes < min_transfer_minutes, "missed")
        .otherwise("made")
    )
    is_double_booking = inbound["flight_id"] == F.col("flight_id")
    return leg_pairs.where(is_connection & ~is_double_booking).select(
        "passenger_id",
        inbound["flight_id"].alias("inbound_flight_id"),
        F.col("flight_id").alias("outbound_flight_id"),
        F.col("departure_airport_id").alias("airport_id"),
        transfer_minutes.alias("transfer_minutes"),
        outcome.alias("outcome"),
    )


def find_rebooking_options(
    sources: Sources, max_wait: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Return each cancelled flight's passenger count and the next non-cancelled flight on its route."""
    flagged = with_cancellation(sources.flights, sources.flight_cancellations)
    flights = materialize(
        flagged.select(
            "flight_id", *ROUTE_ID_COLUMNS, "scheduled_departure", "cancelled_flag"
        )
    )
    cancelled = materialize(flights.where("cancelled_flag"))
    alternatives = flights.where(~F.col("cancelled_flag")).select(
        *ROUTE_ID_COLUMNS,
        F.col("flight_id").alias("next_flight_id"),
        F.col("scheduled_departure").alias("next_departure"),
    )
    rebookings = join_nearest_event(
        cancelled,
        alternatives,
        ROUTE_ID_COLUMNS,
        row_id="flight_id",
        row_time="scheduled_departure",
        event_time="next_departure",
        nearest=TIME_RESOLUTION,
        farthest=max_wait,
        prefer_lowest=F.col("next_flight_id"),
    )
    wait_minutes = minutes_between(
        F.col("scheduled_departure"), F.col("next_departure")
    )
    return with_passengers(
        rebookings, prefilter_by_keys(sources.bookings, cancelled.select("flight_id"))
    ).select(
        "flight_id",
        F.col("passenger_count").alias("passengers"),
        "next_flight_id",
        wait_minutes.cast("int").alias("wait_minutes"),
    )

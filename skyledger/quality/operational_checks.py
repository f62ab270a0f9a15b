"""Data quality checks for the operational database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import (
    flown_minutes,
    has_cancelled_status,
    is_confirmed,
    observed_delay,
)
from skyledger.operators.histograms import histogram, with_median
from skyledger.operators.joins import lookup
from skyledger.sources.operational import (
    ROUTE_ID_COLUMNS,
    with_cancellation,
    with_delay,
)
from skyledger.sources.tables import Sources
from skyledger.warehouse.schema import Relationship

OPERATIONAL_RELATIONSHIPS = (
    Relationship("flights", "airline_id", "airlines", "airline_id"),
    Relationship("flights", "departure_airport_id", "airports", "airport_id"),
    Relationship("flights", "arrival_airport_id", "airports", "airport_id"),
    Relationship("flight_delays", "flight_id", "flights", "flight_id"),
    Relationship("flight_cancellations", "flight_id", "flights", "flight_id"),
    Relationship("bookings", "flight_id", "flights", "flight_id"),
)


def find_inconsistencies(sources: Sources, delay_tolerance: int = 15) -> DataFrame:
    """Find inconsistent timestamps, statuses and child rows, with one row per flight and `issue`."""
    double_booked = (
        sources.bookings.where(is_confirmed() & F.col("passenger_id").isNotNull())
        .groupBy("flight_id", "passenger_id")
        .count()
        .where(F.col("count") > 1)
        .select("flight_id", F.lit(True).alias("double_booked"))
        .distinct()
    )
    flights = with_delay(sources.flights, sources.flight_delays)
    flights = with_cancellation(flights, sources.flight_cancellations)
    departure = F.col("actual_departure")
    arrival = F.col("actual_arrival")
    has_cancellation_record = F.col("cancellation_id").isNotNull()
    issue_conditions = {
        "arrival_not_after_departure": arrival <= departure,
        "arrival_without_departure": arrival.isNotNull() & departure.isNull(),
        "cancelled_but_departed": departure.isNotNull() & F.col("cancelled_flag"),
        "record_without_status": has_cancellation_record & ~has_cancelled_status(),
        "status_without_record": has_cancelled_status() & ~has_cancellation_record,
        "delay_mismatch": F.abs(F.col("reported_delay") - observed_delay())
        > delay_tolerance,
        "double_booked": F.col("double_booked"),
    }
    detected_issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        flights.join(double_booked, "flight_id", "left")
        .select("flight_id", F.explode(detected_issues).alias("issue"), "status")
        .where(F.col("issue").isNotNull())
    )


def find_duration_outliers(
    flights: DataFrame,
    min_flights: int = 5,
    min_minutes: int = 15,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Find flights whose duration is an outlier relative to the exact median of their route.

    An outlier deviates by more than `min_minutes` and by more than `mad_multiplier` times the route's
    median absolute deviation (MAD). Both medians come from a histogram of whole minutes, so busy
    routes do not cause task skew. Routes with fewer than `min_flights` known durations are skipped.
    """
    durations = flights.select(
        "flight_id", *ROUTE_ID_COLUMNS, flown_minutes().alias("duration_minutes")
    ).dropna()
    bins = histogram(durations, ROUTE_ID_COLUMNS, "duration_minutes")
    bins = with_median(bins, ROUTE_ID_COLUMNS, "duration_minutes", "route_median")
    bins = bins.withColumn(
        "gap", F.abs(F.col("duration_minutes") - F.col("route_median"))
    )
    bins = with_median(bins, ROUTE_ID_COLUMNS, "gap", "route_deviation")
    is_outlier = F.col("gap") > F.greatest(
        F.lit(min_minutes), mad_multiplier * F.col("route_deviation")
    )
    join_keys = [*ROUTE_ID_COLUMNS, "duration_minutes"]
    outlier_bins = bins.where(is_outlier & (F.col("total_weight") >= min_flights))
    outlier_bins = outlier_bins.select(*join_keys, "route_median", "route_deviation")
    return lookup(durations, outlier_bins, join_keys, "flight_id", "inner").select(
        "flight_id", *outlier_bins.columns
    )

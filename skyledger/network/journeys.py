"""Earliest-arrival search over the flight network, using actual departure and arrival times."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import timestamp_ntz_literal
from skyledger.network.route_map import filter_distinct_endpoints
from skyledger.operators.frames import union_all
from skyledger.operators.graph import iterate
from skyledger.operators.joins import lookup
from skyledger.sources.operational import ROUTE_ID_COLUMNS
from skyledger.storage.scratch import materialize


def find_earliest_arrivals(
    flights: DataFrame,
    start: str,
    num_origins: int = 5,
    min_transfer: timedelta = timedelta(minutes=45),
) -> DataFrame:
    """Return the earliest arrival at every reachable airport from each of the busiest airports.

    Journeys depart at or after the ISO timestamp `start`, may have any number of legs, and require
    `min_transfer` between legs. Each iteration expands only the frontier (airports whose earliest
    arrival just improved), so a flight joins to at most one row per origin. Legs are materialized
    once, and each scan skips those outside the frontier's airport ID range or before its earliest
    `ready_at`.
    """
    valid_flights = filter_distinct_endpoints(flights).where(
        F.col("actual_arrival") > F.col("actual_departure")
    )
    top_origins = (
        valid_flights.groupBy(F.col("departure_airport_id").alias("origin_id"))
        .count()
        .orderBy(F.desc("count"), "origin_id")
        .limit(num_origins)
    )
    departure_time = F.col("actual_departure")
    eligible_flights = valid_flights.where(
        departure_time >= timestamp_ntz_literal(start)
    ).select("flight_id", *ROUTE_ID_COLUMNS, departure_time, "actual_arrival")
    legs = materialize(
        eligible_flights.sortWithinPartitions("departure_airport_id", departure_time)
    )

    def relax_edges(state: DataFrame) -> DataFrame:
        frontier = state.where("active").select(
            "origin_id",
            F.col("airport_id").alias("departure_airport_id"),
            (F.col("earliest_arrival") + F.lit(min_transfer)).alias("ready_at"),
        )

        def get_bound(agg_func: Callable[[str], Column], column: str) -> Column:
            return frontier.agg(agg_func(column)).scalar()

        airport_bounds = (
            get_bound(agg_func, "departure_airport_id") for agg_func in (F.min, F.max)
        )
        candidate_legs = legs.where(
            (departure_time >= get_bound(F.min, "ready_at"))
            & F.col("departure_airport_id").between(*airport_bounds)
        )
        direct_arrival = F.when(
            F.col("departure_airport_id") == F.col("origin_id"), F.col("actual_arrival")
        )
        candidate_arrivals = (
            lookup(
                candidate_legs, frontier, ["departure_airport_id"], "flight_id", "inner"
            )
            .where(F.col("actual_departure") >= F.col("ready_at"))
            .select(
                "origin_id",
                F.col("arrival_airport_id").alias("airport_id"),
                F.col("actual_arrival").alias("earliest_arrival"),
                direct_arrival.alias("earliest_direct"),
            )
        )
        previous_state = state.withColumn("best_before", F.col("earliest_arrival"))
        return (
            union_all([previous_state, candidate_arrivals])
            .groupBy("origin_id", "airport_id")
            .agg(
                F.min("earliest_arrival").alias("earliest_arrival"),
                F.min("earliest_direct").alias("earliest_direct"),
                (~F.min("earliest_arrival").eqNullSafe(F.min("best_before"))).alias(
                    "active"
                ),
            )
        )

    initial_state = top_origins.select(
        "origin_id",
        F.col("origin_id").alias("airport_id"),
        (timestamp_ntz_literal(start) - F.lit(min_transfer)).alias("earliest_arrival"),
        F.lit(None).cast("timestamp_ntz").alias("earliest_direct"),
        F.lit(True).alias("active"),
    )
    return iterate(initial_state, relax_edges).where(
        F.col("origin_id") != F.col("airport_id")
    )

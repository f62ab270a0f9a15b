"""Delay propagation from a late arrival to the same airline's next departure."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import ON_TIME_MINUTES
from skyledger.operators.graph import find_tree_roots
from skyledger.operators.joins import lookup
from skyledger.operators.timeline import join_nearest_event
from skyledger.sources.operational import ROUTE_ID_COLUMNS


def trace_delay_chains(
    flights: DataFrame, max_turnaround: timedelta = timedelta(minutes=90)
) -> DataFrame:
    """Return each late flight's likely cause and the root flight of its delay chain.

    The cause is the same airline's late flight that most recently arrived at the departure airport,
    within `max_turnaround`. A parent flight always departs before its child, so chains are acyclic.
    """
    departure_time = F.col("actual_departure")
    late_flights = flights.dropna(subset=["airline_id", *ROUTE_ID_COLUMNS]).where(
        (
            departure_time - F.col("scheduled_departure")
            > F.lit(timedelta(minutes=ON_TIME_MINUTES))
        )
        & (F.col("actual_arrival") > departure_time)
    )
    departures = late_flights.select(
        "airline_id", "departure_airport_id", "flight_id", departure_time
    )
    arrivals = late_flights.select(
        "airline_id", "arrival_airport_id", "flight_id", "actual_arrival"
    )
    parent_links = join_nearest_event(
        departures.toDF("airline_id", "airport_id", "node", "left_at"),
        arrivals.toDF("airline_id", "airport_id", "parent", "landed_at"),
        ["airline_id", "airport_id"],
        row_id="node",
        row_time="left_at",
        event_time="landed_at",
        nearest=timedelta(0),
        farthest=-max_turnaround,
        prefer_lowest=F.col("parent"),
    )
    chains = find_tree_roots(parent_links)
    chain_sizes = chains.groupBy("root").agg(F.count("*").alias("chain_flights"))
    return lookup(chains, chain_sizes, ["root"], "node", "inner").select(
        F.col("node").alias("flight_id"),
        F.col("parent").alias("cause_flight_id"),
        F.col("root").alias("root_flight_id"),
        "depth",
        "chain_flights",
    )

"""Route network topology. Flights are reduced to distinct routes before any iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import graph
from skyledger.operators.dedup import keep_first
from skyledger.operators.joins import lookup
from skyledger.storage.scratch import materialize


def filter_distinct_endpoints(flights: DataFrame) -> DataFrame:
    """Return flights whose departure and arrival airports are non-null and different."""
    return flights.where(F.col("departure_airport_id") != F.col("arrival_airport_id"))


def rank_airports(
    flights: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each airport's departures, arrivals and PageRank, weighting routes by flight count."""
    routes = filter_distinct_endpoints(flights).groupBy(
        F.col("departure_airport_id").alias("source"),
        F.col("arrival_airport_id").alias("target"),
    )
    ranks = graph.pagerank(
        routes.agg(F.count("*").alias("weight")), iterations, damping
    )
    return ranks.toDF("airport_id", "departures", "arrivals", "score")


def find_airline_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each airline's route network."""
    routes = _build_airline_edges(flights).select(
        F.col("source").alias("a"), F.col("target").alias("b")
    )
    components = graph.connected_components(routes)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("component_size")
    )
    return lookup(components, component_sizes, ["component"], "node", "inner").select(
        "node.*", F.col("component.airport_id").alias("component_id"), "component_size"
    )


def find_min_legs_from_hub(flights: DataFrame) -> DataFrame:
    """Return the minimum number of legs from each airline's busiest airport to every airport it serves.

    `previous_airport_id` is the predecessor on a shortest path. Both it and `legs` are null for
    unreachable airports.
    """
    routes = materialize(
        _build_airline_edges(flights).groupBy("source", "target").count()
    )
    departure_counts = routes.groupBy("source").agg(F.sum("count").alias("departures"))
    hubs = keep_first(
        departure_counts.select("source.*", "departures"),
        ["airline_id"],
        F.struct(-F.col("departures"), "airport_id"),
    )
    reachable = graph.breadth_first_search(
        routes, hubs.select(_airline_airport_node("airport_id").alias("node"))
    )
    hub_ids = (
        reachable.where(F.col("steps") == 0)
        .select("node.*")
        .toDF("airline_id", "hub_id")
    )
    nodes = routes.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    shortest_paths = nodes.join(reachable, "node", "left").select(
        "node.*",
        F.col("steps").alias("legs"),
        F.col("previous.airport_id").alias("previous_airport_id"),
    )
    return lookup(shortest_paths, hub_ids, ["airline_id"], "airport_id").select(
        "airline_id", "airport_id", "hub_id", "legs", "previous_airport_id"
    )


def _build_airline_edges(flights: DataFrame) -> DataFrame:
    """Convert flights to edges between (airline, airport) nodes, giving each airline a disjoint subgraph."""
    return (
        filter_distinct_endpoints(flights)
        .where(F.col("airline_id").isNotNull())
        .select(
            _airline_airport_node("departure_airport_id").alias("source"),
            _airline_airport_node("arrival_airport_id").alias("target"),
        )
    )


def _airline_airport_node(airport_col: str) -> Column:
    return F.struct("airline_id", F.col(airport_col).alias("airport_id"))

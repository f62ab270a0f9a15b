"""Job entry points that run the network analyses on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import route_map
from skyledger.network.carriers import resolve_carriers
from skyledger.network.delay_chains import trace_delay_chains
from skyledger.network.journeys import find_earliest_arrivals
from skyledger.sources.tables import Sources

JOURNEY_START = "2024-01-01"


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network, weighted by flight count."""
    return route_map.rank_airports(Sources.parquet(spark, data_dir).flights)


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return route_map.find_airline_components(Sources.parquet(spark, data_dir).flights)


def fewest_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs from each airline's main hub to every airport it serves."""
    return route_map.find_min_legs_from_hub(Sources.parquet(spark, data_dir).flights)


def earliest_arrival_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at every reachable airport from each of the five busiest airports."""
    return find_earliest_arrivals(
        Sources.parquet(spark, data_dir).flights, JOURNEY_START
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late departure back through late arrivals to the root flight of its delay chain."""
    return trace_delay_chains(Sources.parquet(spark, data_dir).flights)


def airline_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airline codes that likely refer to the same carrier, based on shared names."""
    sources = Sources.parquet(spark, data_dir)
    return resolve_carriers(sources.flight_feed, sources.airlines)

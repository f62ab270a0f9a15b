"""Entity resolution for airline codes that refer to the same carrier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import lookup
from skyledger.sources.feed import get_valid_rows


def resolve_carriers(feed: DataFrame, airlines: DataFrame) -> DataFrame:
    """Group codes from both sources that are transitively linked by name, ignoring case and padding.

    Names are also graph nodes, so a name shared by many codes adds one edge per code rather than
    one per pair. Codes sort before names, so each component's minimum node is its lowest code.
    """
    columns = ("airline_code", "airline_name")
    pairs = (
        get_valid_rows(feed)
        .select(*columns)
        .union(airlines.select(*columns))
        .distinct()
    )
    edges = pairs.select(
        _graph_node("airline_code").alias("a"), _graph_node("airline_name").alias("b")
    )
    components = connected_components(
        edges.where((F.col("a.text") != "") & (F.col("b.text") != ""))
    )
    is_name = F.col("node.is_name")
    component_sizes = components.groupBy("component").agg(
        F.count_if(~is_name).alias("carrier_codes"),
        F.count_if(is_name).alias("carrier_names"),
    )
    return lookup(
        components.where(~is_name), component_sizes, ["component"], "node", "inner"
    ).select(
        F.col("node.text").alias("airline_code"),
        F.col("component.text").alias("carrier_code"),
        "carrier_codes",
        "carrier_names",
    )


def _graph_node(column: str) -> Column:
    normalized = F.upper(strip(F.col(column)))
    return F.struct(
        F.lit(column == "airline_name").alias("is_name"), normalized.alias("text")
    )

"""Denormalized views and ad hoc SQL over the star schema."""

from collections import Counter
from collections.abc import Iterable

from pyspark.errors import ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.operators.joins import Lookup, lookup_all
from skyledger.warehouse.catalog import register_temp_views
from skyledger.warehouse.schema import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_ROUTE,
    DIM_WEATHER,
    FACT_FLIGHT,
    STAR_TABLES,
    Table,
)
from skyledger.warehouse.store import Warehouse

AIRPORT_ROLES = ("origin", "destination")


def airlines(warehouse: Warehouse) -> DataFrame:
    """Return the airline dimension with codes normalized to uppercase for matching."""
    return warehouse.read(DIM_AIRLINE).select(
        "airline_key",
        F.upper("airline_code").alias("airline_code"),
        "airline_name",
        F.col("country").alias("airline_country"),
    )


def get_airports_for_role(warehouse: Warehouse, role: str) -> DataFrame:
    """Return the airport dimension aliased for `role` (origin or destination), with uppercase codes."""
    return warehouse.read(DIM_AIRPORT).select(
        F.col("airport_key").alias(f"{role}_airport_key"),
        F.upper("airport_code").alias(f"{role}_code"),
        F.col("airport_name").alias(f"{role}_name"),
        F.col("city").alias(f"{role}_city"),
        F.col("country").alias(f"{role}_country"),
    )


def routes(warehouse: Warehouse) -> DataFrame:
    """Return the route dimension joined to its origin and destination airports."""
    return _join_airports(warehouse, warehouse.read(DIM_ROUTE), "route_key")


def get_flight_details(
    warehouse: Warehouse, weather: bool = True, facts: DataFrame | None = None
) -> DataFrame:
    """Return one row per fact, enriched with date, airline, airport and weather attributes.

    The weather dimension can be nearly as large as the fact table; pass `weather=False` if it is not needed.
    Pass `facts` to use instead of the full fact table, such as a single month or the archive.
    """
    dimensions = {
        "route_key": warehouse.read(DIM_ROUTE).drop("source"),
        "airline_key": airlines(warehouse),
        "date_key": warehouse.read(DIM_DATE).drop("source"),
    }
    if weather:
        dimensions["weather_key"] = warehouse.read(DIM_WEATHER).drop("source")
    lookups = [Lookup(dim_df, [join_key]) for join_key, dim_df in dimensions.items()]
    facts = lookup_all(
        warehouse.read(FACT_FLIGHT) if facts is None else facts, lookups, "flight_key"
    )
    return _join_airports(warehouse, facts, "flight_key").withColumnRenamed(
        "full_date", "flight_date"
    )


def count_rows_per_source(
    warehouse: Warehouse, tables: Iterable[Table] = STAR_TABLES
) -> Counter[tuple[str, str]]:
    """Count stored rows by table name and source."""
    combined_df = union_all(
        warehouse.read(table).withColumn("name", F.lit(table.name)) for table in tables
    )
    counts = combined_df.groupBy("name", "source").count().collect()
    return Counter(
        {(table_name, source): row_count for table_name, source, row_count in counts}
    )


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL query with the six star schema tables registered as temporary views.

    Only read-only queries are accepted, so a report cannot modify a table. Filtering on `date_key` or on
    any attribute of the joined `dim_date` enables partition pruning by month.
    """
    warehouse.require()
    register_temp_views(warehouse)
    try:
        warehouse.spark.sql(f"DESCRIBE QUERY {statement}")
    except ParseException as error:
        raise ValueError(f"Not a valid read-only query: {error}") from error
    return warehouse.spark.sql(statement)


def _join_airports(warehouse: Warehouse, df: DataFrame, id_column: str) -> DataFrame:
    lookups = [
        Lookup(get_airports_for_role(warehouse, role), [f"{role}_airport_key"])
        for role in AIRPORT_ROLES
    ]
    return lookup_all(df, lookups, id_column)

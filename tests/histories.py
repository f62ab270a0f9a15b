"""Build test warehouses by writing synthetic historical data directly to their tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import calendar_attributes
from skyledger.operators.concurrency import run_concurrently
from skyledger.warehouse import schema
from skyledger.warehouse.store import Warehouse

AIRLINES = ROUTES = 32
MONTHS = (202401, 202402, 202403)


def facts(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Generate facts keyed `first` through `last` across months, airlines and routes, with unique weather keys."""
    return spark.range(first, last + 1).selectExpr(
        "id AS flight_key",
        "int(20240101 + id % 3 * 100 + id % 28) AS date_key",
        f"int(pmod(hash(id, 1), {AIRLINES}) + 1) AS airline_key",
        f"int(pmod(hash(id, 2), {ROUTES}) * 1000 + 1) AS route_key",
        "int(id) AS weather_key",
        "hex(xxhash64(id)) AS flight_number",
        "int(id % 60) AS delay_minutes",
    )


def weather(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Generate distinct weather rows for the key range, with some nulls and values not ordered by key."""
    weather_df = spark.range(first, last + 1).selectExpr(
        "int(id) AS weather_key",
        "cast(id % 97 AS decimal(5,2)) AS temperature",
        "cast(id % 101 AS decimal(6,2)) AS rainfall",
        "cast(nullif(id % 103, 0) AS decimal(6,2)) AS wind_speed",
    )
    return weather_df.to(schema.DIM_WEATHER.schema)


def extend(warehouse: Warehouse, first: int, last: int) -> None:
    """Append fact and weather rows keyed `first` through `last`."""
    generators = {schema.FACT_FLIGHT: facts, schema.DIM_WEATHER: weather}
    _append_all(
        warehouse,
        {
            table: generate(warehouse.spark, first, last)
            for table, generate in generators.items()
        },
    )


def build_warehouse_with_history(
    spark: SparkSession, path, num_facts: int
) -> Warehouse:
    """Build a valid warehouse with `num_facts` fact rows."""
    warehouse = Warehouse(spark, path).create()
    ids_df = spark.range(ROUTES, numPartitions=1)
    first_quarter_df = spark.range(91, numPartitions=1)
    attribute_exprs = (
        "string(id) airline_code",
        "string(id) airport_code",
        "'A' airline_name",
        "'P' airport_name",
    )
    dimensions = {
        schema.DIM_DATE: first_quarter_df.withColumns(
            calendar_attributes(F.expr("date'2024-01-01' + int(id)"))
        ),
        schema.DIM_AIRLINE: ids_df.selectExpr("id + 1 airline_key", *attribute_exprs),
        schema.DIM_AIRPORT: ids_df.selectExpr("id airport_key", *attribute_exprs),
        schema.DIM_ROUTE: ids_df.selectExpr(
            "id * 1000 + 1 route_key",
            "id origin_airport_key",
            "0 destination_airport_key",
        ),
    }
    _append_all(warehouse, dimensions)
    extend(warehouse, 1, num_facts)
    return warehouse


def _append_all(warehouse: Warehouse, tables: dict[schema.Table, DataFrame]) -> None:
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.append, *table_and_df) for table_and_df in tables.items()),
    )

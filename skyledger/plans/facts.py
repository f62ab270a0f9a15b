"""Select new flights, assign their surrogate keys and append them to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import Lookup, fits_broadcast, lookup_all
from skyledger.plans.additions import InsertCounts, InsertPlan, CandidatesBySource
from skyledger.plans.dimensions import with_airport_keys
from skyledger.storage.scratch import Scratch
from skyledger.warehouse import views
from skyledger.warehouse.keys import NaturalKeyIndex
from skyledger.warehouse.schema import (
    DIM_ROUTE,
    DIM_WEATHER,
    FACT_FLIGHT,
    ROUTE_CODES,
    WEATHER_COLUMNS,
)
from skyledger.warehouse.store import Warehouse

# Flight fact columns, with codes in place of the dimensions' surrogate keys.
FLIGHT_COLUMNS = (
    "flight_number",
    "date_key",
    "airline_code",
    *ROUTE_CODES,
    "departure_time",
    "arrival_time",
    "delay_minutes",
    "flight_duration_minutes",
    "passenger_count",
    "cancelled_flag",
)
_PASSTHROUGH_COLUMNS = (
    *FLIGHT_COLUMNS,
    *WEATHER_COLUMNS,
    "source_file",
    "source_row",
    "load_order",
)


def choose_new_facts(
    warehouse: Warehouse, flights: CandidatesBySource, scratch: Scratch
) -> tuple[DataFrame, InsertCounts]:
    """Select the first flight per natural key that is neither stored nor archived, and assign its `flight_key`.

    Surrogate keys are consecutive and follow the load order. Nothing is written to the warehouse.
    """
    candidates = {
        source: df.select(
            *(name for name in df.columns if name in _PASSTHROUGH_COLUMNS)
        )
        for source, df in flights.items()
    }
    key_index = NaturalKeyIndex(warehouse, FACT_FLIGHT)
    plan = InsertPlan(
        candidates,
        warehouse.identity,
        key_index,
        sift=lambda df: key_index.sift(df, scratch),
    )
    return plan.save_with_keys(warehouse, FACT_FLIGHT, scratch, in_load_order=True)


def store_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Resolve dimension keys and append the facts. The dimension members must already exist."""
    lookups = [
        Lookup(
            views.airlines(warehouse).select("airline_code", "airline_key"),
            ["airline_code"],
        ),
        Lookup(warehouse.read(DIM_ROUTE).drop("source"), DIM_ROUTE.natural_key),
    ]
    required_keys = {
        key: F.coalesce(
            key, F.raise_error(f"A fact has no {key}: store its dimensions first")
        )
        for key in ("airline_key", "route_key")
    }
    with Scratch(warehouse.spark) as scratch:
        if set(WEATHER_COLUMNS) <= set(facts.columns):
            lookups.append(
                Lookup(
                    get_weather_lookup(warehouse, facts, scratch),
                    WEATHER_COLUMNS,
                    null_safe=True,
                )
            )
        keyed_df = lookup_all(
            with_airport_keys(warehouse, facts, "flight_key"), lookups, "flight_key"
        )
        warehouse.append(FACT_FLIGHT, keyed_df.withColumns(required_keys))
    NaturalKeyIndex(warehouse, FACT_FLIGHT).follow(facts)


def get_weather_lookup(
    warehouse: Warehouse, facts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the weather dimension, pruned to a close superset of the needed rows if too large to broadcast."""
    weather_df = warehouse.read(DIM_WEATHER).drop("source")
    if fits_broadcast(weather_df):
        return weather_df
    return scratch.save(NaturalKeyIndex(warehouse, DIM_WEATHER).matching(facts)).rows

"""Insert new members into the dimension tables.

Existing members are never updated, so every step is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import calendar_attributes
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.joins import Lookup, lookup_all
from skyledger.plans.additions import InsertCounts, InsertPlan, CandidatesBySource
from skyledger.storage.scratch import Scratch
from skyledger.warehouse import views
from skyledger.warehouse.keys import NaturalKeyIndex
from skyledger.warehouse.schema import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_ROUTE,
    DIM_WEATHER,
    ROUTE_CODES,
    WEATHER_COLUMNS,
    Table,
)
from skyledger.warehouse.store import Warehouse


def add_dates(warehouse: Warehouse, flights: CandidatesBySource) -> InsertCounts:
    """Insert each new `flight_date`, without filling gaps between dates."""
    dates = {
        source: df.select(F.col("flight_date").alias("full_date"))
        for source, df in flights.items()
    }
    with Scratch(warehouse.spark) as scratch:
        new_df, counts = InsertPlan(
            dates, ["full_date"], warehouse.read(DIM_DATE)
        ).save(scratch)
        return _store_members(
            warehouse,
            DIM_DATE,
            new_df.withColumns(calendar_attributes(F.col("full_date"))),
            counts,
        )


def add_airlines(warehouse: Warehouse, candidates: CandidatesBySource) -> InsertCounts:
    """Insert the first candidate for each new airline code, ignoring case."""
    return _add_members_by_code(warehouse, DIM_AIRLINE, "airline_code", candidates)


def add_airports(warehouse: Warehouse, candidates: CandidatesBySource) -> InsertCounts:
    """Insert the first candidate for each new airport code, ignoring case."""
    return _add_members_by_code(warehouse, DIM_AIRPORT, "airport_code", candidates)


def add_airports_and_routes(
    warehouse: Warehouse, airports: CandidatesBySource, flights: CandidatesBySource
) -> tuple[InsertCounts, InsertCounts]:
    """Insert new airports, then the flights' new routes (directed origin-destination pairs)."""
    route_candidates = {
        source: df.select(*ROUTE_CODES) for source, df in flights.items()
    }
    route_plan = InsertPlan(route_candidates, ROUTE_CODES, views.routes(warehouse))
    with Scratch(warehouse.spark) as scratch:
        airport_counts, (new_routes_df, route_counts) = run_concurrently(
            warehouse.spark,
            lambda: add_airports(warehouse, airports),
            lambda: route_plan.save_with_keys(warehouse, DIM_ROUTE, scratch),
        )
        keyed_routes_df = with_airport_keys(warehouse, new_routes_df, "route_key")
        return airport_counts, _store_members(
            warehouse, DIM_ROUTE, keyed_routes_df, route_counts
        )


def add_weather(warehouse: Warehouse, readings: CandidatesBySource) -> InsertCounts:
    """Insert new combinations of the five weather values, using null-safe equality and skipping all-null rows."""
    candidates = {
        source: df.select(*WEATHER_COLUMNS).dropna(how="all")
        for source, df in readings.items()
    }
    key_index = NaturalKeyIndex(warehouse, DIM_WEATHER)
    with Scratch(warehouse.spark) as scratch:
        new_df, counts = InsertPlan(
            candidates, WEATHER_COLUMNS, key_index
        ).save_with_keys(warehouse, DIM_WEATHER, scratch)
        if counts.rows.total():
            warehouse.append(DIM_WEATHER, new_df)
            key_index.follow(new_df)
    return counts


def with_airport_keys(warehouse: Warehouse, rows: DataFrame, row_id: str) -> DataFrame:
    """Add the airport surrogate keys for `origin_code` and `destination_code`."""
    lookups = []
    for role in views.AIRPORT_ROLES:
        keys_df = views.get_airports_for_role(warehouse, role).select(
            f"{role}_code", f"{role}_airport_key"
        )
        lookups.append(Lookup(keys_df, [f"{role}_code"]))
    return lookup_all(rows, lookups, row_id)


def _add_members_by_code(
    warehouse: Warehouse, table: Table, code: str, candidates: CandidatesBySource
) -> InsertCounts:
    normalized_code = F.upper(code).alias("_code")
    normalized_candidates = {
        source: df.select("*", normalized_code) for source, df in candidates.items()
    }
    plan = InsertPlan(
        normalized_candidates, ["_code"], warehouse.read(table).select(normalized_code)
    )
    with Scratch(warehouse.spark) as scratch:
        return _store_members(
            warehouse, table, *plan.save_with_keys(warehouse, table, scratch)
        )


def _store_members(
    warehouse: Warehouse, table: Table, new_df: DataFrame, counts: InsertCounts
) -> InsertCounts:
    if counts.rows.total():
        warehouse.append(table, new_df)
    return counts

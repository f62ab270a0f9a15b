"""Predefined maintenance jobs that run on a directory of source tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import month_key
from skyledger.maintenance import late_changes, repairs
from skyledger.maintenance.compaction import compact_facts, get_fact_file_positions
from skyledger.maintenance.corrections import (
    BOOKKEEPING_COLUMNS,
    corrected_flights,
    merge_corrections,
)
from skyledger.maintenance.daily_summary import daily_summary, refresh_summary
from skyledger.maintenance.name_history import build_name_history
from skyledger.maintenance.quarantine import replay_quarantine, default_repairs
from skyledger.maintenance.retention import archive_facts, read_live_and_archived_facts
from skyledger.maintenance.weather_backfill import with_departure_weather
from skyledger.maintenance.withdrawal import withdraw_files
from skyledger.operators.joins import lookup
from skyledger.plans.deliveries import load_deliveries, split_deliveries
from skyledger.plans.facts import FLIGHT_COLUMNS
from skyledger.plans.loads import load_feed, load_operational
from skyledger.plans.queries import (
    DELIVERY_CUTOFFS,
    build_airport_warehouse,
    build_flight_warehouse,
)
from skyledger.plans.sync import sync
from skyledger.sources.tables import Sources
from skyledger.sources.weather import READING_COLUMNS
from skyledger.storage.scratch import materialize, scratch_path
from skyledger.storage.versions import publish_table
from skyledger.warehouse.schema import FACT_FLIGHT, ROUTE_CODES, WEATHER_COLUMNS
from skyledger.warehouse.store import create_scratch_warehouse
from skyledger.warehouse.views import get_flight_details

# Child rows dated at or after this cutoff are treated as late-arriving changes.
LATE_CHANGES_CUTOFF = "2024-03-01"
# Facts before this date are archived, and the files received in this month are withdrawn.
RETENTION_CUTOFF = date(2024, 1, 15)
WITHDRAWN_MONTH = 202311

_FACT_SUMMARY_COLUMNS = (
    "date_key",
    "airline_code",
    "origin_code",
    "destination_code",
    "delay_minutes",
    "passenger_count",
    "cancelled_flag",
    "weather_condition",
)


def fact_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three feed deliveries into a flight table, keeping the latest correction for each flight."""
    table = corrected_flights(spark, scratch_path(spark, "corrected_flights"))
    deliveries = split_deliveries(
        Sources.parquet(spark, data_dir).flight_feed, DELIVERY_CUTOFFS
    )
    for delivery_number, delivery in enumerate(deliveries, start=1):
        merge_corrections(table, delivery, f"delivery {delivery_number}")
    return table.read().drop(*BOOKKEEPING_COLUMNS)


def oltp_late_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the flights as of a cutoff, merge late-arriving events, and return the changes."""
    sources = Sources.parquet(spark, data_dir)
    initial_events, late_events = late_changes.split_events(
        sources, LATE_CHANGES_CUTOFF
    )
    table = late_changes.flight_states(spark, scratch_path(spark, "flight_states"))
    late_changes.store_flights(table, sources.flights, initial_events, "initial state")
    return late_changes.merge_events(
        table, sources.flights, late_events, "late changes"
    )


def airport_placeholder_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport dimension, then overwrite its placeholders with real names."""
    sources = Sources.parquet(spark, data_dir)
    return repairs.repair_airports(
        build_airport_warehouse(spark, sources), sources.airports
    )


def overnight_arrival_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then move overnight arrivals to the next day; return the repaired facts."""
    warehouse = create_scratch_warehouse(spark)
    feed = Sources.parquet(spark, data_dir).flight_feed
    load_feed(warehouse, feed)
    return repairs.repair_overnight_arrivals(warehouse, feed)


def airline_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each airline's name and country with its validity period (SCD Type 2)."""
    history = build_name_history(Sources.parquet(spark, data_dir).flight_feed)
    return publish_table(history, scratch_path(spark, "airline_name_history"))


def flight_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each operational flight with the latest weather reading at its departure airport."""
    sources = Sources.parquet(spark, data_dir)
    flights = with_departure_weather(
        sources.flights, sources.airports, sources.weather_responses
    )
    columns = ("flight_id", "response_id", "age_minutes", *READING_COLUMNS)
    return publish_table(
        flights.select(*columns), scratch_path(spark, "flight_weather")
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three feed deliveries, refreshing the daily airline summary table after each."""
    warehouse = create_scratch_warehouse(spark)
    summary = daily_summary(spark, scratch_path(spark, "daily_summary"))
    deliveries = split_deliveries(
        Sources.parquet(spark, data_dir).flight_feed, DELIVERY_CUTOFFS
    )
    load_deliveries(
        warehouse, deliveries, after_each=partial(refresh_summary, summary, warehouse)
    )
    return summary.read()


def fact_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, archive expired facts and sync again; return every fact with its location."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir)
    sync(warehouse, sources, verify=False).raise_for_failure()
    archive_facts(warehouse, scratch_path(spark, "archive"), RETENTION_CUTOFF)
    sync(warehouse, sources).raise_for_failure()
    return read_live_and_archived_facts(warehouse).select(
        "flight_number", "location", "flight_key", *_FACT_SUMMARY_COLUMNS
    )


def feed_delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw one month's feed files from a loaded warehouse; return each removed fact's replacement."""
    sources = Sources.parquet(spark, data_dir)
    files = sources.flight_feed.where(
        month_key(F.col("received_at")) == WITHDRAWN_MONTH
    )
    replacements = withdraw_files(
        build_flight_warehouse(spark, data_dir), sources, files
    )
    return replacements.select(
        "flight_number",
        "old_src_order",
        "successor",
        "successor_id",
        *_FACT_SUMMARY_COLUMNS,
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact files from four loads; return every fact with its file number and row position."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir)
    load_deliveries(warehouse, split_deliveries(sources.flight_feed, DELIVERY_CUTOFFS))
    load_operational(warehouse, sources)
    compact_facts(warehouse)
    flight_number_col, *other_cols = FLIGHT_COLUMNS
    facts = get_flight_details(warehouse, facts=get_fact_file_positions(warehouse))
    return facts.select(
        flight_number_col,
        "flight_key",
        "file_no",
        "row_no",
        *other_cols,
        *WEATHER_COLUMNS,
    )


def feed_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then repair and load its quarantined rows; return each row's outcome."""
    warehouse = create_scratch_warehouse(spark)
    load_feed(warehouse, Sources.parquet(spark, data_dir).flight_feed)
    previous_max_key = warehouse.highest(FACT_FLIGHT)
    replayed = replay_quarantine(warehouse, default_repairs()).rows
    new_facts = warehouse.read(FACT_FLIGHT).where(
        F.col("flight_key") > previous_max_key
    )
    details = get_flight_details(warehouse, facts=new_facts).select(
        "flight_key",
        "flight_number",
        "date_key",
        "airline_code",
        "airline_name",
        *ROUTE_CODES,
        "delay_minutes",
        "cancelled_flag",
        *WEATHER_COLUMNS,
    )
    outcomes = replayed.select(
        F.col("source_row").alias("src_order"),
        "outcome",
        "violations_left",
        "flight_key",
    )
    return lookup(outcomes, materialize(details), ["flight_key"], "src_order").drop(
        "flight_key"
    )

"""Predefined load jobs. Each populates a scratch warehouse from a directory of source tables."""

from contextlib import suppress
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.operators.joins import unseen
from skyledger.plans import dimensions, loads, staging
from skyledger.plans.deliveries import (
    load_clean_files,
    load_deliveries,
    split_deliveries,
)
from skyledger.plans.facts import FLIGHT_COLUMNS
from skyledger.plans.staging import FEED, OLTP
from skyledger.plans.sync import ALL_SOURCES, FLIGHT_SOURCES, sync
from skyledger.sources.csv_files import read_documents
from skyledger.sources.feed import get_feed_flights, feed_rules
from skyledger.sources.operational import extract_flights, get_valid_flights
from skyledger.sources.tables import CHILD_TABLES, Sources
from skyledger.storage.scratch import materialize_all
from skyledger.warehouse import schema, views
from skyledger.warehouse.schema import ROUTE_CODES, WEATHER_COLUMNS
from skyledger.warehouse.store import (
    KEY_BY_NUMBER,
    KEY_BY_NUMBER_AND_DATE,
    Warehouse,
    create_scratch_warehouse,
)

# Start dates of the second and third feed deliveries.
DELIVERY_CUTOFFS = ("2024-01-01", "2024-03-01")

_COUNT_COLUMNS = (
    "rows_read",
    "rejected",
    "skipped_stored",
    "skipped_duplicate",
    "inserted",
)


def build_flight_warehouse(
    spark: SparkSession, data_dir: str, natural_key: tuple[str, ...] = KEY_BY_NUMBER
) -> Warehouse:
    """Build a scratch warehouse from both flight sources, giving the same facts as a full sync."""
    warehouse = create_scratch_warehouse(spark, natural_key)
    result = sync(
        warehouse, Sources.parquet(spark, data_dir), FLIGHT_SOURCES, verify=False
    )
    result.raise_for_failure()
    return warehouse


def feed_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight feed into the star schema and return the stored facts."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_feed(warehouse, Sources.parquet(spark, data_dir).flight_feed)
    return views.get_flight_details(warehouse).select(*FLIGHT_COLUMNS, *WEATHER_COLUMNS)


def feed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the outstations' raw CSV files into the star schema and return the stored facts."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_feed(
        warehouse, read_documents(Sources.parquet(spark, data_dir).feed_drops)
    )
    facts_df = views.get_flight_details(warehouse).select(
        *FLIGHT_COLUMNS, *WEATHER_COLUMNS
    )
    return facts_df.drop("passenger_count")


def weather_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather service responses and return the weather dimension."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_weather(warehouse, Sources.parquet(spark, data_dir).weather_responses)
    return warehouse.read(schema.DIM_WEATHER).drop("source")


def oltp_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operational tables into the star schema and return the stored facts."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_operational(warehouse, Sources.parquet(spark, data_dir))
    return views.get_flight_details(warehouse, weather=False).select(
        *FLIGHT_COLUMNS, "weather_key"
    )


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three sources into one star schema, verify its keys and return the stored facts."""
    warehouse = create_scratch_warehouse(spark)
    sync(warehouse, Sources.parquet(spark, data_dir)).raise_for_failure()
    return views.get_flight_details(warehouse).select(
        "flight_number",
        "date_key",
        "airline_code",
        "airline_name",
        "origin_code",
        "origin_country",
        "destination_code",
        "departure_time",
        "arrival_time",
        "delay_minutes",
        "flight_duration_minutes",
        "passenger_count",
        "cancelled_flag",
        *WEATHER_COLUMNS,
    )


def warehouse_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync twice and return the audit log, in which the second run inserts nothing."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir)
    sync(warehouse, sources, verify=False).raise_for_failure()
    sync(warehouse, sources).raise_for_failure()
    return warehouse.read(schema.LOAD_AUDIT).select("run_no", "source", *_COUNT_COLUMNS)


def warehouse_sync_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each source all-or-nothing, and return its status and the table row counts after its load."""
    warehouse = create_scratch_warehouse(spark)
    sync(warehouse, Sources.parquet(spark, data_dir), strict=True, verify=False)
    tables_by_metric = {
        "facts_after": schema.FACT_FLIGHT,
        "airlines_after": schema.DIM_AIRLINE,
        "weather_after": schema.DIM_WEATHER,
    }
    row_counts = views.count_rows_per_source(warehouse, tables_by_metric.values())

    def get_cumulative_row_count(table: schema.Table) -> Column:
        running_totals = accumulate(
            row_counts[table.name, source] for source in ALL_SOURCES
        )
        return F.element_at(F.lit(list(running_totals)), F.col("position")).cast(
            "bigint"
        )

    audit_df = warehouse.read(schema.LOAD_AUDIT).select(
        "source", "position", "status", "invalid_rows"
    )
    return audit_df.withColumns(
        {
            name: get_cumulative_row_count(table)
            for name, table in tables_by_metric.items()
        }
    )


def feed_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in three deliveries and return the load counts for each."""
    warehouse = create_scratch_warehouse(spark)
    feed = Sources.parquet(spark, data_dir).flight_feed
    load_deliveries(warehouse, split_deliveries(feed, DELIVERY_CUTOFFS))
    return warehouse.read(schema.LOAD_AUDIT).select(
        F.col("run_no").alias("batch_no"),
        *_COUNT_COLUMNS,
        "new_dates",
        "new_airlines",
        "new_airports",
        "new_routes",
        "new_weather",
    )


def feed_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed files with no invalid rows, and return each file's validation result."""
    return load_clean_files(
        create_scratch_warehouse(spark), Sources.parquet(spark, data_dir).flight_feed
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return one row per violation."""
    warehouse = create_scratch_warehouse(spark)
    feed = Sources.parquet(spark, data_dir).flight_feed
    rejects = staging.get_rejected_rows(
        feed, feed_rules(), FEED, F.col("file_name"), "src_order"
    )
    loads.quarantine(warehouse, rejects)
    return warehouse.read(schema.QUARANTINE).select(
        F.col("source_row").alias("src_order"),
        F.inline("violations"),
        F.col("source_file").alias("file_name"),
    )


def oltp_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid operational rows and return one row per violation."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir)
    rejects = [
        staging.get_rejected_flights(extract_flights(sources)),
        staging.get_rejected_parent_rows(sources),
    ]
    loads.quarantine(warehouse, union_all(rejects))
    return warehouse.read(schema.QUARANTINE).select(
        F.col("source_file").alias("table_name"),
        F.col("source_row").alias("row_id"),
        F.inline("violations"),
    )


def date_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the feed flights, then from the operational flights."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir, optional=CHILD_TABLES)
    dimensions.add_dates(warehouse, {FEED: get_feed_flights(sources.flight_feed)})
    dimensions.add_dates(warehouse, {OLTP: get_valid_flights(sources)})
    return warehouse.read(schema.DIM_DATE).drop("source")


def airline_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension from the feed, then from the operational table."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir)
    feed_airlines_df = staging.feed_airline_candidates(
        get_feed_flights(sources.flight_feed), "src_order"
    )
    dimensions.add_airlines(warehouse, {FEED: feed_airlines_df})
    dimensions.add_airlines(
        warehouse, {OLTP: staging.operational_airline_candidates(sources.airlines)}
    )
    return warehouse.read(schema.DIM_AIRLINE)


def build_airport_warehouse(spark: SparkSession, sources: Sources) -> Warehouse:
    """Build a scratch warehouse containing only the airports from both flight sources."""
    warehouse = create_scratch_warehouse(spark)
    feed_airports_df = staging.feed_airport_candidates(
        get_feed_flights(sources.flight_feed), "src_order"
    )
    dimensions.add_airports(warehouse, {FEED: feed_airports_df})
    dimensions.add_airports(
        warehouse, {OLTP: staging.operational_airport_candidates(sources.airports)}
    )
    return warehouse


def airport_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension: placeholders for the feed's codes, then the other airports."""
    return build_airport_warehouse(spark, Sources.parquet(spark, data_dir)).read(
        schema.DIM_AIRPORT
    )


def route_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension, and the airports it references, from both flight sources."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir, optional=CHILD_TABLES)
    route_columns = (*ROUTE_CODES, "origin_spelling", "destination_spelling")
    feed_routes_df, oltp_routes_df = materialize_all(
        get_feed_flights(sources.flight_feed)
        .groupBy(*route_columns)
        .agg(F.min("src_order").alias("src_order")),
        get_valid_flights(sources).select(*ROUTE_CODES).distinct(),
    )
    feed_airports_df = staging.feed_airport_candidates(feed_routes_df, "src_order")
    dimensions.add_airports_and_routes(
        warehouse, {FEED: feed_airports_df}, {FEED: feed_routes_df}
    )
    oltp_airports_df = staging.operational_airport_candidates(sources.airports)
    dimensions.add_airports_and_routes(
        warehouse, {OLTP: oltp_airports_df}, {OLTP: oltp_routes_df}
    )
    return views.routes(warehouse).select(
        "route_key",
        "origin_airport_key",
        "destination_airport_key",
        *ROUTE_CODES,
        "source",
    )


def weather_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather dimension from the feed, then from the weather service."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir)
    dimensions.add_weather(warehouse, {FEED: get_feed_flights(sources.flight_feed)})
    loads.load_weather(warehouse, sources.weather_responses)
    return warehouse.read(schema.DIM_WEATHER)


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight sources sequentially and return each fact's surrogate key and source row ID."""

    def get_source_row_id(source: str) -> Column:
        return F.when(F.col("source") == source, F.col("source_row"))

    warehouse = create_scratch_warehouse(spark)
    sources = Sources.parquet(spark, data_dir, optional=CHILD_TABLES)
    loads.load_feed(warehouse, sources.flight_feed)
    loads.load_operational(warehouse, sources)
    return warehouse.read(schema.FACT_FLIGHT).select(
        "flight_key",
        "flight_number",
        "source",
        get_source_row_id(FEED).alias("src_order"),
        get_source_row_id(OLTP).alias("flight_id"),
    )


def dated_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both flight sources, deduplicating by flight number and date."""
    warehouse = build_flight_warehouse(spark, data_dir, KEY_BY_NUMBER_AND_DATE)
    return views.get_flight_details(warehouse, weather=False).select(
        *KEY_BY_NUMBER_AND_DATE,
        "source",
        "airline_code",
        *ROUTE_CODES,
        "delay_minutes",
        "passenger_count",
        "cancelled_flag",
    )

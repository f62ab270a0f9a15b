"""The flight mart: the star schema denormalized into one wide table, partitioned by year and month."""

import json
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.punctuality import total
from skyledger.operators.concurrency import run_concurrently
from skyledger.storage.files import Folder
from skyledger.warehouse.schema import FACT_FLIGHT, WEATHER_COLUMNS
from skyledger.warehouse.store import Warehouse
from skyledger.warehouse.views import get_flight_details

_SCHEMA_FILE = "_schema.json"
_SURROGATE_KEYS = (
    "airline_key",
    "route_key",
    "weather_key",
    "origin_airport_key",
    "destination_airport_key",
)


def export_mart(
    warehouse: Warehouse, path: str, months: Collection[int] | None = None
) -> int:
    """Publish all months, or the given `yyyyMM` ones, and return the number of rows written.

    The mart is plain Parquet in `<path>/year=.../month=...`. Each export is written to a hidden staging
    directory, and its partitions are swapped in only after its row count is verified against the warehouse.
    Replaced partitions are backed up under `<path>/_exports`; other partitions are untouched. The swap is
    not atomic: a failure between the two moves leaves one month missing until it is exported again.
    """
    spark = warehouse.spark
    mart_dir = Folder(warehouse.spark, path)
    facts = warehouse.read(FACT_FLIGHT, months)
    mart_df = get_flight_details(warehouse, facts=facts).drop(*_SURROGATE_KEYS)
    export_path = mart_dir.child(
        f"_exports/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
    staging_dir = Folder(spark, f"{export_path}/draft")
    backup_dir = Folder(spark, f"{export_path}/replaced")

    def write_and_count() -> int:
        mart_df.hint("rebalance", "year", "month").write.partitionBy(
            "year", "month"
        ).parquet(staging_dir.path)
        return spark.read.schema(mart_df.schema).parquet(staging_dir.path).count()

    written_count, fact_count = run_concurrently(spark, write_and_count, facts.count)
    if written_count != fact_count:
        raise RuntimeError(
            f"The export has {written_count} rows for {fact_count} facts and was not published"
        )

    staged_months = _list_months(staging_dir)
    existing_months = _list_months(mart_dir)
    for month in sorted(staged_months | existing_months if months is None else months):
        if month in existing_months:
            _move_month(month, mart_dir, backup_dir)
        if month in staged_months:
            _move_month(month, staging_dir, mart_dir)
    if not mart_dir.holds(_SCHEMA_FILE):
        mart_dir.publish_text(_SCHEMA_FILE, mart_df.schema.json())
    return written_count


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the published Parquet files with the saved schema, so an empty mart still has its columns."""
    mart_dir = Folder(spark, path)
    if not mart_dir.holds(_SCHEMA_FILE):
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return spark.read.schema(
        StructType.fromJson(json.loads(mart_dir.read_text(_SCHEMA_FILE)))
    ).parquet(path)


def mart_manifest(mart_df: DataFrame) -> DataFrame:
    """Compute monthly summary statistics that downstream consumers can reconcile against."""
    has_weather = F.greatest(*(F.isnotnull(name) for name in WEATHER_COLUMNS))
    route_stats = mart_df.groupBy(
        "year", "month", "airline_code", "origin_code", "destination_code"
    ).agg(
        F.count("*").alias("flights"),
        F.count_if(has_weather).alias("flights_with_weather"),
        total("passenger_count").alias("passengers"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    return route_stats.groupBy("year", "month").agg(
        F.sum("flights").alias("flights"),
        F.count_distinct("airline_code").alias("airlines"),
        F.count_distinct("origin_code", "destination_code").alias("routes"),
        F.sum("flights_with_weather").alias("flights_with_weather"),
        F.sum("passengers").alias("passengers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _list_months(root: Folder) -> set[int]:
    return {
        100 * int(year.removeprefix("year=")) + int(month.removeprefix("month="))
        for year in root.names()
        if year.startswith("year=")
        for month in Folder(root.spark, root.child(year)).names()
        if month.startswith("month=")
    }


def _move_month(month: int, source: Folder, target: Folder) -> None:
    source_year_dir, target_year_dir = (
        Folder(root.spark, root.child(f"year={month // 100}"))
        for root in (source, target)
    )
    target_year_dir.create()
    source_year_dir.hand_over(f"month={month % 100}", target_year_dir)

"""A daily summary table per airline, refreshed incrementally from the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.punctuality import punctuality_counters
from skyledger.functions.temporal import date_of_key
from skyledger.operators.joins import lookup
from skyledger.storage.merged_table import (
    DAYS_PER_PARTITION,
    MergedTable,
    partition_by_days,
)
from skyledger.warehouse import views
from skyledger.warehouse.schema import FACT_FLIGHT
from skyledger.warehouse.store import Warehouse

_SCHEMA = """date_key int, airline_code string, flights bigint, cancelled_flights bigint,
    on_time_flights bigint, total_delay_minutes bigint, last_batch int"""


def daily_summary(
    spark: SparkSession, path: str, partition_days: int = DAYS_PER_PARTITION
) -> MergedTable:
    """Return the summary table at `path`."""
    partition_expr = partition_by_days(date_of_key(F.col("date_key")), partition_days)
    return MergedTable(spark, path, _SCHEMA, partition_expr, _combine)


def refresh_summary(summary: MergedTable, warehouse: Warehouse, batch_no: int) -> None:
    """Merge in the facts loaded since the last refresh, tagging the affected summary rows with `batch_no`.

    Fact keys increase monotonically, so the summary stores the highest processed key as a high-water mark.
    No fact is double-counted or missed, even if a load or refresh is interrupted.
    """
    high_water_mark = summary.last_batch(FACT_FLIGHT.name)
    max_flight_key = warehouse.highest(FACT_FLIGHT)
    increment_df = (
        warehouse.read(FACT_FLIGHT)
        .where(F.col("flight_key").between(high_water_mark + 1, max_flight_key))
        .groupBy("date_key", "airline_key")
        .agg(
            *(
                F.sum(value).alias(name)
                for name, value in punctuality_counters().items()
            )
        )
        .withColumn("last_batch", F.lit(batch_no))
    )
    enriched_df = lookup(
        increment_df, views.airlines(warehouse), ["airline_key"], "date_key"
    )
    summary.merge(enriched_df, FACT_FLIGHT.name, max_flight_key)


def _combine(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in punctuality_counters()]
    return rows.groupBy("date_key", "airline_code").agg(
        *sums, F.max("last_batch").alias("last_batch")
    )

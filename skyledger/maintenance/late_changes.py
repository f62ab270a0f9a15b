"""Update stored flight state with late-arriving delay reports, bookings and cancellations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.punctuality import (
    has_cancelled_status,
    is_confirmed,
    observed_delay,
    total,
)
from skyledger.functions.temporal import timestamp_ntz_literal
from skyledger.operators.frames import union_all
from skyledger.sources.operational import effective_delay
from skyledger.sources.tables import Sources
from skyledger.storage.merged_table import (
    DAYS_PER_PARTITION,
    MergedTable,
    partition_by_days,
)

_SCHEMA = """flight_id bigint, flight_date date, observed_delay bigint, reported_delay bigint,
    passengers bigint, cancelled boolean"""
_VALUE_COLUMNS = ("delay", "passengers", "cancelled")


@dataclass(frozen=True)
class FlightEvents:
    """Event rows from the three child tables of `flights`."""

    delays: DataFrame
    bookings: DataFrame
    cancellations: DataFrame


def split_events(sources: Sources, cutoff: str) -> tuple[FlightEvents, FlightEvents]:
    """Split events into those before the ISO `cutoff` and the rest. Null timestamps go with the rest."""

    def filter_events(before_cutoff: bool) -> FlightEvents:
        def cutoff_condition(column: str) -> Column:
            return (F.col(column) < timestamp_ntz_literal(cutoff)).eqNullSafe(
                True
            ) == before_cutoff

        return FlightEvents(
            sources.flight_delays.where(cutoff_condition("reported_at")),
            sources.bookings.where(cutoff_condition("booked_at")),
            sources.flight_cancellations.where(cutoff_condition("cancelled_at")),
        )

    return filter_events(True), filter_events(False)


def flight_states(
    spark: SparkSession, path: str, partition_days: int = DAYS_PER_PARTITION
) -> MergedTable:
    """Return the table at `path`, which holds the per-flight state needed to merge later events."""
    return MergedTable(
        spark,
        path,
        _SCHEMA,
        partition_by_days(F.col("flight_date"), partition_days),
        _combine,
    )


def store_flights(
    table: MergedTable, flights_df: DataFrame, events: FlightEvents, batch_name: str
) -> None:
    """Store every flight with the events known so far. Idempotent for a given `batch_name`."""
    table.merge(_with_events(flights_df, events, "left"), batch_name)


def merge_events(
    table: MergedTable, flights_df: DataFrame, events: FlightEvents, batch_name: str
) -> DataFrame:
    """Merge a named batch of events and return the old and new values of each changed flight.

    Events with no matching flight are ignored. Replaying a `batch_name` is a no-op and returns no rows.
    """
    old_locations = table.locations()
    old_df = table.read()
    table.merge(_with_events(flights_df, events, "inner"), batch_name)
    rewritten_partitions = [
        partition
        for partition, folder in table.locations().items()
        if old_locations.get(partition) != folder
    ]
    joined_df = _select_value_struct(old_df, "old").join(
        _select_value_struct(table.read(rewritten_partitions), "new"), "flight_id"
    )
    return joined_df.where(F.col("old") != F.col("new")).select(
        "flight_id",
        *(
            F.col(side)[column].alias(f"{side}_{column}")
            for column in _VALUE_COLUMNS
            for side in ("old", "new")
        ),
    )


def _with_events(flights_df: DataFrame, events: FlightEvents, how: str) -> DataFrame:
    events_df = union_all(
        [
            events.delays.select(
                "flight_id", F.col("delay_minutes").alias("reported_delay")
            ),
            events.bookings.where(is_confirmed()).select(
                "flight_id", F.lit(1).alias("passengers")
            ),
            events.cancellations.select("flight_id", F.lit(True).alias("cancelled")),
        ]
    )
    return flights_df.join(
        events_df.groupBy("flight_id").agg(*_event_aggregates()), "flight_id", how
    ).select(
        "flight_id",
        F.col("scheduled_departure").cast("date").alias("flight_date"),
        observed_delay().alias("observed_delay"),
        "reported_delay",
        "passengers",
        F.greatest("cancelled", has_cancelled_status()).alias("cancelled"),
    )


def _event_aggregates() -> list[Column]:
    return [
        F.max("reported_delay").alias("reported_delay"),
        total("passengers").alias("passengers"),
        F.max("cancelled").alias("cancelled"),
    ]


def _combine(rows: DataFrame) -> DataFrame:
    max_observed_delay = F.max("observed_delay").alias("observed_delay")
    return rows.groupBy("flight_id", "flight_date").agg(
        max_observed_delay, *_event_aggregates()
    )


def _select_value_struct(states_df: DataFrame, alias: str) -> DataFrame:
    with_delay_df = states_df.withColumn(
        "delay", effective_delay(F.col("observed_delay"))
    )
    return with_delay_df.select("flight_id", F.struct(*_VALUE_COLUMNS).alias(alias))

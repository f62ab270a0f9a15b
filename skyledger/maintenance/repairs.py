"""Repair placeholder airports and overnight arrivals after a feed load. Both repairs preserve keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import is_time, minutes_between
from skyledger.operators.dedup import keep_first
from skyledger.plans.staging import FEED, operational_airport_candidates
from skyledger.sources.feed import row_id
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.layout import fact_month_key
from skyledger.warehouse.schema import DIM_AIRPORT, FACT_FLIGHT
from skyledger.warehouse.store import Warehouse

_AIRPORT_ATTRIBUTES = ("airport_name", "city", "country")


def repair_airports(warehouse: Warehouse, airports: DataFrame) -> DataFrame:
    """Backfill the name, city and country of the feed's placeholder airports from the operational table.

    Returns every dimension row with an `action`: `repaired`, `placeholder` if its code is not in the
    operational table, or `kept` if it was loaded from that table. The dimension is rewritten only if a
    value changes.
    """
    candidates = operational_airport_candidates(airports).select(
        F.upper("airport_code").alias("code"),
        "load_order",
        F.struct(*_AIRPORT_ATTRIBUTES).alias("real"),
    )
    dim_airports = warehouse.read(DIM_AIRPORT).withColumn(
        "code", F.upper("airport_code")
    )
    action = (
        F.when(F.col("source") != FEED, "kept")
        .when(F.col("real").isNull(), "placeholder")
        .otherwise("repaired")
    )
    current_attrs = F.struct(*_AIRPORT_ATTRIBUTES)
    new_attrs = F.when(action == "repaired", F.col("real")).otherwise(current_attrs)
    repaired = dim_airports.join(
        keep_first(candidates, ["code"], "load_order"), "code", "left"
    ).select(
        "airport_key",
        "airport_code",
        *(new_attrs[name].alias(name) for name in _AIRPORT_ATTRIBUTES),
        action.alias("action"),
        "source",
        (new_attrs != current_attrs).alias("changed"),
    )
    saved = Scratch(warehouse.spark).save(repaired, changed=F.count_if("changed"))
    if saved.metrics["changed"]:
        warehouse.rewrite(DIM_AIRPORT, lambda _: saved.rows)
    return saved.rows.drop("source", "changed")


def repair_overnight_arrivals(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Add a day to feed arrival times that precede their departure, and return the repaired facts.

    A stored midnight may be the default for a missing time, so each fact is checked against its row in `feed`.
    `matches_duration` is true if the new elapsed time is within a minute of the reported duration.
    Only the affected month partitions are rewritten.
    """
    facts = warehouse.read(FACT_FLIGHT)
    departure = F.col("departure_time")
    arrival = F.col("arrival_time")
    valid_time_rows = feed.where(is_time(departure) & is_time(arrival)).select(
        F.col("file_name").alias("source_file"), F.col(row_id(feed)).alias("source_row")
    )
    new_arrival = arrival + F.expr("INTERVAL 1 DAY")
    elapsed = minutes_between(departure, new_arrival)
    repairs = Scratch(warehouse.spark).save(
        facts.where((F.col("source") == FEED) & (arrival < departure))
        .join(valid_time_rows, ["source_file", "source_row"], "left_semi")
        .select(
            "flight_key",
            fact_month_key().alias("month"),
            "flight_number",
            "departure_time",
            arrival.alias("old_arrival_time"),
            new_arrival.alias("new_arrival_time"),
            elapsed.cast("int").alias("elapsed_minutes"),
            (F.abs(elapsed - F.col("flight_duration_minutes")) <= 1).alias(
                "matches_duration"
            ),
        ),
        months=F.collect_set("month"),
    )

    def update_arrival_times(stored_facts: DataFrame) -> DataFrame:
        joined = stored_facts.join(
            repairs.rows.select("flight_key", "new_arrival_time"), "flight_key", "left"
        )
        return joined.withColumn(
            "arrival_time", F.coalesce("new_arrival_time", "arrival_time")
        )

    if repairs.count:
        warehouse.rewrite(FACT_FLIGHT, update_arrival_times, repairs.metrics["months"])
    return repairs.rows.drop("flight_key", "month")

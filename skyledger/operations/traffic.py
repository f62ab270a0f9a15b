"""Traffic metrics: volume by country, distance flown and peak activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_km
from skyledger.functions.punctuality import total
from skyledger.functions.temporal import epoch_micros, month_key
from skyledger.operators.frames import named, explode_variants
from skyledger.operators.joins import Lookup, lookup_all
from skyledger.operators.ordered import with_running_aggregates
from skyledger.operators.timeline import sliding_counts
from skyledger.sources.operational import (
    airport_lookups,
    exclude_cancelled,
    with_passengers,
)
from skyledger.sources.tables import Sources

_COUNTRY_COLUMNS = ("airline_country", "origin_country", "destination_country")


def country_cube(sources: Sources) -> DataFrame:
    """Build a cube of flight and passenger counts by airline, origin and destination country.

    `rolled_up` is the grouping ID: a bitmask with values 4, 2 and 1 set when the respective dimension
    is rolled up. It distinguishes a subtotal from a null country.
    """
    airlines = sources.airlines.select(
        "airline_id", F.col("country").alias("airline_country")
    )
    airports = airport_lookups(
        sources.airports.select("airport_id", "country"), "inner"
    )
    flights = lookup_all(
        sources.flights,
        [Lookup(airlines, ["airline_id"], "inner"), *airports],
        "flight_id",
    )
    measures = {
        "flights": F.count("*"),
        "domestic_flights": F.count_if(
            F.col("origin_country") == F.col("destination_country")
        ),
        "passengers": F.sum("passenger_count"),
    }
    pre_aggregated = (
        _get_operated_flights(flights, sources)
        .groupBy(*_COUNTRY_COLUMNS)
        .agg(*named(measures))
    )
    cube = pre_aggregated.cube(*_COUNTRY_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(m).alias(m) for m in measures),
    )
    return cube.select("rolled_up", *_COUNTRY_COLUMNS, *measures)


def distance_flown(sources: Sources) -> DataFrame:
    """Compute each airline's monthly great-circle kilometres and passenger-kilometres.

    Distances include only flights between airports with known coordinates, counted in `located_flights`.
    """
    coordinates = sources.airports.join(sources.weather_locations, "airport_code")
    airports = airport_lookups(coordinates.select("airport_id", "lat", "lon"), "left")
    flights = sources.flights.dropna(subset=["airline_id", "scheduled_departure"])
    flights = lookup_all(flights, airports, "flight_id")
    coordinate_cols = ("origin_lat", "origin_lon", "destination_lat", "destination_lon")
    return (
        _get_operated_flights(flights, sources)
        .withColumn("km", great_circle_km(*map(F.col, coordinate_cols)))
        .groupBy(
            "airline_id", month_key(F.col("scheduled_departure")).alias("month_key")
        )
        .agg(
            F.count("*").alias("flights"),
            F.count("km").alias("located_flights"),
            total("km").alias("flight_km"),
            total(F.col("km") * F.col("passenger_count")).alias("passenger_km"),
        )
    )


def peak_hours(
    flights: DataFrame, window_duration: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find the sliding window with the most movements (take-offs and landings) per airport and day.

    Each window starts at a movement on that day and may extend past midnight.
    """
    movements = explode_variants(
        {
            "airport_id": F.col("departure_airport_id"),
            "time": F.col("actual_departure"),
        },
        {"airport_id": F.col("arrival_airport_id"), "time": F.col("actual_arrival")},
    )
    window_counts = sliding_counts(
        flights.select(movements), ["airport_id"], "time", window_duration
    )
    return window_counts.groupBy(
        "airport_id", F.col("time").cast("date").alias("movement_date")
    ).agg(
        F.sum("events").alias("movements"),
        F.max("load").alias("peak_movements"),
        F.min_by("time", F.struct(-F.col("load"), "time")).alias("peak_start"),
    )


def peak_airborne(flights: DataFrame) -> DataFrame:
    """Return each airline's peak concurrent flights and total time with at least one flight airborne.

    Uses a sweep line: departures count +1 and arrivals -1, so the running total is the number airborne.
    The total is computed in slices, so a large airline's timeline is never sorted in a single task.
    """
    valid_flights = flights.where(
        F.col("airline_id").isNotNull()
        & (F.col("actual_arrival") > F.col("actual_departure"))
    )
    movements = explode_variants(
        {"time": F.col("actual_departure"), "change": F.lit(1)},
        {"time": F.col("actual_arrival"), "change": F.lit(-1)},
    )
    deltas = (
        valid_flights.select("airline_id", movements)
        .groupBy("airline_id", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("departures"),
        )
    )
    running_totals = with_running_aggregates(
        deltas, ["airline_id"], ["time"], sums={"before": F.col("change")}
    )
    airborne_count = F.col("before") + F.col("change")

    # Total active time is the sum of interval end times minus the sum of interval start times.
    event_micros = epoch_micros(F.col("time")).cast("decimal(28,0)")
    active_micros = F.sum(
        F.when(airborne_count == 0, event_micros).when(
            F.col("before") == 0, -event_micros
        )
    )
    return running_totals.groupBy("airline_id").agg(
        F.sum("departures").alias("flights"),
        F.max(airborne_count).alias("peak_flights"),
        F.min_by("time", F.struct(-airborne_count, "time")).alias("peak_at"),
        F.floor(active_micros / 1_000_000).cast("bigint").alias("active_seconds"),
    )


def _get_operated_flights(flights: DataFrame, sources: Sources) -> DataFrame:
    return with_passengers(
        exclude_cancelled(flights, sources.flight_cancellations), sources.bookings
    )

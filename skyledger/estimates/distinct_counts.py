"""Approximate distinct counts using HyperLogLog sketches, which merge without rescanning the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import is_confirmed, total
from skyledger.functions.temporal import month_key
from skyledger.functions.text import strip
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup
from skyledger.operators.sketches import merge_group
from skyledger.sources.feed import flight_number

# Sketches have 2 ** bits registers. The standard error is 0.8% at 14 bits and 0.4% at 16.
_PASSENGER_BITS = 14
_OVERLAP_BITS = 16


def monthly_passenger_sketches(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Count confirmed `bookings` and build a passenger ID `sketch` per airline and scheduled month."""
    flight_months = flights.select(
        "flight_id",
        "airline_id",
        month_key(F.col("scheduled_departure")).alias("month_key"),
    ).dropna()
    confirmed_bookings = (
        bookings.where(is_confirmed()).select("flight_id", "passenger_id").dropna()
    )
    return (
        lookup(
            confirmed_bookings, flight_months, ["flight_id"], "passenger_id", "inner"
        )
        .groupBy("airline_id", "month_key")
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("passenger_id", _PASSENGER_BITS).alias("sketch"),
        )
    )


def distinct_passengers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers per airline and month, plus airline totals with a null `month_key`.

    A month may have any number of sketches, such as one per batch of bookings.
    """
    grouping_sets = [["airline_id", "month_key"], ["airline_id"]]
    return sketches.groupingSets(grouping_sets, "airline_id", "month_key").agg(
        F.sum("bookings").alias("bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("passengers"),
    )


def flight_number_overlap(feed: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimate distinct flight numbers in `feed`, `flights`, their union and intersection, as one row."""
    raw_number = F.col("flight_number")
    sources = {
        "feed": (feed, flight_number(raw_number)),
        "oltp": (flights, strip(raw_number)),
    }
    # Hash the flight numbers first because HLL sketches ignore empty strings.
    hashes = union_all(
        df.select(number.alias(source))
        .dropna()
        .select(F.xxhash64(source).alias(source))
        for source, (df, number) in sources.items()
    )
    partial_sketches = (
        hashes.withColumn("part", merge_group())
        .groupBy("part")
        .agg(
            *(F.count(source).alias(f"{source}_rows") for source in sources),
            *(
                F.hll_sketch_agg(source, _OVERLAP_BITS).alias(source)
                for source in sources
            ),
        )
    )
    merged_sketches = partial_sketches.agg(
        *(total(f"{source}_rows").alias(f"{source}_rows") for source in sources),
        *(F.hll_union_agg(source).alias(source) for source in sources),
    )
    feed_count, oltp_count = (F.hll_sketch_estimate(source) for source in sources)
    union_count = F.hll_sketch_estimate(F.hll_union("feed", "oltp"))
    return merged_sketches.select(
        "feed_rows",
        "oltp_rows",
        feed_count.alias("feed_numbers"),
        oltp_count.alias("oltp_numbers"),
        union_count.alias("all_numbers"),
        F.greatest(feed_count + oltp_count - union_count, F.lit(0)).alias(
            "shared_numbers"
        ),
    )

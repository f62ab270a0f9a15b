"""Data quality checks across the flight feed and the operational database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip
from skyledger.operators.frames import union_all
from skyledger.operators.joins import null_safe_join
from skyledger.plans.preview import feed_facts, operational_facts
from skyledger.sources.feed import flight_number
from skyledger.sources.tables import Sources
from skyledger.warehouse.integrity import repeated_keys

COMPARED_COLUMNS = (
    "date_key",
    "airline_code",
    "origin_code",
    "destination_code",
    "delay_minutes",
    "cancelled_flag",
)


def find_duplicate_natural_keys(sources: Sources) -> DataFrame:
    """Find duplicate codes and flight numbers within each source table, including invalid rows."""
    raw_flight_number = F.col("flight_number")
    airlines = sources.airlines.dropna(subset="airline_code")
    airports = sources.airports.dropna(subset="airport_code")
    keys_by_table = {
        "airlines": airlines.select(F.upper("airline_code"), "airline_id"),
        "airports": airports.select(F.upper("airport_code"), "airport_id"),
        "flights": sources.flights.select(strip(raw_flight_number), "flight_id"),
        "flight_feed": sources.flight_feed.select(
            flight_number(raw_flight_number), "src_order"
        ),
    }
    all_keys = union_all(
        df.toDF("key_value", "id").withColumn("table_name", F.lit(name))
        for name, df in keys_by_table.items()
    )
    return repeated_keys(
        all_keys, ["table_name", "key_value"], first_id=F.min("id"), last_id=F.max("id")
    )


def reconcile(sources: Sources) -> DataFrame:
    """Compare, by flight number, the facts each flight source would produce if loaded alone.

    When a flight number is in both sources, a sync keeps the feed's fact. `lost_passengers` is the
    operational passenger count dropped as a result.
    """
    compared_struct = F.struct(*COMPARED_COLUMNS)
    feed = feed_facts(sources.flight_feed, *COMPARED_COLUMNS)
    oltp = operational_facts(sources, *COMPARED_COLUMNS, "passenger_count")
    joined = null_safe_join(
        feed.select("flight_number", compared_struct.alias("feed")),
        oltp.select("flight_number", compared_struct.alias("oltp"), "passenger_count"),
        ["flight_number"],
        "full",
    )
    feed_fact = F.col("feed")
    oltp_fact = F.col("oltp")
    outcome = (
        F.when(oltp_fact.isNull(), "feed_only")
        .when(feed_fact.isNull(), "oltp_only")
        .when(feed_fact == oltp_fact, "agree")
        .otherwise("differ")
    )
    mismatched_columns = (
        F.when(feed_fact[name] != oltp_fact[name], name) for name in COMPARED_COLUMNS
    )
    return joined.select(
        "flight_number",
        outcome.alias("outcome"),
        F.when(feed_fact != oltp_fact, F.concat_ws(",", *mismatched_columns)).alias(
            "differing"
        ),
        feed_fact["delay_minutes"].alias("feed_delay"),
        oltp_fact["delay_minutes"].alias("oltp_delay"),
        F.zeroifnull(F.when(feed_fact.isNotNull(), F.col("passenger_count"))).alias(
            "lost_passengers"
        ),
    )

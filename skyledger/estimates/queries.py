"""Built-in estimation jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.estimates import distinct_counts, distributions
from skyledger.estimates.sampling import stratified_sample
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import scratch_path
from skyledger.storage.versions import publish_table


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly passenger sketches per airline, and estimate monthly and total distinct passengers."""
    sources = Sources.parquet(spark, data_dir)
    sketches = distinct_counts.monthly_passenger_sketches(
        sources.bookings, sources.flights
    )
    stored_sketches = publish_table(sketches, scratch_path(spark, "passenger_sketches"))
    return distinct_counts.distinct_passengers(stored_sketches)


def source_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct flight numbers in each source and the overlap between them."""
    sources = Sources.parquet(spark, data_dir)
    return distinct_counts.flight_number_overlap(sources.flight_feed, sources.flights)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles for every departure airport and for the whole network."""
    return distributions.delay_quantiles(Sources.parquet(spark, data_dir))


def booking_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights and passengers that account for a disproportionate share of bookings."""
    bookings = Sources.parquet(spark, data_dir).bookings
    return distributions.heavy_hitters(bookings, ["flight_id", "passenger_id"])


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted five percent sample of each airline's flights."""
    flights = Sources.parquet(spark, data_dir).flights.select("flight_id", "airline_id")
    column_mapping = {
        "stratum_rows": "stratum_flights",
        "sample_rows": "sample_flights",
    }
    return stratified_sample(flights, "airline_id", "flight_id").withColumnsRenamed(
        column_mapping
    )

"""Job entry points that run the operational analyses on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operations import connections, disruption, traffic
from skyledger.operations.bookings import weekly_booking_curve
from skyledger.sources.tables import Sources


def weekday_hour_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate punctuality metrics by weekday and hour."""
    return disruption.punctuality_by_weekday_and_hour(Sources.parquet(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of days when at least half of an airport's departures were late or cancelled."""
    return disruption.find_disruption_streaks(Sources.parquet(spark, data_dir))


def country_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of flight and passenger counts by airline, origin and destination country."""
    return traffic.country_cube(Sources.parquet(spark, data_dir))


def passenger_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's monthly distance flown and passenger-kilometres."""
    return traffic.distance_flown(Sources.parquet(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and day."""
    return traffic.peak_hours(Sources.parquet(spark, data_dir).flights)


def peak_airborne_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airline's peak number of concurrent flights."""
    return traffic.peak_airborne(Sources.parquet(spark, data_dir).flights)


def connection_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the onward departures within each arriving flight's transfer window."""
    return connections.onward_flights(Sources.parquet(spark, data_dir).flights)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger transfers and flag those missed because of a delay or cancellation."""
    return connections.find_transfers(Sources.parquet(spark, data_dir))


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cancelled flight's passenger count and the next flight on its route."""
    return connections.find_rebooking_options(Sources.parquet(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's cumulative bookings by week before departure."""
    sources = Sources.parquet(spark, data_dir)
    return weekly_booking_curve(sources.bookings, sources.flights)

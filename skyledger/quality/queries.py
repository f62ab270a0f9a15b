"""Ready-to-run data quality jobs over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import across_sources, feed_checks, operational_checks
from skyledger.quality.outages import find_poll_outages
from skyledger.quality.profile import profile_table
from skyledger.sources.tables import FEED_COLUMNS, OPERATIONAL_TABLES, Sources


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the feed's columns, row count and first three rows."""
    return profile_table(
        Sources.parquet(spark, data_dir).flight_feed, "src_order", FEED_COLUMNS
    )


def skipped_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed row dropped by deduplication: exact copy, conflict or different flight date."""
    return feed_checks.find_skipped_rows(Sources.parquet(spark, data_dir).flight_feed)


def feed_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values defaulted, truncated or rounded by type coercion, per file and column."""
    return feed_checks.profile_type_coercions(
        Sources.parquet(spark, data_dir).flight_feed
    )


def unmatched_feed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's airline and airport codes that have no match in the operational tables."""
    sources = Sources.parquet(spark, data_dir)
    return feed_checks.find_unmatched_codes(
        sources.flight_feed, sources.airlines, sources.airports
    )


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's delivery lag for each flight date."""
    return feed_checks.delivery_lag(Sources.parquet(spark, data_dir).flight_feed)


def feed_csv_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct CSV headers with their missing and extra columns."""
    return feed_checks.profile_file_layouts(Sources.parquet(spark, data_dir).feed_drops)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes and flight numbers within each source table."""
    return across_sources.find_duplicate_natural_keys(Sources.parquet(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the operational database by flight number."""
    return across_sources.reconcile(Sources.parquet(spark, data_dir))


def flight_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operational flights whose timestamps, status and child rows are inconsistent."""
    return operational_checks.find_inconsistencies(Sources.parquet(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose duration is an outlier for their route."""
    return operational_checks.find_duration_outliers(
        Sources.parquet(spark, data_dir).flights
    )


def weather_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed weather requests for each airport."""
    return find_poll_outages(Sources.parquet(spark, data_dir).weather_responses)

"""Job entry points that run the source readers on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.csv_files import read_documents
from skyledger.sources.operational import EXTRACT_COLUMNS, extract_flights
from skyledger.sources.tables import Sources
from skyledger.sources.weather import decode_responses


def feed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outstations' CSV files using each file's header, flagging records with the wrong field count."""
    records_df = read_documents(Sources.parquet(spark, data_dir).feed_drops)
    return records_df.drop("received_at", "raw_record")


def oltp_flight_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the six operational tables to one row per flight."""
    return extract_flights(Sources.parquet(spark, data_dir)).select(*EXTRACT_COLUMNS)


def weather_response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate weather responses, reporting an error outcome for invalid ones."""
    return decode_responses(
        Sources.parquet(spark, data_dir).weather_responses
    ).distinct()

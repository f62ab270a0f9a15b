"""Built-in export jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from skyledger.exports.mart import export_mart, mart_manifest, read_mart
from skyledger.plans.queries import build_flight_warehouse
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import materialize, scratch_path
from skyledger.warehouse.schema import FACT_FLIGHT, WEATHER_COLUMNS
from skyledger.warehouse.views import get_flight_details


def flight_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish it as a wide table, and return a manifest of the exported data."""
    path = scratch_path(spark, "flight_mart")
    export_mart(build_flight_warehouse(spark, data_dir), path)
    return mart_manifest(read_mart(spark, path))

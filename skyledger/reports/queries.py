"""Ready-to-run report jobs over a directory of source tables.

The first two jobs load a warehouse and query it. The others preview the same facts without
persisting them. Use `reports.stored` to run the reports on an existing warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from skyledger.plans.queries import build_flight_warehouse
from skyledger.plans.sync import sync
from skyledger.reports import airlines, periods, routes, weather
from skyledger.reports.stored import report
from skyledger.sources.tables import Sources
from skyledger.warehouse.schema import MEASURES, ROUTE_CODES
from skyledger.warehouse.store import create_scratch_warehouse
from skyledger.warehouse.views import run_sql

_PUNCTUALITY_COLUMNS = ("delay_minutes", "cancelled_flag")


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and report each airline's flights, passengers, delay and on-time rate."""
    return report(build_flight_warehouse(spark, data_dir), "airline_performance")


def warehouse_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the warehouse and run a SQL report over all six of its tables."""
    warehouse = create_scratch_warehouse(spark)
    sync(warehouse, Sources.parquet(spark, data_dir), verify=False).raise_for_failure()
    return run_sql(warehouse, periods.QUARTERLY_DELAYS_SQL)

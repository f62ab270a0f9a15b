"""Streaming jobs for the flight feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import punctuality_counters
from skyledger.functions.temporal import date_of_key
from skyledger.maintenance.corrections import corrected_flights, merge_corrections
from skyledger.plans.loads import load_feed
from skyledger.storage.merged_table import MergedTable, partition_by_days
from skyledger.streaming.job import STREAM, StreamJob
from skyledger.warehouse.store import Warehouse
from skyledger.warehouse.views import get_flight_details


class FeedLoad(StreamJob):
    """Loads feed files into the warehouse at the job's location as they arrive.

    The stored facts are the only state tracking which flight numbers have been seen, and a load inserts
    only missing rows, so replaying a batch is idempotent. Files must arrive in `src_order` for
    the result to match that of a single load.
    """

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse."""
        return Warehouse(self.spark, self.location)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        load_feed(self.warehouse, batch)

    def result(self) -> DataFrame:
        return get_flight_details(self.warehouse)


class AirlinePunctuality(StreamJob):
    """Maintains daily punctuality per airline. A correction retracts the row that it replaces."""

    @cached_property
    def flights(self) -> MergedTable:
        """The latest version of each flight."""
        return corrected_flights(
            self.spark, f"{self.location}/flights", self.partition_days
        )

    @cached_property
    def summary(self) -> MergedTable:
        """Punctuality counters per airline and day."""
        schema = """airline_code string, date_key int, flights bigint, cancelled_flights bigint,
            on_time_flights bigint, total_delay_minutes bigint"""
        partitioning = partition_by_days(
            date_of_key(F.col("date_key")), self.partition_days
        )
        return MergedTable(self.spark, f"{self.location}/summary", schema, partitioning)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        merge_corrections(self.flights, batch, STREAM, batch_id)
        self.summary.follow(self.flights, _count_per_airline_day)

    def result(self) -> DataFrame:
        return self.summary.read()


def _count_per_airline_day(flights: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(expr).alias(name) for name, expr in punctuality_counters().items()
    ]
    return flights.groupBy("airline_code", "date_key").agg(*sum_exprs)

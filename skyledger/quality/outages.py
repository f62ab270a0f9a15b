"""Outage detection for the weather service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordered import with_running_aggregates


def find_poll_outages(responses: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed requests for an airport, with its recovery time.

    The failures in a run and the success that ends it share the same count of preceding successes.
    That running count is computed in slices to avoid sorting an airport's full history in one task.
    """
    failed = F.col("failed")
    polls = responses.select(
        "airport_code",
        "fetched_at",
        "response_id",
        (~F.col("status_code").eqNullSafe(200)).alias("failed"),
    ).distinct()
    polls_with_run_id = with_running_aggregates(
        polls,
        ["airport_code"],
        ["fetched_at", "response_id"],
        sums={"run": (~failed).cast("int")},
    )
    runs = polls_with_run_id.groupBy("airport_code", "run").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("first"),
        F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
        F.count_if(failed).alias("failures"),
        F.max(F.when(~failed, F.col("fetched_at"))).alias("recovered_at"),
    )
    return runs.where(F.col("failures") > 0).select(
        F.col("first.response_id").alias("first_response_id"),
        "airport_code",
        F.col("first.fetched_at").alias("started_at"),
        "last_failed_at",
        "failures",
        "recovered_at",
    )

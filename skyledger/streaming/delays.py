"""Streaming jobs for delay reports and cancellations."""

from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dedup import keep_first
from skyledger.operators.frames import union_all
from skyledger.operators.timeline import aggregate_events_in_range
from skyledger.storage.merged_table import (
    MergedTable,
    Partitioning,
    partition_by_days,
    partition_by_id_blocks,
)
from skyledger.streaming.job import STREAM, StreamJob

ALERT_THRESHOLDS = (15, 60, 180)
WARNING_PERIOD = timedelta(hours=6)


class DelayEscalations(StreamJob):
    """Raises one alert per flight and threshold, timestamped by the earliest report that exceeds it.

    A late-arriving report with an earlier timestamp corrects the alert; a smaller delay never retracts
    it. Only partitions with a new or corrected alert are rewritten.
    """

    @cached_property
    def alerts(self) -> MergedTable:
        """All alerts raised so far."""
        schema = "flight_id bigint, threshold int, alerted_at timestamp_ntz, delay_minutes int"
        partitioning = partition_by_id_blocks(F.col("flight_id"), self.id_block_bits)
        return MergedTable(
            self.spark,
            f"{self.location}/alerts",
            schema,
            partitioning,
            _keep_earliest_alerts,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropna()
            .withColumnRenamed("reported_at", "alerted_at")
            .withColumn("threshold", F.explode(F.lit(list(ALERT_THRESHOLDS))))
            .where(F.col("delay_minutes") > F.col("threshold"))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.alerts.read(self.alerts.partitions_of(batch))
        changes = (
            _keep_earliest_alerts(stored.unionByName(batch))
            .select(*stored.columns)
            .subtract(stored)
        )
        self.alerts.merge(changes, STREAM, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CancellationWarnings(StreamJob):
    """Aggregates a flight's distinct delay reports in the six hours before each cancellation.

    A stream-stream join would need a watermark to emit unmatched cancellations, and would pair every
    report with every cancellation of a flight. Instead, both streams are merged into one event log, and
    the time-range aggregation is recomputed for the periods that each batch affects.
    """

    @cached_property
    def log(self) -> MergedTable:
        """Both streams' events by period. A report is copied to the next period if its window overlaps it."""
        schema = """period bigint, flight_id bigint, time timestamp_ntz, cancellation_id bigint,
            delay_minutes int"""
        path = f"{self.location}/log"
        return MergedTable(
            self.spark, path, schema, self._by_period(), lambda df: df.distinct()
        )

    @cached_property
    def matches(self) -> MergedTable:
        """Delay report aggregates, one row per cancellation."""
        schema = """period bigint, cancellation_id bigint, flight_id bigint, reports bigint,
            max_delay_minutes int, first_reported_at timestamp_ntz"""
        return MergedTable(
            self.spark, f"{self.location}/matches", schema, self._by_period()
        )

    def prepare(self, cancellations: DataFrame, delays: DataFrame) -> DataFrame:
        event_period = partition_by_days(F.col("time"), self.partition_days).number
        window_end_period = partition_by_days(
            F.col("time") + F.lit(WARNING_PERIOD), self.partition_days
        ).number
        reports = delays.withColumnRenamed("reported_at", "time").dropna(
            subset=["flight_id", "time"]
        )
        return union_all(
            [
                cancellations.withColumnRenamed("cancelled_at", "time").withColumn(
                    "period", event_period
                ),
                reports.withColumn(
                    "period",
                    F.explode(
                        F.array_distinct(F.array(event_period, window_end_period))
                    ),
                ),
            ]
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.log.merge(batch, STREAM, batch_id)
        self.matches.follow(self.log, _match_delay_reports)

    def result(self) -> DataFrame:
        return self.matches.read().drop("period")

    def _by_period(self) -> Partitioning:
        return replace(
            partition_by_days(F.col("time"), self.partition_days),
            number=F.col("period"),
        )


def _keep_earliest_alerts(alerts: DataFrame) -> DataFrame:
    earliest_then_largest = F.struct("alerted_at", -F.col("delay_minutes"))
    return keep_first(alerts, ["flight_id", "threshold"], earliest_then_largest)


def _match_delay_reports(log: DataFrame) -> DataFrame:
    is_report = F.col("cancellation_id").isNull()
    matched = aggregate_events_in_range(
        log.where(~is_report),
        log.where(is_report),
        {"warnings": ["period", "flight_id"]},
        row_id="cancellation_id",
        row_time="time",
        event_time="time",
        start=-WARNING_PERIOD,
        end=timedelta(0),
        measure="delay_minutes",
    )
    return matched.select(
        "period",
        "cancellation_id",
        "flight_id",
        F.zeroifnull("warnings.count").alias("reports"),
        F.col("warnings.highest").alias("max_delay_minutes"),
        F.col("warnings.first").alias("first_reported_at"),
    )

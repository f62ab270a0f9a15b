"""Streaming jobs for bookings."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.punctuality import is_confirmed
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.joins import lookup, build_id_range_filter
from skyledger.sources.tables import SCHEMAS
from skyledger.storage.merged_table import (
    ID_BLOCK_BITS,
    MergedTable,
    Partitioning,
    partition_by_id_blocks,
    unpartitioned,
)
from skyledger.storage.scratch import Scratch
from skyledger.streaming.job import STREAM, StreamJob

# A day is closed by the first booking dated at least this many days later.
DAYS_UNTIL_CLOSE = 2

_COUNTS_SCHEMA = """flight_id bigint, airline_id bigint, scheduled_departure timestamp_ntz,
    bookings bigint, passenger_count bigint, last_booked_at timestamp_ntz"""


class PassengerCounts(StreamJob):
    """Counts bookings and confirmed passengers per flight. Bookings for unknown flights are ignored.

    Bookings cover flights months ahead, so merging every batch would rewrite all those flights each time.
    Instead, per-batch aggregates are appended and compacted into the totals every `fold_every` batches.
    """

    def __init__(
        self,
        flights: DataFrame,
        location: str,
        id_block_bits: int = ID_BLOCK_BITS,
        fold_every: int = 32,
    ):
        super().__init__(flights.sparkSession, location, id_block_bits=id_block_bits)
        self.flights = flights.select("flight_id", "airline_id", "scheduled_departure")
        self.fold_every = fold_every

    @cached_property
    def additions(self) -> MergedTable:
        """Per-flight count deltas, partitioned by batch."""
        by_batch = Partitioning("batches", F.col("batch_id"))
        return MergedTable(
            self.spark,
            f"{self.location}/additions",
            f"{_COUNTS_SCHEMA}, batch_id bigint",
            by_batch,
        )

    @cached_property
    def counts(self) -> MergedTable:
        """Totals for each flight with a booking, as of the last compaction."""
        partitioning = partition_by_id_blocks(F.col("flight_id"), self.id_block_bits)
        return MergedTable(
            self.spark,
            f"{self.location}/counts",
            _COUNTS_SCHEMA,
            partitioning,
            _aggregate_by_flight,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.groupBy("flight_id").agg(
            F.count("*").alias("bookings"),
            F.count_if(is_confirmed()).alias("passenger_count"),
            F.max("booked_at").alias("last_booked_at"),
            F.lit(batch_id).alias("batch_id"),
        )
        with Scratch(self.spark) as scratch:
            deltas = scratch.save(batch_counts).rows
            candidate_flights = self.flights.where(
                build_id_range_filter(deltas, "flight_id", self.id_block_bits)
            )
            self.additions.merge(
                deltas.join(candidate_flights, "flight_id"), STREAM, batch_id
            )
        if batch_id - self.counts.last_batch(STREAM) >= self.fold_every:
            self.counts.merge(self._unfolded(), STREAM, batch_id)

    def result(self) -> DataFrame:
        return _aggregate_by_flight(self.counts.read().unionByName(self._unfolded()))

    def _unfolded(self) -> DataFrame:
        pending_batch_ids = range(
            self.counts.last_batch(STREAM) + 1, self.additions.last_batch(STREAM) + 1
        )
        return self.additions.read(pending_batch_ids).drop("batch_id")


class DailyBookingClose(StreamJob):
    """Maintains daily booking totals that are final once the day is closed.

    A booking entered after its day has closed is late: it is counted separately and quarantined, along
    with bookings that have no timestamp. Batches must arrive in `booking_id` order. Detecting late
    bookings needs only the minimum id per day, so the bookings themselves are never sorted.
    """

    @cached_property
    def days(self) -> MergedTable:
        """Totals and the first booking id for each day."""
        schema = """booking_date date, accepted_bookings bigint, confirmed_bookings bigint,
            late_bookings bigint, first_id bigint"""
        return MergedTable(
            self.spark,
            f"{self.location}/days",
            schema,
            unpartitioned(),
            _aggregate_by_booking_date,
        )

    @cached_property
    def diverted(self) -> MergedTable:
        """Quarantined bookings, with a `reason` of `late` or `untimed`."""
        schema = f"{SCHEMAS['bookings']}, reason string"
        partitioning = partition_by_id_blocks(F.col("booking_id"), self.id_block_bits)
        return MergedTable(
            self.spark, f"{self.location}/diverted", schema, partitioning
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("booking_date", F.col("booked_at").cast("date"))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_late = (F.col("closed_by") < F.col("booking_id")).eqNullSafe(True)
        reason = F.when(F.col("booking_date").isNull(), "untimed").when(is_late, "late")
        with Scratch(self.spark) as scratch:
            cutoffs = scratch.save(self._closings(batch)).rows
            with_cutoffs = lookup(batch, cutoffs, ["booking_date"], "booking_id")
            quarantined = with_cutoffs.withColumn("reason", reason).dropna(
                subset="reason"
            )
            totals = (
                with_cutoffs.dropna(subset="booking_date")
                .groupBy("booking_date")
                .agg(
                    F.count_if(~is_late).alias("accepted_bookings"),
                    F.count_if(~is_late & is_confirmed()).alias("confirmed_bookings"),
                    F.count_if(is_late).alias("late_bookings"),
                    F.min("booking_id").alias("first_id"),
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.diverted.merge(quarantined, STREAM, batch_id),
                lambda: self.days.merge(totals, STREAM, batch_id),
            )

    def result(self) -> DataFrame:
        days = self.days.read().drop("first_id")
        latest_date = days.agg(F.max("booking_date")).scalar()
        return days.withColumn(
            "closed", F.datediff(latest_date, "booking_date") >= DAYS_UNTIL_CLOSE
        )

    def _closings(self, batch: DataFrame) -> DataFrame:
        """Return the id of the booking that closes each day seen so far, or null if the day is open."""
        stored = self.days.read().select("booking_date", "first_id")
        combined = stored.union(batch.select("booking_date", "booking_id").dropna())
        days = combined.groupBy("booking_date").agg(F.min("first_id").alias("first_id"))
        # Only one row per calendar day remains, so an unpartitioned window is safe.
        latest_first = Window.orderBy(F.unix_date("booking_date").desc())
        cutoff_window = latest_first.rangeBetween(
            Window.unboundedPreceding, -DAYS_UNTIL_CLOSE
        )
        return days.select(
            "booking_date", F.min("first_id").over(cutoff_window).alias("closed_by")
        )


def _aggregate_by_flight(rows: DataFrame) -> DataFrame:
    return rows.groupBy("flight_id", "airline_id", "scheduled_departure").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("passenger_count").alias("passenger_count"),
        F.max("last_booked_at").alias("last_booked_at"),
    )


def _aggregate_by_booking_date(rows: DataFrame) -> DataFrame:
    count_cols = ("accepted_bookings", "confirmed_bookings", "late_bookings")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return rows.groupBy("booking_date").agg(
        *sum_exprs, F.min("first_id").alias("first_id")
    )

"""Streaming jobs that process weather service responses."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.temporal import period_start
from skyledger.operators.dedup import keep_first, keep_last
from skyledger.sources.weather import decode_responses, get_valid_readings
from skyledger.storage.merged_table import MergedTable, partition_by_days, unpartitioned
from skyledger.storage.scratch import Scratch
from skyledger.streaming.job import STREAM, StreamJob

PERIOD_HOURS = 6
EPISODE_GAP_HOURS = 3
BAD_CONDITIONS = ("Foggy", "Rain", "Thunderstorm")


class WeatherWindows(StreamJob):
    """Aggregates deduplicated responses per airport in six-hour tumbling windows.

    Duplicates have the same `fetched_at`, so they land in the same partition of the responses table.
    Only the partitions affected by a batch are re-aggregated.
    """

    @cached_property
    def responses(self) -> MergedTable:
        """Decoded, deduplicated responses."""
        schema = """response_id bigint, airport_code string, fetched_at timestamp_ntz, outcome string,
            temperature decimal(5,2), rainfall decimal(6,2), wind_speed decimal(6,2)"""
        partitioning = partition_by_days(F.col("fetched_at"), self.partition_days)
        return MergedTable(
            self.spark,
            f"{self.location}/responses",
            schema,
            partitioning,
            lambda df: df.distinct(),
        )

    @cached_property
    def periods(self) -> MergedTable:
        """Aggregates per airport and period."""
        schema = """airport_code string, period_start timestamp_ntz, responses bigint,
            readings bigint, min_temperature decimal(5,2), max_temperature decimal(5,2),
            max_rainfall decimal(6,2), max_wind_speed decimal(6,2)"""
        partitioning = partition_by_days(F.col("period_start"), self.partition_days)
        return MergedTable(self.spark, f"{self.location}/periods", schema, partitioning)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_responses(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.responses.merge(batch_df, STREAM, batch_id)
        self.periods.follow(self.responses, _aggregate_by_period)

    def result(self) -> DataFrame:
        return self.periods.read()


class LatestWeather(StreamJob):
    """Upserts each airport's latest conditions, ignoring failed, duplicate and stale responses."""

    @cached_property
    def current(self) -> MergedTable:
        """The latest reading, one row per airport."""
        schema = """airport_code string, response_id bigint, fetched_at timestamp_ntz,
            temperature decimal(5,2), rainfall decimal(6,2), wind_speed decimal(6,2),
            weather_condition string"""
        return MergedTable(
            self.spark,
            f"{self.location}/current",
            schema,
            unpartitioned(),
            _keep_latest_readings,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_readings(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.merge(_keep_latest_readings(batch_df), STREAM, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class BadWeatherEpisodes(StreamJob):
    """Sessionizes fog, rain and thunderstorm readings into episodes with gaps of at most three hours.

    A late reading can extend an episode or merge two. Readings are pre-aggregated by three-hour window
    into partial episodes, each of which belongs to a single episode. This leaves at most eight partial
    and eight full episodes to sort per airport and day, regardless of polling frequency. New partial
    episodes are merged only with nearby episodes, and only partitions whose episodes change are rewritten.
    """

    @cached_property
    def readings(self) -> MergedTable:
        """Deduplicated bad-weather readings, each with the ID of the first batch that contained it."""
        schema = """response_id bigint, airport_code string, fetched_at timestamp_ntz,
            weather_condition string, wind_speed decimal(6,2), batch_id bigint"""
        partitioning = partition_by_days(F.col("fetched_at"), self.partition_days)
        return MergedTable(
            self.spark,
            f"{self.location}/readings",
            schema,
            partitioning,
            _deduplicate_responses,
        )

    @cached_property
    def episodes(self) -> MergedTable:
        """All episodes, including open ones, partitioned by end date."""
        schema = """airport_code string, started_at timestamp_ntz, ended_at timestamp_ntz,
            readings bigint, thunder_readings bigint, max_wind_speed decimal(6,2)"""
        partitioning = partition_by_days(F.col("ended_at"), self.partition_days)
        return MergedTable(
            self.spark,
            f"{self.location}/episodes",
            schema,
            partitioning,
            _drop_retracted_episodes,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_readings(stream_df).where(
            F.col("weather_condition").isin(*BAD_CONDITIONS)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            incoming_df = scratch.save(
                batch_df.withColumn("batch_id", F.lit(batch_id))
            ).rows
            self.readings.merge(incoming_df, STREAM, batch_id)
            if affected_partitions := self.readings.partitions_of(incoming_df):
                new_readings_df = self.readings.read(affected_partitions).where(
                    F.col("batch_id") == batch_id
                )
                nearby_df = self._episodes_near(affected_partitions)
                merged_df = _merge_partial_episodes(
                    nearby_df.unionByName(_build_partial_episodes(new_readings_df))
                )
                self.episodes.merge(
                    _drop_retracted_episodes(nearby_df.unionByName(merged_df)),
                    STREAM,
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _episodes_near(self, partitions: list[int]) -> DataFrame:
        """Return the stored episodes that a reading in one of these partitions could belong to."""
        gap = F.lit(timedelta(hours=EPISODE_GAP_HOURS))
        first_partition = partition_by_days(
            F.col("started_at") - gap, self.partition_days
        ).number
        last_partition = partition_by_days(
            F.col("ended_at") + gap, self.partition_days
        ).number
        candidate_partitions = [
            p for p in self.episodes.locations() if p >= min(partitions) - 1
        ]
        overlaps = F.exists(
            F.lit(partitions), lambda p: p.between(first_partition, last_partition)
        )
        return self.episodes.read(candidate_partitions).where(overlaps)


def _aggregate_by_period(responses: DataFrame) -> DataFrame:
    period = period_start(F.col("fetched_at"), PERIOD_HOURS).alias("period_start")
    return responses.groupBy("airport_code", period).agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("outcome") == "ok").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        *(
            F.max(name).alias(f"max_{name}")
            for name in ("temperature", "rainfall", "wind_speed")
        ),
    )


def _deduplicate_responses(readings: DataFrame) -> DataFrame:
    return keep_first(readings, ["response_id"], "batch_id")


def _drop_retracted_episodes(episodes: DataFrame) -> DataFrame:
    """Keep only rows that occur exactly once, so that merging a stored episode again retracts it."""
    return (
        episodes.groupBy(*episodes.columns)
        .count()
        .where(F.col("count") == 1)
        .drop("count")
    )


def _build_partial_episodes(readings: DataFrame) -> DataFrame:
    return _aggregate_episodes(
        readings.select(
            "airport_code",
            period_start(F.col("fetched_at"), EPISODE_GAP_HOURS).alias("group"),
            F.col("fetched_at").alias("started_at"),
            F.col("fetched_at").alias("ended_at"),
            F.lit(1).alias("readings"),
            (F.col("weather_condition") == "Thunderstorm")
            .cast("int")
            .alias("thunder_readings"),
            F.col("wind_speed").alias("max_wind_speed"),
        )
    )


def _keep_latest_readings(readings: DataFrame) -> DataFrame:
    return keep_last(readings, ["airport_code"], F.struct("fetched_at", "response_id"))


def _merge_partial_episodes(partials_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("airport_code").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("started_at") - max_previous_end > F.lit(
        timedelta(hours=EPISODE_GAP_HOURS)
    )
    flagged_df = partials_df.withColumn("after_lull", exceeds_gap)
    return _aggregate_episodes(
        flagged_df.withColumn("group", F.count_if("after_lull").over(window))
    )


def _aggregate_episodes(partials_df: DataFrame) -> DataFrame:
    aggregated_df = partials_df.groupBy("airport_code", "group").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.sum("thunder_readings").alias("thunder_readings"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )
    return aggregated_df.drop("group")

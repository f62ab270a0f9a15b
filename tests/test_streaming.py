"""Streaming results match batch results regardless of batching, arrival order, restarts or duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.operators.joins import build_id_range_filter
from skyledger.sources.tables import Sources
from skyledger.streaming import bookings, delays, feed, weather
from skyledger.streaming.job import StreamJob, read_file_stream
from skyledger.streaming.replay import split_into_ordered_batches, replay
from skyledger.warehouse.schema import QUARANTINE
from tests.support import (
    assert_same_rows,
    at,
    expected_rows,
    get_query_plan,
    collect_sorted_rows,
)

# Job name -> (job class, {input table: required ordering column, or None if any order is allowed}).
CASES = {
    "stream_feed_load": (feed.FeedLoad, {"flight_feed": "src_order"}),
    "stream_airline_punctuality": (feed.AirlinePunctuality, {"flight_feed": None}),
    "stream_weather_windows": (weather.WeatherWindows, {"weather_responses": None}),
    "stream_latest_weather": (weather.LatestWeather, {"weather_responses": None}),
    "stream_bad_weather_sessions": (
        weather.BadWeatherEpisodes,
        {"weather_responses": None},
    ),
    "stream_passenger_counts": (bookings.PassengerCounts, {"bookings": None}),
    "stream_daily_booking_close": (
        bookings.DailyBookingClose,
        {"bookings": "booking_id"},
    ),
    "stream_delay_escalations": (delays.DelayEscalations, {"flight_delays": None}),
    "stream_delay_cancellation_match": (
        delays.CancellationWarnings,
        {"flight_cancellations": None, "flight_delays": None},
    ),
}


def _run_with_a_crash(spark, sources, name, folder):
    """Run three micro-batches, crashing after the second is written but before its checkpoint commit."""
    job_class, tables = CASES[name]
    batches_by_table = {
        table: (
            split_into_ordered_batches(df, F.col(order_col), 3)
            if order_col
            else df.randomSplit([1.0] * 3, seed=1)
        )
        for table, order_col in tables.items()
        for df in [getattr(sources, table)]
    }

    def create_job():
        return job_class(
            sources.flights if job_class is bookings.PassengerCounts else spark,
            folder / "job",
        )

    def run(job):
        job.start(
            *(read_file_stream(spark, str(folder / table), table) for table in tables)
        ).awaitTermination()

    def process_batch_and_fail(batch_df, batch_id):
        create_job().absorb(batch_df, batch_id)
        raise RuntimeError("a made-up crash")

    for batch_index in range(3):
        for table in tables:
            batches_by_table[table][batch_index].write.mode("append").parquet(
                str(folder / table)
            )
        if batch_index == 1:
            failing_job = create_job()
            failing_job.absorb = process_batch_and_fail
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run(failing_job)
        run(create_job())
    return create_job()


@pytest.fixture(scope="module")
def finished(spark, messy_dir, tmp_path_factory):
    sources = Sources.parquet(spark, messy_dir)
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                _run_with_a_crash, spark, sources, name, tmp_path_factory.mktemp(name)
            )
            for name in CASES
        }


@pytest.mark.parametrize("name", [name for name in CASES if name != "stream_feed_load"])
def test_streaming_result_matches_batch_result(finished, messy_dir, name):
    assert_same_rows(
        collect_sorted_rows(finished[name].result().result()),
        expected_rows(name, messy_dir),
    )


def test_each_feed_row_is_loaded_or_quarantined_exactly_once(finished, messy_dir):
    job = finished["stream_feed_load"].result()
    expected_source_rows = sorted(
        row[1] for row in expected_rows("stream_feed_load", messy_dir)
    )
    assert collect_sorted_rows(job.result(), "flight_key", "source_row") == list(
        enumerate(expected_source_rows, start=1)
    )
    invalid_rows = {row[:1] for row in expected_rows("feed_quarantine", messy_dir)}
    assert collect_sorted_rows(job.warehouse.read(QUARANTINE), "source_row") == sorted(
        invalid_rows
    )


def test_every_booking_is_accepted_or_dead_lettered(finished, messy):
    job = finished["stream_daily_booking_close"].result()
    accepted_count, late_count = (
        job.result().agg(F.sum("accepted_bookings"), F.sum("late_bookings")).first()
    )
    dead_letter_counts = dict(job.diverted.read().groupBy("reason").count().collect())
    assert dead_letter_counts == {
        "late": late_count,
        "untimed": messy.bookings.count() - accepted_count - late_count,
    }


def test_streams_do_not_use_state_store(finished):
    assert not any(
        Path(future.result().location, "progress", "state").exists()
        for future in finished.values()
    )


def _count_rewritten_partitions(job, tables, batch_df, batch_id):
    """Process a batch and return the number of partitions replaced, added or emptied in each table."""
    locations_before = [table.locations() for table in tables]
    job.absorb(job.prepare(batch_df), batch_id)
    return [
        len(dict(table.locations().items() ^ previous.items()))
        for table, previous in zip(tables, locations_before)
    ]


def test_late_reading_merges_episodes_and_rewrites_only_affected_partitions(
    spark, make_sources, tmp_path
):
    def make_rain_responses(*hours):
        body = '{"current": {"weather_code": 61}}'
        rows = [
            (hour, "AAA", at("2024-01-01") + timedelta(hours=hour), 200, body)
            for hour in hours
        ]
        return make_sources(weather_responses=rows).weather_responses

    episodes_job = weather.BadWeatherEpisodes(
        spark, tmp_path / "episodes", partition_days=1
    )
    windows_job = weather.WeatherWindows(spark, tmp_path / "windows", partition_days=1)
    history_df = make_rain_responses(20, 26, *range(60, 700, 24))
    late_df = make_rain_responses(23, 20)
    assert _count_rewritten_partitions(
        episodes_job, [episodes_job.readings, episodes_job.episodes], history_df, 0
    ) == [29, 29]
    assert _count_rewritten_partitions(
        episodes_job, [episodes_job.readings, episodes_job.episodes], late_df, 1
    ) == [1, 2]
    assert collect_sorted_rows(episodes_job.result())[0][:4] == (
        "AAA",
        at("2024-01-01 20:00"),
        at("2024-01-02 02:00"),
        3,
    )
    assert episodes_job.result().count() == 28
    assert _count_rewritten_partitions(
        windows_job, [windows_job.responses, windows_job.periods], history_df, 0
    ) == [29, 29]
    assert _count_rewritten_partitions(
        windows_job, [windows_job.responses, windows_job.periods], late_df, 1
    ) == [1, 1]
    assert collect_sorted_rows(windows_job.result())[0][:3] == (
        "AAA",
        at("2024-01-01 18:00"),
        2,
    )


def test_only_partitions_with_changed_alerts_are_rewritten(
    spark, make_sources, tmp_path
):
    job = delays.DelayEscalations(spark, tmp_path, id_block_bits=1)
    history_df = make_sources(
        flight_delays=[(n, 20, at("2024-01-02")) for n in range(140)]
    ).flight_delays
    late_df = make_sources(
        flight_delays=[(3, 30, at("2024-01-01")), (99, 30, at("2024-01-03"))]
    ).flight_delays
    assert [
        _count_rewritten_partitions(job, [job.alerts], df, batch_id)
        for batch_id, df in enumerate([history_df, late_df])
    ] == [[70], [1]]


def test_passenger_count_deltas_are_appended_and_periodically_compacted(
    make_sources, tmp_path
):
    sources = make_sources(
        flights=[(n,) for n in range(40)], bookings=[(1, 2, "CONFIRMED"), (2, 39, None)]
    )
    job = bookings.PassengerCounts(
        sources.flights, tmp_path, id_block_bits=2, fold_every=2
    )
    for batch_id, expected_rewrites in [
        (0, [1, 0]),
        (1, [1, 2]),
        (1, [0, 0]),
        (2, [1, 0]),
    ]:
        assert (
            _count_rewritten_partitions(
                job, [job.additions, job.counts], sources.bookings, batch_id
            )
            == expected_rewrites
        )
    assert collect_sorted_rows(
        job.result(), "flight_id", "bookings", "passenger_count"
    ) == [(2, 3, 3), (39, 3, 0)]
    booked_flights_df = sources.flights.where(
        build_id_range_filter(sources.bookings, "flight_id", 2)
    )
    assert collect_sorted_rows(booked_flights_df, "flight_id") == [(2,), (39,)]
    assert "Or(And(GreaterThanOrEqual(flight_id,2)" in get_query_plan(booked_flights_df)


def test_replay_starts_before_last_batch_is_written(
    spark, messy, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    processing_started = Event()
    batches = []

    class RecordingJob(StreamJob):
        def absorb(self, batch_df, batch_id):
            processing_started.set()
            batches.append(collect_sorted_rows(batch_df, "src_order"))

        def result(self):
            return [row for batch in batches for row in batch]

    def blocking_write(writer, path):
        assert not path.endswith("batch-00002") or processing_started.wait(120)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", blocking_write)
    replayed_rows = replay(
        RecordingJob(spark, tmp_path), messy, {"flight_feed": F.col("src_order")}
    )
    assert len(batches) == 3 and replayed_rows == collect_sorted_rows(
        messy.flight_feed, "src_order"
    )

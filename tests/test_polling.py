"""Tests for the weather polling stream, using a fake weather service."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.sources.weather_polls import PollingConfig, PollReader
from skyledger.streaming import polling
from skyledger.streaming.polling import PollReport, WeatherPollLoad
from skyledger.warehouse.schema import LOAD_AUDIT
from skyledger.warehouse.store import Warehouse
from tests.support import collect_sorted_rows


def test_no_duplicate_requests_across_restarts_and_failures(
    spark, warehouse, tmp_path, monkeypatch
):
    request_log_path = tmp_path / "requests"

    def fake_service(request, timeout):
        code = request["airport_code"]
        poll_no = request["poll_no"]
        with open(request_log_path, "a") as log:
            log.write(f"{code}{poll_no}:{timeout}\n")
        if (code, poll_no) == ("A", 2):
            raise TimeoutError
        return 503 if poll_no == 4 else 200, json.dumps(
            {"current": {"temperature_2m": poll_no % 4}}
        )

    locations = spark.sql(
        "VALUES ('A', 1D, 2D, NULL), ('B', 3D, 4D, 3) AS t(airport_code, lat, lon, last_poll)"
    )
    config = PollingConfig(
        "https://weather.invalid", fake_service, polls_per_batch=2, parallel_requests=2
    )

    def run_batch():
        job = WeatherPollLoad(Warehouse(spark, warehouse.path))
        job.poll(locations, config).awaitTermination()
        return job

    def fail_weather_load(*_):
        raise OSError("a made-up failure after the answers are stored")

    run_batch()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(polling, "load_weather", fail_weather_load)
        run_batch()
    run_batch()
    job = run_batch()
    expected_requests = [
        f"{poll}:10.0" for poll in "A1 A2 A3 A4 A5 A6 B1 B2 B3".split()
    ]
    assert sorted(request_log_path.read_text().split()) == expected_requests
    assert collect_sorted_rows(
        job.result(),
        "airport_code",
        "poll_no",
        "status_code",
        "weather_key",
        "temperature",
    ) == [
        ("A", 1, 200, 1, 1),
        ("A", 2, None, None, None),
        ("A", 3, 200, 3, 3),
        ("A", 4, 503, None, None),
        ("A", 5, 200, 1, 1),
        ("A", 6, 200, 2, 2),
        ("B", 1, 200, 1, 1),
        ("B", 2, 200, 2, 2),
        ("B", 3, 200, 3, 3),
    ]
    assert job.report() == PollReport(
        polls=6, answers=9, unusable={"http_error": 2}, weather_members=3
    )
    audit_rows = collect_sorted_rows(
        warehouse.read(LOAD_AUDIT), "run_no", "rejected", "inserted"
    )
    assert audit_rows == [(1, 1, 2), (2, 1, 1), (3, 0, 0)]


def test_skewed_location_requests_are_balanced_across_partitions(spark):
    locations = [
        {"airport_code": code, "last_poll": last_poll}
        for code, last_poll in zip("ABCD", (12, 100, 5, 18))
    ]
    reader = PollReader(
        locations,
        dict,
        PollingConfig("", polls_per_batch=500, parallel_requests=4),
        polls_done=10,
    )
    start = reader.initialOffset()
    end = reader.latestOffset()
    rows_by_partition = [
        pa.Table.from_batches(reader.read(partition)).to_pylist()
        for partition in reader.partitions(start, end)
    ]
    assert (start, end, reader.latestOffset()) == ({"polls": 10}, {"polls": 100}, end)
    assert [len(rows) for rows in rows_by_partition] == [25] * 4
    requests = [
        (row["airport_code"], row["poll_no"])
        for rows in rows_by_partition
        for row in rows
    ]
    assert requests == [
        (location["airport_code"], n)
        for location in locations
        for n in range(11, location["last_poll"] + 1)
    ]

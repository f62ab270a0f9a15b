"""Streaming data source for the weather service, with poll counts as offsets.

A poll sends one request per location. Spark logs each batch's offsets before running it and commits
them afterwards, so a restarted stream resumes from the first uncommitted poll.
"""

import math
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.weather_service import (
    RESPONSE_SCHEMA,
    TIMEOUT_SECONDS,
    Transport,
    make_request_sender,
    request_url,
)

POLL_SCHEMA = f"poll_no bigint, {RESPONSE_SCHEMA}"
# Locations are stream configuration, held in driver memory. The limit far exceeds the number of airports.
MAX_LOCATIONS = 100_000

_RESPONSE_BATCH_SIZE = 1024

# Pickle the reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PollingConfig:
    """Endpoint and polling settings. `parallel_requests` caps the number of concurrent requests."""

    endpoint: str
    transport: Transport | None = None
    polls_per_batch: int = 1
    parallel_requests: int = 8
    timeout: float = TIMEOUT_SECONDS


class PollReader(DataSourceStreamReader):
    """Plans the next polls on each trigger and splits their requests evenly across partitions."""

    def __init__(
        self,
        locations: Sequence[Mapping[str, Any]],
        send_request: Callable[[Mapping[str, Any]], dict],
        config: PollingConfig,
        polls_done: int,
    ):
        self._locations = locations
        self._ask = send_request
        self._polling = config
        self._planned = polls_done
        self._last_polls = [
            math.inf if (n := loc.get("last_poll")) is None else n for loc in locations
        ]
        self._schema = to_arrow_schema(StructType.fromDDL(POLL_SCHEMA))

    def initialOffset(self) -> dict:
        return {"polls": self._planned}

    def latestOffset(self) -> dict:
        end_poll = min(
            self._planned + self._polling.polls_per_batch,
            max(self._last_polls, default=0),
        )
        return {"polls": max(self._planned, end_poll)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._planned = max(self._planned, end["polls"])
        n_requests = sum(map(len, self._polls(start, end)))
        n_tasks = max(min(self._polling.parallel_requests, n_requests), 1)
        slices = [
            (i * n_requests // n_tasks, (i + 1) * n_requests // n_tasks)
            for i in range(n_tasks)
        ]
        return [InputPartition((start, end, *bounds)) for bounds in slices]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        responses = self._answers(*partition.value)
        while batch := list(islice(responses, _RESPONSE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch, self._schema)

    def _polls(self, start: dict, end: dict) -> list[range]:
        """Return each location's range of poll numbers between two offsets."""
        return [
            range(start["polls"] + 1, min(end["polls"], last) + 1)
            for last in self._last_polls
        ]

    def _answers(
        self, start: dict, end: dict, start_index: int, stop_index: int
    ) -> Iterator[dict]:
        """Send a slice of a batch's requests, indexed by location then poll, and yield the responses."""
        for location, polls in zip(self._locations, self._polls(start, end)):
            for poll_no in polls[max(start_index, 0) : max(stop_index, 0)]:
                yield {
                    "poll_no": poll_no,
                    **self._ask({**location, "poll_no": poll_no}),
                }
            start_index = start_index - len(polls)
            stop_index = stop_index - len(polls)


def read_polls(
    locations: DataFrame, config: PollingConfig, polls_done: int = 0
) -> DataFrame:
    """Return a stream of raw responses, each with its `poll_no`, starting after poll `polls_done`.

    Locations need `airport_code`, `lat` and `lon` columns, and may have a `last_poll` after which they are
    no longer polled. The transport receives their columns plus `url` and `poll_no`. There are no retries:
    a failed request yields a null status and body with `error` set, and does not affect the others.
    """
    if config.polls_per_batch < 1:
        raise ValueError("polls_per_batch must be positive")
    requests = locations.withColumn(
        "url", request_url(config.endpoint, F.col("lat"), F.col("lon"))
    )
    records = [
        row.asDict() for row in requests.orderBy("airport_code").take(MAX_LOCATIONS + 1)
    ]
    if len(records) > MAX_LOCATIONS:
        raise ValueError(f"One stream polls at most {MAX_LOCATIONS} locations")
    reader = PollReader(
        records,
        make_request_sender(config.transport, config.timeout),
        config,
        polls_done,
    )
    source_name = f"weather_polls_{uuid.uuid4().hex}"

    class WeatherPollDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return POLL_SCHEMA

        def streamReader(self, schema: StructType) -> PollReader:
            return reader

    locations.sparkSession.dataSource.register(WeatherPollDataSource)
    return locations.sparkSession.readStream.format(source_name).load()

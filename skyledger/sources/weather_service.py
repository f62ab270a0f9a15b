"""Polling the weather service from the executors."""

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.frames import from_records
from skyledger.sources.tables import SCHEMAS

REQUESTED_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weather_code",
    "wind_speed_10m",
)
TIMEOUT_SECONDS = 10.0

# Airports polled by default, with latitude and longitude in degrees.
DEFAULT_LOCATIONS = {
    "CMB": (7.1808, 79.8841),
    "DXB": (25.2532, 55.3657),
    "SIN": (1.3644, 103.9915),
    "LHR": (51.4700, -0.4543),
    "KUL": (2.7456, 101.7072),
    "DEL": (28.5562, 77.1000),
    "DOH": (25.2731, 51.6081),
    "BKK": (13.6900, 100.7501),
}

RESPONSE_SCHEMA = """airport_code string, url string, status_code int, body string, error string,
    fetched_at timestamp_ntz"""

# Takes a location's columns, including `url`, and a timeout. Returns the status code and body, or
# raises if there is no response.
Transport = Callable[[Mapping[str, Any], float], tuple[int, str | None]]


def default_locations(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_LOCATIONS` as a DataFrame with the `weather_locations` schema."""
    locations = DEFAULT_LOCATIONS.items()
    records = [
        {"airport_code": code, "lat": lat, "lon": lon} for code, (lat, lon) in locations
    ]
    return from_records(spark, records, SCHEMAS["weather_locations"])


def request_url(endpoint: str, lat: Column, lon: Column) -> Column:
    """Build the URL that requests current conditions at the given coordinates."""
    query = F.format_string("?latitude=%.4f&longitude=%.4f", lat, lon)
    variables = f"&current={','.join(REQUESTED_VARIABLES)}&timezone=auto"
    return F.concat(F.lit(endpoint), query, F.lit(variables))


def http_transport() -> Transport:
    """Return a transport that sends a single HTTP GET. It needs only the standard library on executors."""

    def get(request: Mapping[str, Any], timeout: float) -> tuple[int, str]:
        from urllib.error import HTTPError
        from urllib.request import urlopen

        try:
            response = urlopen(request["url"], timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return get


def make_request_sender(
    transport: Transport | None, timeout: float
) -> Callable[[Mapping[str, Any]], dict]:
    """Build a function that sends a request once and returns a `RESPONSE_SCHEMA` row, even on failure."""
    send = transport or http_transport()

    def send_request(request: Mapping[str, Any]) -> dict:
        response = {"airport_code": request["airport_code"], "url": request["url"]}
        try:
            response["status_code"], response["body"] = send(request, timeout)
        except Exception as exc:
            response["error"] = repr(exc)
        return response | {
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)
        }

    return send_request


def fetch_weather(
    locations: DataFrame,
    endpoint: str,
    output_path: str,
    transport: Transport | None = None,
    parallel_requests: int = 8,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Request each location's weather once, write the raw responses to a new directory and return them.

    There are no retries: a failed request yields a null status and body with `error` set, and does not
    affect the others. The result is read back from `output_path`, so actions on it send no new requests.
    `parallel_requests` caps the number of concurrent requests.
    """
    send_request = make_request_sender(transport, timeout)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(send_request, batch.to_pylist())), schema=arrow_schema
            )

    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    requests = locations.withColumn(
        "url", request_url(endpoint, F.col("lat"), F.col("lon"))
    )
    responses = requests.repartition(parallel_requests, "airport_code").mapInArrow(
        fetch_partition, schema
    )
    responses.write.parquet(output_path)
    stored = locations.sparkSession.read.schema(schema).parquet(output_path)
    return stored.withColumn("succeeded", F.col("status_code").eqNullSafe(200))

"""The star schema: five dimensions and one fact table, with their keys and constraints.

Besides the business columns, each row records the `source` that inserted it. Facts also record
`source_file` and `source_row` for lineage, so that any value can be traced to its source record.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import DecimalType, StructField, StructType

# Maximum string column lengths, in Unicode code points.
CODE_LENGTH = 10
FLIGHT_NUMBER_LENGTH = 20
CONDITION_LENGTH = 50
NAME_LENGTH = 100
AIRPORT_NAME_LENGTH = 150

MEASURE_TYPES = {
    "temperature": DecimalType(5, 2),
    "rainfall": DecimalType(6, 2),
    "wind_speed": DecimalType(6, 2),
    "visibility": DecimalType(6, 2),
}
MEASURES = tuple(MEASURE_TYPES)
WEATHER_COLUMNS = (*MEASURES, "weather_condition")
ROUTE_CODES = ("origin_code", "destination_code")
LINEAGE = ("source", "source_file", "source_row")


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key and the natural key (SQL expressions) are each unique.

    The primary key and the `required` columns are never null.
    """

    name: str
    columns: str
    primary_key: str | None = None
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the `columns` DDL string."""
        return StructType.fromDDL(self.columns)

    @property
    def business_fields(self) -> list[StructField]:
        """The schema fields, excluding lineage columns."""
        return [field for field in self.schema if field.name not in LINEAGE]


@dataclass(frozen=True)
class Relationship:
    """A foreign key: every non-null value of the child column must exist in the parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


DIM_DATE = Table(
    "dim_date",
    """date_key int, full_date date, day int, month int, month_name string, quarter int,
       year int, day_name string, source string""",
    primary_key="date_key",
    natural_key=("full_date",),
    required=("full_date",),
)
DIM_AIRLINE = Table(
    "dim_airline",
    "airline_key int, airline_code string, airline_name string, country string, source string",
    primary_key="airline_key",
    natural_key=("upper(airline_code)",),
    required=("airline_code", "airline_name"),
)
DIM_AIRPORT = Table(
    "dim_airport",
    """airport_key int, airport_code string, airport_name string, city string, country string,
       source string""",
    primary_key="airport_key",
    natural_key=("upper(airport_code)",),
    required=("airport_code", "airport_name"),
)
DIM_ROUTE = Table(
    "dim_route",
    "route_key int, origin_airport_key int, destination_airport_key int, source string",
    primary_key="route_key",
    natural_key=("origin_airport_key", "destination_airport_key"),
    required=("origin_airport_key", "destination_airport_key"),
)
DIM_WEATHER = Table(
    "dim_weather",
    """weather_key int, temperature decimal(5,2), rainfall decimal(6,2), wind_speed decimal(6,2),
       visibility decimal(6,2), weather_condition string, source string""",
    primary_key="weather_key",
    natural_key=WEATHER_COLUMNS,
)
FACT_FLIGHT = Table(
    "fact_flight",
    """flight_key bigint, date_key int, airline_key int, route_key int, weather_key int,
       flight_number string, departure_time timestamp_ntz, arrival_time timestamp_ntz,
       delay_minutes int, flight_duration_minutes int, passenger_count int,
       cancelled_flag boolean, source string, source_file string, source_row bigint""",
    primary_key="flight_key",
    natural_key=("flight_number",),
    required=("date_key", "airline_key", "route_key"),
)
STAR_TABLES = (DIM_DATE, DIM_AIRLINE, DIM_AIRPORT, DIM_ROUTE, DIM_WEATHER, FACT_FLIGHT)

STAR_RELATIONSHIPS = (
    Relationship("dim_route", "origin_airport_key", "dim_airport", "airport_key"),
    Relationship("dim_route", "destination_airport_key", "dim_airport", "airport_key"),
    Relationship("fact_flight", "date_key", "dim_date", "date_key"),
    Relationship("fact_flight", "airline_key", "dim_airline", "airline_key"),
    Relationship("fact_flight", "route_key", "dim_route", "route_key"),
    Relationship("fact_flight", "weather_key", "dim_weather", "weather_key"),
)

QUARANTINE = Table(
    "quarantine",
    """source string, source_file string, source_row bigint, record string,
       violations array<struct<column_name: string, violation: string, raw_value: string>>""",
    # Exclude `received_at` so that a record keeps the same key when its file is redelivered.
    natural_key=(*LINEAGE, """regexp_replace(record, '"received_at":"[^"]*"', '')"""),
)
RELEASED = Table(
    "released",
    f"{QUARANTINE.columns}, outcome string",
    natural_key=QUARANTINE.natural_key,
)
LOADED_FILES = Table(
    "loaded_files",
    "file_name string, size bigint, modified_millis bigint, digest string, run_no int",
    natural_key=("file_name", "run_no"),
)
MERGED_WEATHER = Table(
    "merged_weather", "weather_key int, replaced_by int", natural_key=("weather_key",)
)
TAKEOVER = Table(
    "takeover", "fingerprint string, finished boolean", natural_key=("finished",)
)
WITHDRAWN_FILES = Table(
    "withdrawn_files", "file_name string", natural_key=("file_name",)
)
WITHDRAWN_FACTS = Table(
    "withdrawn_facts", FACT_FLIGHT.columns, natural_key=("flight_key",)
)
LOAD_AUDIT = Table(
    "load_audit",
    """run_no int, position int, source string, status string, rows_read bigint, rejected bigint,
       skipped_stored bigint, skipped_duplicate bigint, inserted bigint, invalid_rows bigint,
       new_dates bigint, new_airlines bigint, new_airports bigint, new_routes bigint,
       new_weather bigint, weather_members bigint, error string, unreadable_times map<string, bigint>""",
    natural_key=("run_no", "position"),
)

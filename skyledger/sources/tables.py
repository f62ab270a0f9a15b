"""The raw source tables and their declared schemas."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from skyledger.functions.rules import Rule, violations
from skyledger.functions.temporal import ISO, parse_timestamp
from skyledger.operators.evaluation import evaluate_once
from skyledger.operators.frames import named
from skyledger.storage.files import Folder, read_parquet

FEED_COLUMNS = (
    "flight_date",
    "flight_number",
    "airline_code",
    "airline_name",
    "airline_country",
    "origin_airport",
    "destination_airport",
    "departure_time",
    "arrival_time",
    "departure_delay_minutes",
    "flight_duration_minutes",
    "cancelled_flag",
    "temperature",
    "rainfall",
    "wind_speed",
    "visibility",
    "weather_condition",
)

SCHEMAS = {
    "flight_feed": "src_order bigint, file_name string, received_at timestamp_ntz, "
    + ", ".join(f"{column} string" for column in FEED_COLUMNS),
    "feed_drops": "file_name string, received_at timestamp_ntz, content string",
    "airlines": "airline_id bigint, airline_code string, airline_name string, country string",
    "airports": """airport_id bigint, airport_code string, airport_name string, city string,
        country string""",
    "flights": """flight_id bigint, flight_number string, airline_id bigint,
        departure_airport_id bigint, arrival_airport_id bigint, scheduled_departure timestamp_ntz,
        actual_departure timestamp_ntz, actual_arrival timestamp_ntz, status string""",
    "flight_delays": "flight_id bigint, delay_minutes int, reported_at timestamp_ntz",
    "flight_cancellations": "cancellation_id bigint, flight_id bigint, cancelled_at timestamp_ntz",
    "bookings": """booking_id bigint, flight_id bigint, booking_status string, passenger_id bigint,
        booked_at timestamp_ntz""",
    "weather_locations": "airport_code string, lat double, lon double",
    "weather_responses": """response_id bigint, airport_code string, fetched_at timestamp_ntz,
        status_code int, body string""",
}
CHILD_TABLES = ("flight_delays", "flight_cancellations", "bookings")
OPERATIONAL_TABLES = ("flights", "airlines", "airports", *CHILD_TABLES)
FLIGHT_TIME_COLUMNS = ("scheduled_departure", "actual_departure", "actual_arrival")
UNREADABLE_TIMES_COLUMN = "unreadable_times"


def conform_to_schema(
    df: DataFrame, table_name: str, time_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    """Select the declared columns present in `df` and cast them to their declared types.

    A source database may store ids as narrower integers or timestamps as strings. Unparseable strings
    become null, but numbers are never lost to overflow: wider columns stay wide until validation, and an
    id exceeding 64 bits raises an error. Timestamps are parsed by `parse_timestamp` with the additional
    `time_formats`. Flights with string timestamps also get `unreadable_times`, which lists the column
    name and raw value of each parse failure.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name in source_types
    ]
    timestamps = {
        field.name: parse_timestamp(F.col(field.name), time_formats)
        for field in fields
        if field.dataType == TimestampNTZType()
        and isinstance(source_types[field.name], StringType)
    }
    columns = {
        field.name: _cast_column(field, source_types[field.name]) for field in fields
    }
    if timestamps:
        df = evaluate_once(df, _times=F.struct(*named(timestamps)))
        columns |= {name: F.col("_times")[name] for name in timestamps}
    if timestamps and table_name == "flights":
        parse_rules = [
            Rule(name, "unreadable", F.isnotnull(name) & F.isnull(columns[name]))
            for name in timestamps
        ]
        columns[UNREADABLE_TIMES_COLUMN] = violations(parse_rules)
    return df.select(*named(columns))


def _cast_column(field: StructField, source_type: DataType) -> Column:
    value = F.col(field.name)
    target_type = field.dataType
    if not isinstance(target_type, IntegralType):
        return value.try_cast(target_type)
    if isinstance(source_type, IntegralType):
        return value if source_type == LongType() else value.cast(target_type)
    as_double = value.try_cast("double")
    overflow_error = F.when(
        ~F.isnan(as_double) & as_double.isNotNull(),
        F.raise_error(f"A {field.name} is too large"),
    )
    as_decimal = value.try_cast("decimal(38,6)")
    truncated = (as_decimal - as_decimal % 1).try_cast(
        target_type if target_type == LongType() else "decimal(38,0)"
    )
    return F.coalesce(truncated, overflow_error)


class Sources:
    """Lazily opened source tables, exposed as attributes such as `sources.flights`."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    @classmethod
    def parquet(
        cls,
        spark: SparkSession,
        folder: str,
        optional: Collection[str] = (),
        time_formats: Sequence[str] | None = None,
    ) -> "Sources":
        """Create sources from `<folder>/<name>.parquet`. Missing `optional` tables are read as empty.

        The files must have the declared types unless `time_formats` is given, in which case they are
        cast by `conform_to_schema`.
        """

        def open_table(name: str) -> DataFrame:
            if name in optional and not Folder(spark, folder).holds(f"{name}.parquet"):
                return read_parquet(spark, StructType.fromDDL(SCHEMAS[name]), [])
            if time_formats is not None:
                return conform_to_schema(
                    spark.read.parquet(f"{folder}/{name}.parquet"), name, time_formats
                )
            return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")

        return cls(open_table)

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], time_formats: Sequence[str] = (ISO,)
    ) -> "Sources":
        """Create sources from existing DataFrames with any column types that `conform_to_schema` can cast."""
        return cls(lambda name: conform_to_schema(tables[name], name, time_formats))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"{name} is not a source table")
        table_df = self._open_table(name)
        setattr(self, name, table_df)
        return table_df

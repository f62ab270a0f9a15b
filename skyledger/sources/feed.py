"""Validation rules and type conversion for the flat flight feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.caching import built_once
from skyledger.functions.numbers import (
    overflows_decimal,
    overflows_whole,
    parse_decimal,
    parse_flag,
    parse_whole,
)
from skyledger.functions.rules import Rule, max_length, passes_rules
from skyledger.functions.temporal import (
    combine_date_time,
    date_key,
    parse_date,
    parse_formatted,
)
from skyledger.functions.text import is_missing, null_if_missing, strip
from skyledger.operators.evaluation import filter_without_pushdown, repartition_if_small
from skyledger.sources.tables import FEED_COLUMNS
from skyledger.warehouse import schema

CODE_COLUMNS = ("airline_code", "origin_airport", "destination_airport")
SPELLING_COLUMNS = ("airline_spelling", "origin_spelling", "destination_spelling")
TIME_COLUMNS = ("departure_time", "arrival_time")
MINUTE_COLUMNS = ("departure_delay_minutes", "flight_duration_minutes")
FILE_ORDER = ("received_at", "file_name")
REQUIRED_COLUMNS = ("flight_date", "airline_name", *CODE_COLUMNS)


@built_once
def feed_rules() -> tuple[Rule, ...]:
    """Return the rules that check raw feed rows against the warehouse's not-null, length and range constraints.

    Unparseable times and numbers are not violations: they load as null or 0.
    """
    flight_date = F.col("flight_date")
    return (
        *(Rule(name, "missing", is_missing(F.col(name))) for name in REQUIRED_COLUMNS),
        Rule(
            "flight_date",
            "unreadable",
            parse_date(flight_date).isNull() & ~is_missing(flight_date),
        ),
        *(max_length(name, schema.CODE_LENGTH) for name in CODE_COLUMNS),
        max_length("flight_number", schema.FLIGHT_NUMBER_LENGTH, stripped=True),
        max_length("airline_name", schema.NAME_LENGTH),
        max_length("airline_country", schema.NAME_LENGTH),
        max_length("weather_condition", schema.CONDITION_LENGTH),
        *(
            Rule(name, "out_of_range", overflows_whole(F.col(name)))
            for name in MINUTE_COLUMNS
        ),
        *(
            Rule(name, "out_of_range", overflows_decimal(F.col(name), decimal_type))
            for name, decimal_type in schema.MEASURE_TYPES.items()
        ),
    )


def standardise(
    feed_df: DataFrame,
    missing_tokens: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Normalise sender-specific missing-value tokens and date and time formats before a load.

    `missing_tokens` are additional strings to treat as null. The formats are Spark datetime patterns,
    such as `d.M.yyyy`, and are tried in order; values that match none are left unchanged.
    """

    def reformat_datetime(
        column: str, formats: Sequence[str], start: int, length: int
    ) -> Column:
        timestamps = (
            parse_formatted(F.col(column), pattern).cast("string")
            for pattern in formats
        )
        return F.coalesce(
            *(F.substring(timestamp, start, length) for timestamp in timestamps), column
        )

    cleaned_columns = {
        name: F.when(~F.col(name).isin(*missing_tokens), F.col(name))
        for name in FEED_COLUMNS
    }
    datetime_columns = {
        name: reformat_datetime(name, time_formats, 12, 8) for name in TIME_COLUMNS
    }
    datetime_columns["flight_date"] = reformat_datetime(
        "flight_date", date_formats, 1, 10
    )
    return feed_df.withColumns(cleaned_columns).withColumns(datetime_columns)


def is_file_feed(feed_df: DataFrame) -> bool:
    """Return whether the feed contains CSV file records rather than rows with a `src_order`."""
    return "record_no" in feed_df.columns


def row_id(feed_df: DataFrame) -> str:
    """Return the name of the column that, with `file_name`, identifies a row. Facts store it as `source_row`."""
    return "record_no" if is_file_feed(feed_df) else "src_order"


def row_order(feed_df: DataFrame) -> Column:
    """Return the sort key for delivery order. For CSV records it is a struct that is stable as new files arrive."""
    return (
        F.struct(*FILE_ORDER, "record_no")
        if is_file_feed(feed_df)
        else F.col("src_order")
    )


def get_validation_rules(feed_df: DataFrame) -> tuple[Rule, ...]:
    """Return `feed_rules`, plus a malformed-record check for CSV file feeds."""
    csv_rules = (
        [Rule("raw_record", "malformed", F.col("malformed"))]
        if is_file_feed(feed_df)
        else []
    )
    return (*feed_rules(), *csv_rules)


def get_valid_rows(feed_df: DataFrame) -> DataFrame:
    """Return the raw feed rows that pass validation, with their `row_order` as `src_order`."""
    df = feed_df.withColumn("src_order", row_order(feed_df))
    return filter_without_pushdown(
        repartition_if_small(df, "src_order"),
        passes_rules(get_validation_rules(feed_df)),
    )


def flight_number(raw_value: Column) -> Column:
    """Normalise a feed flight number for storage: strip it, preserve its case, and return null if missing."""
    return strip(null_if_missing(raw_value))


def convert_feed(feed_df: DataFrame) -> DataFrame:
    """Replace the 17 string columns with typed flight columns; other columns pass through.

    `airline_code`, `origin_code` and `destination_code` are upper-cased for use as join keys, and the
    `*_spelling` columns keep the original values. Both times use the flight date, even for overnight flights.
    """
    passthrough_columns = [name for name in feed_df.columns if name not in FEED_COLUMNS]
    parsed_df = feed_df.withColumn("flight_date", parse_date(F.col("flight_date")))
    return parsed_df.select(*passthrough_columns, *_conversion_columns())


def derived_columns(
    raw_code_columns: Sequence[str] = SPELLING_COLUMNS,
) -> dict[str, Column]:
    """Return the columns derived from `flight_date` and the raw airline, origin and destination codes."""
    airline, origin, destination = raw_code_columns
    return {
        "date_key": date_key(F.col("flight_date")),
        "airline_code": F.upper(airline),
        "origin_code": F.upper(origin),
        "destination_code": F.upper(destination),
    }


def get_feed_flights(feed_df: DataFrame) -> DataFrame:
    """Return the valid feed rows converted to typed flight columns."""
    return convert_feed(get_valid_rows(feed_df))


@built_once
def _conversion_columns() -> tuple[Column, ...]:
    flight_date = F.col("flight_date")
    delay, duration = (parse_whole(F.col(name)) for name in MINUTE_COLUMNS)
    columns = {
        "flight_number": flight_number(F.col("flight_number")),
        "flight_date": flight_date,
        **derived_columns(CODE_COLUMNS),
        **{
            target: F.col(source)
            for target, source in zip(SPELLING_COLUMNS, CODE_COLUMNS)
        },
        "airline_name": F.col("airline_name"),
        "airline_country": null_if_missing(F.col("airline_country")),
        **{name: combine_date_time(flight_date, F.col(name)) for name in TIME_COLUMNS},
        "delay_minutes": F.coalesce(delay, F.lit(0)),
        "flight_duration_minutes": F.coalesce(duration, F.lit(0)),
        "passenger_count": F.lit(None).cast("int"),
        "cancelled_flag": parse_flag(F.col("cancelled_flag")),
        **{
            name: parse_decimal(F.col(name), decimal_type)
            for name, decimal_type in schema.MEASURE_TYPES.items()
        },
        "weather_condition": null_if_missing(F.col("weather_condition")),
    }
    return tuple(value.alias(name) for name, value in columns.items())

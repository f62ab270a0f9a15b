"""Column expressions for dates, wall-clock times and calendar attributes.

Timestamps are `timestamp_ntz` and are never converted to zoned timestamps, so results are
independent of the session time zone, including across daylight saving time transitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import matches_pattern, is_missing

# Sentinel format for anything Spark can cast: ISO 8601 with optional time, fractional seconds and zone.
ISO = "iso"

# Valid year range for feed dates: 1678 to 2261.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_YEAR_FIRST = _YEAR + r"(?:-\d\d?-|/\d\d?/)\d\d?"
_MONTH_FIRST = r"\d\d?/\d\d?/" + _YEAR

_MINUTES_AND_SECONDS = r":[0-5]\d(?::[0-5]\d)?"
_CLOCK_24 = r"(?:[01]?\d|2[0-3])" + _MINUTES_AND_SECONDS
_CLOCK_12 = r"(?:0?[1-9]|1[0-2])" + _MINUTES_AND_SECONDS + r" [AaPp][Mm]"
_DATE_THEN_TIME = r"\A( *+[\d/-]++ *)[ T](.*+)\z"


def parse_date(text: Column) -> Column:
    """Parse a date in `yyyy-M-d`, `yyyy/M/d` or `M/d/yyyy` format; null for anything else."""
    iso_text = F.when(
        matches_pattern(text, _YEAR_FIRST), F.replace(text, F.lit("/"), F.lit("-"))
    ).when(
        matches_pattern(text, _MONTH_FIRST),
        F.regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2"),
    )
    return iso_text.try_cast("date")


def is_time(text: Column) -> Column:
    """Check whether `text` is a time of day in `H:mm[:ss]` or `h:mm[:ss] AM` format; never null."""
    return text.isNotNull() & matches_pattern(text, f"{_CLOCK_24}|{_CLOCK_12}")


def combine_date_time(date_col: Column, time_text: Column) -> Column:
    """Combine a date and a time string into a timestamp; midnight if the time is missing, null if malformed."""
    trimmed = F.trim(time_text)
    time_on_epoch_date = (
        F.when(
            matches_pattern(time_text, _CLOCK_24),
            F.concat(F.lit("1970-01-01 "), trimmed).cast("timestamp_ntz"),
        )
        .when(
            matches_pattern(time_text, _CLOCK_12),
            F.to_timestamp_ntz(trimmed, F.lit("h:mm[:ss] a")),
        )
        .when(is_missing(time_text), _epoch())
    )
    return date_col.cast("timestamp_ntz") + (time_on_epoch_date - _epoch())


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse any supported date and time separated by a space or `T`, falling back to `formats` in order.

    Each value is parsed independently of other rows, and is null if no format matches.
    """
    date_text, time_text = (
        F.regexp_extract(text, _DATE_THEN_TIME, group) for group in (1, 2)
    )
    parsed = F.when(
        is_time(time_text), combine_date_time(parse_date(date_text), time_text)
    )
    return F.coalesce(parsed, *(parse_formatted(text, pattern) for pattern in formats))


def parse_formatted(text: Column, pattern: str) -> Column:
    """Parse a `timestamp_ntz` using a Spark datetime pattern or `ISO`; null if the text does not match."""
    if pattern == ISO:
        return text.try_cast("timestamp_ntz")
    csv_options = {"timestampNTZFormat": pattern, "sep": "\x1f"}
    return F.from_csv(F.trim(text), "time timestamp_ntz", csv_options)["time"]


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes from `start` to `end`, truncated toward zero and possibly negative."""
    return (end - start).cast("interval minute").cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00."""
    return ((timestamp - _epoch()).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def period_start(timestamp: Column, hours: int) -> Column:
    """Truncate a timestamp to the start of its `hours`-hour window, with windows restarting at midnight."""
    hour = F.hour(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=hour - hour % hours
    )


def date_key(date_col: Column) -> Column:
    """Convert a date or timestamp to an integer `yyyyMMdd` key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_of_key(key: Column) -> Column:
    """Convert an integer `yyyyMMdd` key to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_key(date_col: Column) -> Column:
    """Convert a date or timestamp to an integer `yyyyMM` key."""
    return F.year(date_col) * 100 + F.month(date_col)


def day_name(date_col: Column) -> Column:
    """Return the full English weekday name of a date or timestamp."""
    return F.date_format(date_col.cast("date"), "EEEE")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Derive the date dimension columns from a date."""
    return {
        "date_key": date_key(date_col),
        "full_date": date_col,
        "day": F.dayofmonth(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "day_name": day_name(date_col),
    }


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO date or timestamp string."""
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal("1970-01-01")

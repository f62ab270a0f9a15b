"""Predicates for on-time, cancelled and confirmed status, and related aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.temporal import minutes_between

ON_TIME_MINUTES = 15


def is_on_time() -> Column:
    """Check whether `delay_minutes` is at most 15 and `cancelled_flag` is false; never null."""
    on_time = (F.col("delay_minutes") <= ON_TIME_MINUTES) & ~F.col("cancelled_flag")
    return F.coalesce(on_time, F.lit(False))


def has_cancelled_status() -> Column:
    """Check whether a flight's `status` is exactly `CANCELLED`; never null."""
    return F.col("status").eqNullSafe("CANCELLED")


def has_booking_status(status: str) -> Column:
    """Check whether `booking_status`, uppercased but not trimmed, equals `status`; never null."""
    return F.upper("booking_status").eqNullSafe(status)


def is_confirmed() -> Column:
    """Check whether a booking is confirmed and therefore counts as a passenger."""
    return has_booking_status("CONFIRMED")


def observed_delay() -> Column:
    """Return the whole minutes from a flight's scheduled departure to its actual departure."""
    return minutes_between(F.col("scheduled_departure"), F.col("actual_departure"))


def flown_minutes() -> Column:
    """Return the whole minutes from a flight's actual departure to its actual arrival."""
    return minutes_between(F.col("actual_departure"), F.col("actual_arrival"))


def percentage(condition: Column) -> Column:
    """Compute the unrounded percentage of a group's rows that meet the condition."""
    return F.count_if(condition) * 100 / F.count("*")


def total(column: Column | str) -> Column:
    """Sum a column over a group, returning 0 if every value is null."""
    return F.coalesce(F.sum(column), F.lit(0))


def punctuality_counters() -> dict[str, Column]:
    """Return per-flight expressions for the additive measures of a punctuality summary."""
    return {
        "flights": F.lit(1).cast("bigint"),
        "cancelled_flights": F.col("cancelled_flag").cast("bigint"),
        "on_time_flights": is_on_time().cast("bigint"),
        "total_delay_minutes": F.col("delay_minutes").cast("bigint"),
    }

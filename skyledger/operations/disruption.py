"""Flight delay and cancellation patterns by time and airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.punctuality import is_on_time, percentage
from skyledger.functions.temporal import day_name
from skyledger.sources.operational import with_cancellation, with_delay
from skyledger.sources.tables import Sources


def punctuality_by_weekday_and_hour(sources: Sources) -> DataFrame:
    """Aggregate punctuality metrics by weekday and hour of scheduled departure."""
    scheduled_departure = F.col("scheduled_departure")
    return (
        _scheduled_flights(sources)
        .groupBy(
            day_name(scheduled_departure).alias("day_name"),
            F.hour(scheduled_departure).alias("hour"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if("cancelled_flag").alias("cancelled_flights"),
            F.avg("delay_minutes").alias("avg_delay_minutes"),
            percentage(is_on_time()).alias("on_time_pct"),
        )
    )


def find_disruption_streaks(sources: Sources, min_flights: int = 2) -> DataFrame:
    """Find streaks of consecutive days when at least half of an airport's departures were not on time.

    A day with fewer than `min_flights` departures ends a streak.
    """
    disrupted_days = (
        _scheduled_flights(sources)
        .where(F.col("departure_airport_id").isNotNull())
        .groupBy(
            F.col("departure_airport_id").alias("airport_id"),
            F.col("scheduled_departure").cast("date").alias("day"),
        )
        .agg(
            F.count("*").alias("flights"), F.count_if(~is_on_time()).alias("disrupted")
        )
        .where(
            (F.col("flights") >= min_flights)
            & (2 * F.col("disrupted") >= F.col("flights"))
        )
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("airport_id").orderBy("day")
    )
    return (
        disrupted_days.withColumn("spell", streak_id)
        .groupBy("airport_id", "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("flights").alias("flights"),
            F.sum("disrupted").alias("disrupted_flights"),
        )
        .drop("spell")
    )


def _scheduled_flights(sources: Sources) -> DataFrame:
    scheduled = sources.flights.where(F.col("scheduled_departure").isNotNull())
    return with_cancellation(
        with_delay(scheduled, sources.flight_delays), sources.flight_cancellations
    )

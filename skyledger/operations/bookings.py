"""Booking curves: cumulative bookings by lead time before departure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.punctuality import has_booking_status, is_confirmed


def weekly_booking_curve(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Return booking counts by status and the cumulative confirmed share per airline and lead time.

    Lead time is in whole weeks before departure; bookings dated after their flight count as week -1.
    Bookings are pre-aggregated by flight and day before the join, so even a heavily booked flight
    contributes only one row per booking date.
    """
    status_filters = {
        "confirmed": is_confirmed(),
        "cancelled": has_booking_status("CANCELLED"),
    }
    status_filters["other"] = ~(
        status_filters["confirmed"] | status_filters["cancelled"]
    )
    daily_counts = (
        bookings.where(F.col("booked_at").isNotNull())
        .groupBy("flight_id", F.col("booked_at").cast("date").alias("booked_on"))
        .agg(
            *(
                F.count_if(condition).alias(status)
                for status, condition in status_filters.items()
            )
        )
    )
    days_before = F.datediff(F.col("scheduled_departure").cast("date"), "booked_on")
    weeks_before = F.greatest(F.floor(days_before / 7), F.lit(-1)).cast("int")
    weekly_counts = (
        daily_counts.join(
            flights.dropna(subset=["airline_id", "scheduled_departure"]), "flight_id"
        )
        .groupBy("airline_id", weeks_before.alias("weeks_before"))
        .agg(*(F.sum(status).alias(status) for status in status_filters))
    )
    airline_window = Window.partitionBy("airline_id")
    cumulative_confirmed = F.sum("confirmed").over(
        airline_window.orderBy(F.desc("weeks_before"))
    )
    cumulative_share = F.try_divide(
        cumulative_confirmed, F.sum("confirmed").over(airline_window)
    )
    return weekly_counts.withColumns(
        {"confirmed_so_far": cumulative_confirmed, "share_so_far": cumulative_share}
    )

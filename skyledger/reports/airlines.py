"""Punctuality reports by airline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import rounded_quotient
from skyledger.functions.punctuality import ON_TIME_MINUTES, is_on_time, total
from skyledger.functions.temporal import month_key
from skyledger.operators import histograms


def performance(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Build the main report: flights, passengers, mean delay and on-time rate, busiest airline first.

    Codes that share an airline name are grouped into one row. Cancelled flights are included in the
    mean and count as not on time. Facts are pre-aggregated by `airline_key` to avoid joining
    individual fact rows to `airlines`.
    """
    airline_totals = facts.groupBy("airline_key").agg(
        F.count("*").alias("flights"),
        total("passenger_count").alias("passengers"),
        F.sum("delay_minutes").alias("delay"),
        F.count_if(is_on_time()).alias("on_time"),
    )
    flight_count = F.sum("flights")
    return (
        airline_totals.join(airlines, "airline_key")
        .groupBy("airline_name")
        .agg(
            flight_count.alias("total_flights"),
            F.sum("passengers").alias("recorded_passengers"),
            rounded_quotient(F.sum("delay"), flight_count)
            .cast("double")
            .alias("avg_delay_mins"),
            rounded_quotient(100 * F.sum("on_time"), flight_count)
            .cast("double")
            .alias("on_time_rate_pct"),
        )
        .orderBy(F.desc("total_flights"), "airline_name")
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute each airline's monthly on-time rate, rank and month-over-month change."""
    monthly_stats = facts.groupBy(
        "airline_code", F.trunc("flight_date", "month").alias("month")
    ).agg(
        F.count("*").alias("flights"),
        _on_time_rate().cast("decimal(5,2)").alias("on_time_rate_pct"),
    )
    month = F.col("month")
    rate = F.col("on_time_rate_pct")
    airline_window = Window.partitionBy("airline_code").orderBy(month)
    ytd_window = Window.partitionBy("airline_code", F.year(month)).orderBy(month)
    has_previous_month = F.lag(month).over(airline_window) == F.add_months(month, -1)
    return monthly_stats.select(
        "airline_code",
        month_key(month).alias("month_key"),
        "flights",
        rate,
        F.rank()
        .over(Window.partitionBy(month).orderBy(rate.desc()))
        .alias("month_rank"),
        F.when(has_previous_month, rate - F.lag(rate).over(airline_window)).alias(
            "change_pct"
        ),
        F.sum("flights").over(ytd_window).alias("year_to_date_flights"),
    )


def rolling_on_time(facts: DataFrame, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Compute rolling flight counts and on-time rates per airline and flight date.

    `periods` gives the trailing window lengths in calendar days, including the current day.
    """
    daily_counts = facts.groupBy("airline_code", "flight_date").agg(
        F.count("*").alias("flights"), F.count_if(is_on_time()).alias("on_time")
    )
    airline_window = Window.partitionBy("airline_code").orderBy(
        F.unix_date("flight_date")
    )
    rolling_columns = {}
    for days in periods:
        rolling_window = airline_window.rangeBetween(1 - days, 0)
        flight_count = F.sum("flights").over(rolling_window)
        rolling_columns[f"flights_{days}d"] = flight_count
        rolling_columns[f"on_time_pct_{days}d"] = (
            F.sum("on_time").over(rolling_window) * 100 / flight_count
        )
    return daily_counts.withColumns(rolling_columns).drop("on_time")


def delay_distribution(facts: DataFrame) -> DataFrame:
    """Compute each airline's exact delay percentiles and band counts, excluding cancelled flights."""
    delay = F.col("delay_minutes")
    bands = {
        "early": delay < 0,
        "on_time": delay.between(0, ON_TIME_MINUTES),
        "late": delay.between(ON_TIME_MINUTES + 1, 60),
        "very_late": delay.between(61, 180),
        "severe": delay > 180,
    }
    operated_flights = facts.where(~F.col("cancelled_flag"))
    bins = histograms.histogram(operated_flights, ["airline_code"], "delay_minutes")
    return (
        histograms.with_cumulative_weight(bins, ["airline_code"], "delay_minutes")
        .groupBy("airline_code")
        .agg(
            F.sum("weight").alias("flights"),
            *(
                histograms.percentile("delay_minutes", p).alias(f"p{p}")
                for p in (50, 90, 99)
            ),
            F.max(delay).alias("max_delay"),
            *(
                histograms.sum_weight_if(condition).alias(band)
                for band, condition in bands.items()
            ),
        )
    )


def _on_time_rate() -> Column:
    return rounded_quotient(F.count_if(is_on_time()) * 100, F.count("*"))

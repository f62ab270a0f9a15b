"""Flight measures by calendar period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import punctuality_counters, total
from skyledger.functions.temporal import calendar_attributes

_PERIOD_LEVELS = ("year", "quarter", "month", "day")

# SQL report that joins all six warehouse tables; run it with `warehouse.views.run_sql`.
QUARTERLY_DELAYS_SQL = """
    SELECT d.year, d.quarter, a.airline_name, origin.country AS origin_country,
           w.weather_condition,
           count(*) AS flights,
           count_if(f.cancelled_flag) AS cancelled_flights,
           sum(f.delay_minutes) AS total_delay_minutes
    FROM fact_flight f
    JOIN dim_date d ON d.date_key = f.date_key
    JOIN dim_airline a ON a.airline_key = f.airline_key
    JOIN dim_route r ON r.route_key = f.route_key
    JOIN dim_airport origin ON origin.airport_key = r.origin_airport_key
    -- Facts without weather get negative stand-in keys, so they do not all land in one task.
    LEFT JOIN dim_weather w ON w.weather_key = coalesce(f.weather_key, -f.flight_key)
    GROUP BY ALL
"""


def rollup(facts: DataFrame) -> DataFrame:
    """Roll up measures by day, month, quarter, year and grand total; `grain` identifies the level.

    Facts are pre-aggregated by day and airline, so only those totals are expanded to the five grains.
    """
    daily_totals = facts.groupBy("flight_date", "airline_code").agg(
        *(F.sum(value).alias(name) for name, value in punctuality_counters().items()),
        total("passenger_count").alias("passengers"),
    )
    calendar_columns = calendar_attributes(F.col("flight_date"))
    grain_candidates = [
        F.when(F.grouping(level) == 0, level) for level in reversed(_PERIOD_LEVELS)
    ]
    period_stats = (
        daily_totals.withColumns(
            {level: calendar_columns[level] for level in _PERIOD_LEVELS}
        )
        .rollup(*_PERIOD_LEVELS)
        .agg(
            F.coalesce(*grain_candidates, F.lit("all")).alias("grain"),
            F.sum("flights").alias("flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
            F.count_distinct("airline_code").alias("airlines"),
            F.sum("passengers").alias("passengers"),
            (F.sum("total_delay_minutes") / F.sum("flights")).alias(
                "avg_delay_minutes"
            ),
            (F.sum("on_time_flights") * 100 / F.sum("flights")).alias("on_time_pct"),
        )
    )
    return period_stats.select("grain", *period_stats.drop("grain").columns)

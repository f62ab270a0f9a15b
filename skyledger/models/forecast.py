"""Forecast each airport's daily departures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models.evaluation import ModelRun, evaluate_against_baseline, publish_run
from skyledger.storage.scratch import Scratch

HALF_LIFE_DAYS = 42


def forecast_departures(
    flights: DataFrame, start: date, horizon_days: int, output_dir: str
) -> ModelRun:
    """Publish a forecast covering `horizon_days` days from `start` for every airport with an earlier flight.

    The forecast is the airport's share of recent departures times the network-wide average for that
    weekday, both exponentially weighted with a half-life of `HALF_LIFE_DAYS`. Pooling weekly
    seasonality avoids overfitting small airports. The seasonal naive `baseline` repeats the last week.
    """
    start_date = F.lit(start.isoformat()).cast("date")
    offset, count = F.col("offset"), F.col("count")
    daily_counts = (
        flights.select(
            F.col("departure_airport_id").alias("airport_id"),
            F.datediff(F.col("scheduled_departure").cast("date"), start_date).alias(
                "offset"
            ),
        )
        .dropna()
        .groupBy("airport_id", "offset")
        .count()
    )
    weighted_count = F.when(offset < 0, count * F.pow(2, offset / HALF_LIFE_DAYS))
    weekday_sums = [
        F.zeroifnull(F.sum(F.when(F.pmod(offset, 7) == i, weighted_count)))
        for i in range(7)
    ]
    with Scratch(flights.sparkSession) as scratch:
        saved = scratch.save(
            daily_counts,
            earliest=F.zeroifnull(F.min(offset)),
            sums=F.array(*weekday_sums),
        )
        factors = _compute_weekday_factors(
            list(saved.metrics["sums"]), saved.metrics["earliest"]
        )
        levels = (
            saved.rows.where(offset < 0)
            .groupBy("airport_id")
            .agg(F.sum(weighted_count).alias("level"))
        )
        last_week = saved.rows.select(
            "airport_id", (offset + 7).alias("weekday"), count.alias("before")
        )
        forecasts = (
            levels.withColumn(
                "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
            )
            .withColumn("weekday", offset % 7)
            .join(saved.rows, ["airport_id", "offset"], "left")
            .join(last_week, ["airport_id", "weekday"], "left")
            .select(
                "airport_id",
                F.date_add(start_date, offset).alias("forecast_date"),
                F.zeroifnull(count).alias("actual_flights"),
                (F.col("level") * F.lit(factors)[F.col("weekday")]).alias(
                    "forecast_flights"
                ),
                F.zeroifnull("before").alias("baseline"),
            )
        )
        return publish_run(
            forecasts,
            output_dir,
            lambda df: evaluate_against_baseline(
                df, "actual_flights", "forecast_flights"
            ),
        )


def _compute_weekday_factors(
    weighted_flights: list[float], min_offset: int
) -> list[float]:
    """Return each weekday's expected departures per unit of an airport's weighted flight count."""
    weighted_total = sum(weighted_flights) or 1.0
    weighted_days = [0.0] * 7
    for offset in range(min_offset, 0):
        weighted_days[offset % 7] += 2 ** (offset / HALF_LIFE_DAYS)
    default_factor = 1 / (sum(weighted_days) or 1.0)
    return [
        flights / days / weighted_total if days else default_factor
        for flights, days in zip(weighted_flights, weighted_days)
    ]

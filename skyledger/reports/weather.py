"""Reports on the impact of weather on punctuality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.punctuality import is_on_time, percentage
from skyledger.storage.scratch import materialize
from skyledger.warehouse.schema import MEASURES


def delay_impact(facts: DataFrame, baseline: str = "Clear") -> DataFrame:
    """Summarize delays and cancellations by weather condition.

    `disruption_ratio` is the rate of flights not on time divided by the same rate in `baseline`
    weather. It is null if the baseline has no disrupted flights.
    """
    condition_stats = facts.groupBy("weather_condition").agg(
        F.count("*").alias("flights"),
        F.avg("delay_minutes").alias("avg_delay_minutes"),
        percentage(F.col("cancelled_flag")).alias("cancelled_pct"),
        percentage(is_on_time()).alias("on_time_pct"),
        *(
            F.try_divide(F.sum(name).cast("double"), F.count(name)).alias(f"avg_{name}")
            for name in ("visibility", "wind_speed")
        ),
        percentage(~is_on_time()).alias("disrupted"),
    )
    condition_stats = materialize(condition_stats)
    baseline_rate = (
        condition_stats.where(F.col("weather_condition") == baseline)
        .select("disrupted")
        .scalar()
    )
    return condition_stats.withColumn(
        "disruption_ratio", F.try_divide("disrupted", baseline_rate)
    ).drop("disrupted")


def delay_correlation(facts: DataFrame, min_flights: int = 30) -> DataFrame:
    """Compute the Pearson correlation with delay and the least-squares fit per origin and measure.

    Correlation, slope and intercept are all null if the measure is constant. If only the delay is
    constant, the slope is zero and only the correlation is null.
    """
    operated_flights = facts.where(~F.col("cancelled_flag"))
    unpivoted = operated_flights.unpivot(
        ["origin_code", "delay_minutes"], list(MEASURES), "measure", "value"
    )
    x = F.col("value").cast("double")
    y = F.col("delay_minutes").cast("double")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = F.covar_pop(x, y)
    slope = F.when(x_varies, F.when(y_varies, covariance / F.var_pop(x)).otherwise(0.0))
    correlation = F.when(
        x_varies & y_varies, covariance / F.sqrt(F.var_pop(x) * F.var_pop(y))
    )
    return (
        unpivoted.where(F.col("value").isNotNull())
        .groupBy("origin_code", "measure")
        .agg(
            F.count("*").alias("flights"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        )
        .where(F.col("flights") >= min_flights)
    )

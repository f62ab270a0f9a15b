"""Volume, punctuality and competition by route and airport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.punctuality import punctuality_counters, total
from skyledger.functions.temporal import month_key
from skyledger.operators.frames import explode_variants
from skyledger.warehouse.schema import ROUTE_CODES


def performance(facts: DataFrame) -> DataFrame:
    """Compute volume, punctuality, mean duration and return flight count for each directed route.

    A duration of 0 means unknown, so only positive durations are included in the mean.
    """
    duration = F.when(
        F.col("flight_duration_minutes") > 0, F.col("flight_duration_minutes")
    )
    route_airline_totals = facts.groupBy(*ROUTE_CODES, "airline_code").agg(
        *(F.sum(value).alias(name) for name, value in punctuality_counters().items()),
        total("passenger_count").alias("passengers"),
        F.sum(duration).alias("minutes_flown"),
        F.count(duration).alias("timed_flights"),
    )
    route_stats = route_airline_totals.groupBy(*ROUTE_CODES).agg(
        F.sum("flights").alias("flights"),
        F.count("*").alias("airlines"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
        F.sum("passengers").alias("passengers"),
        (F.sum("total_delay_minutes") / F.sum("flights")).alias("avg_delay_minutes"),
        (F.sum("on_time_flights") * 100 / F.sum("flights")).alias("on_time_pct"),
        F.try_divide(F.sum("minutes_flown"), F.sum("timed_flights")).alias(
            "avg_duration_minutes"
        ),
    )
    bidirectional_flights = F.sum("flights").over(
        Window.partitionBy(F.least(*ROUTE_CODES), F.greatest(*ROUTE_CODES))
    )
    outbound_flights = F.when(
        F.col("origin_code") != F.col("destination_code"), F.col("flights")
    )
    return route_stats.withColumn(
        "return_flights", bidirectional_flights - F.zeroifnull(outbound_flights)
    )


def worst_per_airline(facts: DataFrame, routes: int = 3) -> DataFrame:
    """Return each airline's top routes by total delay minutes, treating negative delays as zero."""
    route_delays = (
        facts.where(~F.col("cancelled_flag"))
        .groupBy("airline_code", *ROUTE_CODES)
        .agg(
            F.count("*").alias("flights"),
            F.sum(F.greatest("delay_minutes", F.lit(0))).alias("lost_minutes"),
        )
        .where(F.col("lost_minutes") > 0)
    )
    rank_window = Window.partitionBy("airline_code").orderBy(
        F.desc("lost_minutes"), *ROUTE_CODES
    )
    ranked = route_delays.withColumn("position", F.row_number().over(rank_window))
    airline_totals = route_delays.groupBy("airline_code").agg(
        F.sum("lost_minutes").alias("all_lost")
    )
    return (
        ranked.where(F.col("position") <= routes)
        .join(airline_totals, "airline_code")
        .select(
            "airline_code",
            "position",
            *ROUTE_CODES,
            "flights",
            "lost_minutes",
            (F.col("lost_minutes") * 100 / F.col("all_lost")).alias("share_pct"),
        )
    )


def market_share(facts: DataFrame) -> DataFrame:
    """Compute each airline's share of flights per airport pair, combining both directions.

    `concentration` is the Herfindahl index: the sum of the market's squared shares.
    """
    airport_pair = F.least(*ROUTE_CODES).alias("airport_a"), F.greatest(
        *ROUTE_CODES
    ).alias("airport_b")
    operated_flights = facts.where(~F.col("cancelled_flag"))
    flight_counts = operated_flights.groupBy(*airport_pair, "airline_code").agg(
        F.count("*").alias("flights")
    )
    market_window = Window.partitionBy("airport_a", "airport_b")
    shares = flight_counts.withColumns(
        {
            "share": F.col("flights") / F.sum("flights").over(market_window),
            "share_rank": F.rank().over(market_window.orderBy(F.desc("flights"))),
        }
    )
    return shares.withColumn(
        "concentration", F.sum(F.col("share") ** 2).over(market_window)
    )


def airport_traffic(facts: DataFrame) -> DataFrame:
    """Count each airport's monthly departures, arrivals and passengers, ranked by total movements."""
    is_operated = ~F.col("cancelled_flag")

    def build_movement(code_column: str, outbound: bool) -> dict[str, Column]:
        return {"airport_code": F.col(code_column), "outbound": F.lit(outbound)}

    def sum_passengers_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("passenger_count")))

    exploded_movements = explode_variants(
        build_movement("origin_code", True), build_movement("destination_code", False)
    )
    is_departure = is_operated & F.col("outbound")
    is_arrival = is_operated & ~F.col("outbound")
    traffic = (
        facts.select("*", exploded_movements)
        .groupBy(month_key(F.col("flight_date")).alias("month_key"), "airport_code")
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(is_arrival).alias("arrivals"),
            sum_passengers_if(is_departure).alias("passengers_out"),
            sum_passengers_if(is_arrival).alias("passengers_in"),
            F.count_if(~is_operated & F.col("outbound")).alias("cancelled_departures"),
        )
    )
    total_movements = F.col("departures") + F.col("arrivals")
    rank_window = Window.partitionBy("month_key").orderBy(total_movements.desc())
    return traffic.withColumn("traffic_rank", F.rank().over(rank_window))

"""Approximate percentiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sketches import find_frequent_values
from skyledger.sources.operational import exclude_cancelled, with_delay
from skyledger.sources.tables import Sources

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def delay_quantiles(sources: Sources, accuracy: int = 2000) -> DataFrame:
    """Estimate delay percentiles per departure airport, plus a network-wide row with a null `airport_id`.

    Each estimate is an observed delay with a relative rank error of at most 1 / `accuracy` in its group.
    """
    operated_flights = exclude_cancelled(sources.flights, sources.flight_cancellations)
    delays = with_delay(operated_flights, sources.flight_delays).select(
        F.col("departure_airport_id").alias("airport_id"), "delay_minutes"
    )
    percentiles = F.percentile_approx(
        "delay_minutes", list(_QUANTILES.values()), accuracy
    )
    return (
        delays.dropna()
        .rollup("airport_id")
        .agg(
            F.count("*").alias("flights"),
            *(percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find the frequent IDs in each column, measured as a fraction of its non-null rows.

    Every ID with a frequency of at least `support` is reported, and none below `support` / 2.
    """
    ids = df.unpivot([], list(columns), "column_name", "id").dropna()
    frequent_ids = find_frequent_values(ids, "id", 0.75 * support, ["column_name"])
    return frequent_ids.withColumnRenamed("value", "id")

"""Deduplicate to one complete row per key.

Both operators are aggregations, so they benefit from map-side partial aggregation: even a key with
a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import named


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order` for each key, plus `aggregates` over all rows for that key.

    Null is treated as a regular key value.
    """
    return _deduplicate(F.min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order` for each key, plus `aggregates` over all rows for that key."""
    return _deduplicate(F.max_by, rows, keys, order, aggregates)


def _deduplicate(
    agg_func: Callable[[Column, Column | str], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    grouped = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order).alias("_row"), *named(aggregates)
    )
    return grouped.select(*keys, "_row.*", *aggregates)

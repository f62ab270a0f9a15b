"""Z-order clustering, which colocates the rows matched by a filter on any of several columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 8


def with_z_value(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Add each row's Z-value over up to seven integer columns; nulls sort first.

    Each value is mapped to one of 256 quantile buckets before the bits are interleaved, so columns have
    equal weight regardless of range or skew. The bucket is found by binary search with one projection per
    step: Spark generates code for projections, but would interpret a lambda.
    """
    percentiles_sql = ", ".join(str(n / 2**_BITS) for n in range(1, 2**_BITS))
    quantiles = rows.selectExpr(
        *(f"approx_percentile(`{c}`, array({percentiles_sql}))" for c in columns)
    ).first()
    buckets = {
        f"_cell_{c}": (F.col(c), _literal_array(bounds or [0]))
        for c, bounds in zip(columns, quantiles)
    }
    rows = rows.withColumns(dict.fromkeys(buckets, F.lit(0)))
    for bit in reversed(range(_BITS)):
        rows = rows.withColumns(
            {
                col: _binary_search_step(F.col(col), 2**bit, *args)
                for col, args in buckets.items()
            }
        )
    spread_bits = [
        sum((n >> bit & 1) << bit * len(columns) for bit in range(_BITS))
        for n in range(2**_BITS)
    ]
    z_value = reduce(
        lambda acc, col: acc * 2 + _literal_array(spread_bits)[F.col(col)],
        buckets,
        F.lit(0),
    )
    return rows.withColumn(name, z_value).drop(*buckets)


def _binary_search_step(
    index: Column, stride: int, value: Column, bounds: Column
) -> Column:
    """Advance `index` by `stride` if the next `stride` of the ascending `bounds` are all below `value`."""
    return index + F.when(
        F.get(bounds, index + (stride - 1)) < value, stride
    ).otherwise(0)


def _literal_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")

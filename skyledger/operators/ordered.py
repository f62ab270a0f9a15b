"""Row numbers and running aggregates over ordered data that is too large for one task.

Rows are range partitioned, so the boundaries follow the data's actual distribution. Each partition
is processed independently and then adjusted by an offset from the preceding partitions. The
partitions are materialized first, so that a retried task sees the same boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.storage.scratch import WriteResult, Scratch

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    scratch: Scratch,
    /,
    **metrics: Column,
) -> WriteResult:
    """Save the rows with a column `name` holding consecutive row numbers from 1, sorted by `order`."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    saved = scratch.save(
        sorted_rows.withColumn("_place", F.monotonically_increasing_id()),
        _last_slice=F.max(partition_id),
        **metrics,
    )
    row_number = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    if last_partition_id := saved.metrics.pop("_last_slice"):
        # Only one count per partition is collected to the driver.
        partition_sizes = dict(saved.rows.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(last_partition_id)), initial=0
        )
        offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
            "array<bigint>"
        )
        row_number += offset_array[partition_id]
    return replace(saved, rows=saved.rows.withColumn(name, row_number).drop("_place"))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows with the same `keys`, excluding the current row.

    The keys must not be null, and `order` must be unique per key. A key's first row gets sum 0 and
    maximum null. The maximum of a struct that starts with the `order` columns is the previous row.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in maxima.items()}

    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    saved = Scratch(rows.sparkSession).save(partitioned, last_slice=F.max("_slice"))
    window = _preceding_rows_window([*keys, "_slice"], order)
    result = saved.rows.withColumns(
        {n: agg_fn(v).over(window) for n, (agg_fn, v) in aggs.items()}
    )
    result = result.withColumns({name: F.zeroifnull(name) for name in sums})

    if saved.metrics["last_slice"]:
        offsets = _compute_partition_offsets(saved.rows, keys, aggs)
        result = result.join(
            F.broadcast(offsets), [*keys, "_slice"], "left"
        ).withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in sums}
            | {name: F.greatest(name, f"_carried.{name}") for name in maxima}
        )
    return result.select(*rows.columns, *aggs)


def _compute_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], aggs: dict
) -> DataFrame:
    """Aggregate the preceding partitions for each partition's first and last key.

    Only those keys can span partitions, so the result has at most two rows per partition.
    """
    if keys:
        key = F.struct(*keys)
        bounds = partitioned.groupBy("_slice").agg(
            F.array(F.min(key), F.max(key)).alias("ends")
        )
        boundary_keys = F.broadcast(bounds.select("_slice", F.inline("ends")))
        partitioned = partitioned.join(boundary_keys, [*keys, "_slice"], "left_semi")
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *(agg_fn(v).alias(n) for n, (agg_fn, v) in aggs.items())
    )
    window = _preceding_rows_window(keys, ["_slice"])
    offsets = F.struct(
        *(agg_fn(name).over(window).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    return totals.select(*keys, "_slice", offsets.alias("_carried"))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

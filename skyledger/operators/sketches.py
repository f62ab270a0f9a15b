"""Fixed-size sketches that summarise a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256
_COUNTERS_PER_ITEM = 12


def merge_group() -> Column:
    """Return a grouping column for a two-stage merge, so no single task merges every partition's sketch."""
    return F.spark_partition_id() % _MERGE_GROUPS


def find_frequent_values(
    rows: DataFrame, column: str, min_share: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each `value` estimated to make up at least `min_share` of its group's rows, in a single pass.

    The error in `estimated_rows` is less than 0.3 * `min_share` * `total_rows`; `total_rows` is exact.
    A group returns at most 2 / `min_share` values. Only sketches are shuffled, never the values.
    """
    top_k = int(2 / min_share)
    num_counters = int(_COUNTERS_PER_ITEM / min_share)
    partial_sketches = (
        rows.withColumn("_part", merge_group())
        .groupBy(*group_cols, "_part")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # The constant key keeps Spark from emitting an untyped sketch for a task that has no rows.
    merged_sketches = partial_sketches.groupBy(*group_cols, F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged_sketches.select(
        *group_cols, top_values.alias("value", "estimated_rows"), "total_rows"
    )
    return estimates.where(F.col("estimated_rows") >= min_share * F.col("total_rows"))

"""Exact percentiles from histograms.

A histogram has one row per group and distinct value, with a `weight`. For discrete values such as
minutes or days it stays small regardless of group size, so sorting it within a group is cheap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows for each group and value, as `weight`."""
    return rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("weight"))


def with_cumulative_weight(
    bins: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative `weight_so_far`, in ascending order of value, and the group's `total_weight`."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return bins.withColumns(
        {
            "weight_so_far": weight_sum.over(cumulative_window),
            "total_weight": weight_sum.over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the lowest value whose cumulative weight reaches `percent` of the total."""
    reaches_percentile = F.col("weight_so_far") * 100 >= F.col("total_weight") * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def sum_weight_if(condition: Column) -> Column:
    """Return an aggregate that sums the weight of the bins matching `condition`."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def with_median(
    bins: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's median to every bin, averaging the two middle values if the total weight is even."""
    group_window = Window.partitionBy(*group_cols)
    is_past_midpoint = F.col("weight_so_far") * 2 > F.col("total_weight")
    lower = percentile(value_col, 50).over(group_window)
    upper = F.min(F.when(is_past_midpoint, F.col(value_col))).over(group_window)
    return with_cumulative_weight(bins, group_cols, value_col).withColumn(
        output_col, (lower + upper) / 2
    )

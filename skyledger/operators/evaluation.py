"""Operators that control where expensive expressions are evaluated, without changing query results."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PARTITIONS = 2**31 - 1
_MIN_BYTES_PER_TASK = 256 * 1024


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them."""
    aliased_cols = [expr.alias(name) for name, expr in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased_cols))))


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage code generation boundary, preserving partitions and adding no shuffle.

    The JVM interprets methods over 8,000 bytes, which is several times slower than JIT-compiled code.
    A wide filter fused with a wide projection exceeds that limit; neither does on its own.
    """
    return rows if rows.isStreaming else rows.coalesce(_MAX_PARTITIONS)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply a large filter condition as a separate step, preventing predicate pushdown.

    A regular filter is pushed below shuffles and into projections, duplicating their expressions.
    """
    return add_codegen_barrier(
        evaluate_once(rows, _kept=condition).where("_kept").drop("_kept")
    )


def repartition_if_small(rows: DataFrame, *unique_cols: str) -> DataFrame:
    """Repartition a small input so that expensive parsing can use otherwise idle cores.

    Spark reads a few megabytes in a single task. An input that already has enough splits is returned
    unchanged. Passing `unique_cols` that identify each row enables hash partitioning, which avoids
    the sort required by round-robin partitioning.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    num_splits = math.ceil(size_bytes / max(spark._jconf.filesOpenCostInBytes(), 1))
    target_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(target_partitions, *unique_cols)
        if target_partitions > 2 * num_splits
        else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which it also uses to choose broadcast joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's source tables, skipping unknown sizes. Joins do not inflate the estimate."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size != unknown_size)

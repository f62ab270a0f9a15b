"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator column that explodes each input row into one row per variant in a single scan."""
    return F.inline(F.array(*(F.struct(*named(variant)) for variant in variants)))


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that detects changed values or rows and is independent of row order."""
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(28,0)")))


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few status records without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(records))), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))

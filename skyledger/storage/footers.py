"""Row counts and maximum values read from Parquet footers, without scanning the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.session import clone_session
from skyledger.storage.files import read_parquet

# Only Spark's V2 Parquet source supports aggregate pushdown, and it does not support bucketed reads.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class FooterStats:
    """The row count (`rows`) and the first column's maximum (`highest`, None if there are no rows)."""

    rows: int = 0
    highest: int | None = None


def read_footer_stats(
    spark: SparkSession, column: StructField, paths: Sequence[str]
) -> FooterStats:
    """Return the row count and the maximum of the non-null `column` for the files under `paths`.

    `column` must be the files' first column: Spark looks up footer statistics by position, not by name.
    """
    if not paths:
        return FooterStats()
    row_count, max_value = read_footer_stats_df(spark, column, paths).first()
    # The count is a sum over row groups, so it is null if all files are empty.
    return FooterStats(row_count or 0, max_value)


def read_footer_stats_df(
    spark: SparkSession, column: StructField, paths: Sequence[str]
) -> DataFrame:
    """Build the one-row query for `read_footer_stats` in a cloned session, leaving the caller's unchanged."""
    df = read_parquet(_get_pushdown_session(spark), StructType([column]), paths)
    return df.agg(F.count("*"), F.max(column.name))


@lru_cache(maxsize=4)
def _get_pushdown_session(spark: SparkSession) -> SparkSession:
    return clone_session(spark, _PUSHDOWN_SETTINGS)

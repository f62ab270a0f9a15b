"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    downsample_factor: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample 1 / `downsample_factor` of the rows in each stratum, rounded up; null is its own stratum.

    Adds `stratum_rows`, `sample_rows` and their ratio, `weight`. Selects the rows with the lowest
    seeded hash of `id_col` in each stratum, so the result is independent of input order. Hashes are
    bucketed by their leading bits: cumulative bucket counts identify the buckets that contribute to
    the sample, and only those are ranked, each in its own window partition.
    """
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), id_col))
    hashed_df = hashed_df.withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(stratum_col)
    stratum_rows = F.sum("count").over(stratum_window)
    bucket_stats = (
        hashed_df.groupBy(stratum_col, "_bucket")
        .count()
        .select(
            stratum_col,
            "_bucket",
            (
                F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")
            ).alias("_before"),
            stratum_rows.alias("stratum_rows"),
            F.ceil(stratum_rows / downsample_factor).alias("sample_rows"),
        )
    )
    candidate_buckets = bucket_stats.where(F.col("_before") < F.col("sample_rows"))
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy("_lot", id_col)
    )
    return (
        lookup(
            hashed_df,
            candidate_buckets,
            [stratum_col, "_bucket"],
            id_col,
            "inner",
            null_safe=True,
        )
        .withColumn("_rank", F.col("_before") + rank_in_bucket)
        .where(F.col("_rank") <= F.col("sample_rows"))
        .select(*df.columns, "stratum_rows", "sample_rows")
        .withColumn("weight", F.col("stratum_rows") / F.col("sample_rows"))
    )

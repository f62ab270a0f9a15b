"""Tests for estimating source size without scanning the data."""

from skyledger.operators.evaluation import estimate_source_bytes


def test_source_bytes_sum_across_join_and_exclude_unknown_sizes(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "ids"))
    parquet_df = spark.read.parquet(str(tmp_path / "ids"))
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("ids/*.parquet"))
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id long")
    assert estimate_source_bytes(parquet_df) == size_bytes
    assert estimate_source_bytes(parquet_df.join(parquet_df, "id")) == 2 * size_bytes
    assert estimate_source_bytes(parquet_df.join(unknown_size_df, "id")) == size_bytes

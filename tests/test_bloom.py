"""Tests for splitting rows with a Bloom filter built from lookup keys."""

from pyspark.sql import functions as F

from skyledger.operators.bloom import likely_among, surely_not_among


def test_split_is_complete_and_disjoint_with_no_false_negatives(spark):
    df = spark.range(6000).withColumn("code", F.nullif(F.col("id") % 3000, F.lit(0)))
    lookup_df = df.where("id < 100")
    candidate_ids, excluded_ids = (
        [row.id for row in filter_fn(df, lookup_df, ["code"], 100).collect()]
        for filter_fn in (likely_among, surely_not_among)
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(6000))
    assert {*range(100), *range(3000, 3100)} <= set(candidate_ids)
    assert len(candidate_ids) < 200 + 0.01 * 5800

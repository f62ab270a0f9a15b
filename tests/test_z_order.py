"""Tests for computing Z-order values."""

from bisect import bisect_left

from skyledger.operators.z_order import with_z_value
from tests.support import get_query_plan


def test_z_values_interleave_quantile_bucket_bits_without_higher_order_functions(spark):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "nullif(id * id % 701, 4) AS a", "id % 7 AS b"
    )
    percentiles = ", ".join(str(n / 256) for n in range(1, 256))
    bucket_bounds = df.selectExpr(
        *(f"approx_percentile({name}, array({percentiles}))" for name in "ab")
    ).first()
    result_df = with_z_value(df, ["a", "b"], "z")
    assert "lambdafunction" not in get_query_plan(result_df)
    for *values, z in result_df.collect():
        a, b = (
            0 if value is None else bisect_left(bounds, value)
            for value, bounds in zip(values, bucket_bounds)
        )
        assert f"{z:016b}" == "".join(x + y for x, y in zip(f"{a:08b}", f"{b:08b}"))

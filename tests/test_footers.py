"""Tests for reading Parquet footer statistics."""

from skyledger.storage.footers import FooterStats, read_footer_stats


def test_empty_files_report_zero_rows(spark, tmp_path):
    empty_df = spark.range(0)
    empty_df.write.parquet(str(tmp_path / "empty"))
    assert read_footer_stats(
        spark, empty_df.schema["id"], [str(tmp_path / "empty")]
    ) == FooterStats(0, None)

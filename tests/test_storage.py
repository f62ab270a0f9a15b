"""Tests for scratch tables, versioning and merges, including task and job failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skyledger.storage.merged_table import MergedTable, Partitioning, unpartitioned
from skyledger.storage.scratch import Scratch
from skyledger.storage.versions import VersionedFolder, publish_table, read_published
from tests.support import collect_sorted_rows


def _make_counts_table(
    spark, path, combine=lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
):
    partitioning = Partitioning("tens", F.floor(F.col("id") / 10))
    return MergedTable(spark, str(path), "id bigint, n bigint", partitioning, combine)


def _make_unit_counts(spark, start, end):
    return spark.range(start, end).withColumn("n", F.lit(1))


def test_scratch_removes_only_its_own_directory(spark):
    other_table = Scratch(spark).save(spark.range(3))
    with Scratch(spark) as scratch:
        file = Path(urlparse(scratch.save(spark.range(5)).rows.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert other_table.rows.count() == 3


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(cluster_session)


def test_metrics_do_not_double_count_retried_tasks(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up executor failure")

    flaky_df = spark.range(1000).mapInArrow(fail_first_attempt, "id bigint")
    saved = Scratch(spark).save(flaky_df, total=F.sum("id"))
    assert (saved.count, saved.metrics["total"], saved.rows.count()) == (
        1000,
        499_500,
        1000,
    )


def test_new_versions_are_published_atomically(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_table(spark.range(2), path)
    with pytest.raises(Exception, match="made-up"):
        publish_table(
            spark.range(9).where(
                F.assert_true(F.col("id") < 5, "made-up failure").isNull()
            ),
            path,
        )
    assert read_published(spark, path).count() == 2
    publish_table(spark.range(4), path)
    assert read_published(spark, path).count() == 4


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = _make_counts_table(spark, tmp_path)
    assert table.merge(_make_unit_counts(spark, 8, 12), "writer", 0)
    initial_locations = table.locations()
    assert table.merge(_make_unit_counts(spark, 11, 13), "writer", 1)
    assert not _make_counts_table(spark, tmp_path).merge(
        _make_unit_counts(spark, 11, 13), "writer", 1
    )
    assert collect_sorted_rows(table.read()) == [
        (8, 1),
        (9, 1),
        (10, 1),
        (11, 2),
        (12, 1),
    ]
    assert [
        table.locations()[partition] == initial_locations[partition]
        for partition in (0, 1)
    ] == [True, False]


def test_table_cannot_be_reopened_with_different_partitioning(spark, tmp_path):
    _make_counts_table(spark, tmp_path).merge(_make_unit_counts(spark, 0, 2), "first")
    with pytest.raises(ValueError, match="partitioned by tens"):
        MergedTable(spark, str(tmp_path), "id bigint, n bigint", unpartitioned()).read()


def test_finds_latest_version_and_rejects_conflicting_publish(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    for number in range(1, 12):
        name = versions.next_name()
        conflicting_name = versions.next_name()
        versions.publish(name, {"number": number})
        assert versions.latest().note == {"number": number}
    with pytest.raises(FileExistsError):
        versions.publish(conflicting_name, {})


def test_failed_merge_preserves_previous_state_and_can_be_retried(spark, tmp_path):
    table = _make_counts_table(spark, tmp_path)
    table.merge(_make_unit_counts(spark, 0, 2), "first")
    failing_table = _make_counts_table(
        spark, tmp_path, lambda df: df.withColumn("n", F.raise_error("made-up failure"))
    )
    with pytest.raises(Exception, match="made-up"):
        failing_table.merge(_make_unit_counts(spark, 1, 2), "second")
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
    table.merge(_make_unit_counts(spark, 1, 2), "second")
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2)]


def test_derived_table_catches_up_on_missed_merges(spark, tmp_path):
    base_table = _make_counts_table(spark, tmp_path / "base")
    derived_table = _make_counts_table(spark, tmp_path / "singles")
    base_table.merge(_make_unit_counts(spark, 9, 11), "first")
    derived_table.follow(base_table, lambda df: df.where("n = 1"))
    base_table.merge(_make_unit_counts(spark, 9, 10), "second")
    base_table.merge(_make_unit_counts(spark, 20, 21), "third")
    derived_table.follow(base_table, lambda df: df.where("n = 1"))
    assert collect_sorted_rows(derived_table.read()) == [(10, 1), (20, 1)]

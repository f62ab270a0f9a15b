"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage, is read column by column, and tells the
optimizer its true size, so that only what is really small gets broadcast.
"""

import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.storage.files import Folder


@dataclass(frozen=True)
class WriteResult:
    """A materialized table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


class Scratch:
    """A new temporary directory for a single job, inside the shared directory.

    When used as a context manager, it is deleted on exit. Otherwise it remains until the
    application ends, so that DataFrames returned to the caller stay readable.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own = Folder(
            spark, f"{_get_checkpoint_dir(spark)}/skyledger-{uuid.uuid4().hex}"
        )
        self._own.create()
        self._own.file_system.deleteOnExit(self._own.hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this scratch directory and all tables saved in it."""
        self._own.file_system.cancelDeleteOnExit(self._own.hadoop_path)
        self._own.file_system.delete(self._own.hadoop_path, True)

    def path(self, name: str) -> str:
        """Return a path inside the scratch directory."""
        return self._own.child(name)

    def save(self, rows: DataFrame, /, **metrics: Column) -> WriteResult:
        """Write `rows`, computing their count and the given aggregates in the same pass.

        Metrics are collected from the write tasks. Each task is counted once, even if it is
        retried.
        """
        path = self.path(uuid.uuid4().hex)
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        rows.observe(
            observation, F.count("*").alias("_rows"), *metric_exprs
        ).write.parquet(path)
        metric_values = observation.get
        stored = self.spark.read.schema(rows.schema).parquet(path)
        return WriteResult(stored, metric_values.pop("_rows"), metric_values)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return the stored copy, which lasts until the application ends."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared directory, for output that need not outlive the application."""
    return Scratch(spark).path(name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()

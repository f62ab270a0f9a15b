"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import SparkActionPool, run_concurrently
from skyledger.operators.evaluation import estimated_bytes
from skyledger.session import build_stream_session
from skyledger.sources.tables import Sources
from skyledger.storage.files import Folder
from skyledger.streaming.job import StreamJob, read_file_stream

_TARGET_BYTES_PER_PARTITION = 8 * 2**20


def replay(
    job: StreamJob,
    sources: Sources,
    order_by: Mapping[str, Column],
    num_batches: int = 3,
) -> DataFrame:
    """Replay full source tables through a new job in batches, and return its final result.

    `order_by` maps each input table to the numeric expression that orders its batches. Files land in
    `<location>/inbox/<table>`, which can receive live data afterwards. The job stops after every batch
    and resumes from its checkpoint. Later batches are staged while it processes earlier ones, using
    the cores that its small stages leave idle.
    """
    spark = job.spark
    inboxes = {
        table: Folder(spark, f"{job.location}/inbox/{table}") for table in order_by
    }
    batch_names = [f"batch-{index:05d}" for index in range(num_batches)]
    staging_dirs = {
        table: Folder(spark, f"{job.location}/waiting/{table}") for table in order_by
    }
    batches = {
        table: split_into_ordered_batches(
            getattr(sources, table), order_col, num_batches
        )
        for table, order_col in order_by.items()
    }
    for inbox in inboxes.values():
        inbox.create()
    session = build_stream_session(
        spark,
        _estimate_shuffle_partitions([getattr(sources, table) for table in order_by]),
    )
    streams = [
        read_file_stream(session, inbox.path, table) for table, inbox in inboxes.items()
    ]

    def stage_batch(index: int) -> None:
        paths = {
            table: staging_dir.child(batch_names[index])
            for table, staging_dir in staging_dirs.items()
        }
        run_concurrently(
            spark,
            *(
                partial(batches[table][index].write.parquet, paths[table])
                for table in batches
            ),
        )

    with SparkActionPool(spark, size=1) as pool:
        for name, future in [
            (name, pool.start(stage_batch, index))
            for index, name in enumerate(batch_names)
        ]:
            future.result()
            for table, inbox in inboxes.items():
                staging_dirs[table].hand_over(name, inbox)
            job.start(*streams).awaitTermination()
    return job.result()


def split_into_ordered_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive `order_col` ranges of roughly equal size; nulls go in the last batch."""
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    batches, remaining_df = [], df
    for upper_bound in upper_bounds[:-1]:
        batches.append(remaining_df.where(order_col <= upper_bound))
        remaining_df = df.where((order_col > upper_bound) | order_col.isNull())
    return [*batches, remaining_df]


def _estimate_shuffle_partitions(dfs: list[DataFrame]) -> int:
    """Return the configured shuffle partition count, reduced if the inputs are too small to need it."""
    spark = dfs[0].sparkSession
    size_based_count = sum(map(estimated_bytes, dfs)) // _TARGET_BYTES_PER_PARTITION
    configured_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        configured_count, max(size_based_count, spark.sparkContext.defaultParallelism)
    )

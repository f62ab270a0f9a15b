"""Shared base class and helpers for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.tables import SCHEMAS
from skyledger.storage.merged_table import DAYS_PER_PARTITION, ID_BLOCK_BITS

# Writer name under which a stream's batch IDs are recorded in its target tables.
STREAM = "stream"


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under `path`, using the source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one `location`.

    All state lives in the tables: the streams are stateless, and late rows are never dropped. Each
    micro-batch rewrites the partitions it changes. Tables are partitioned into ranges of `partition_days`
    days or 2 ** `id_block_bits` IDs, ideally about the range that one batch covers. Neither setting can
    change for an existing location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_days: int = DAYS_PER_PARTITION,
        id_block_bits: int = ID_BLOCK_BITS,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.partition_days = partition_days
        self.id_block_bits = id_block_bits

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        `every` is a trigger interval such as "5 minutes". If omitted, process the available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .foreachBatch(self.absorb)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before each micro-batch is written."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch may be reprocessed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest micro-batch."""

"""A Parquet table with exactly-once batch merges."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.storage.files import Folder, read_parquet
from skyledger.storage.scratch import Scratch
from skyledger.storage.versions import VersionedFolder, parse_version_number

_PARTITION_COLUMN = "table_part"
_BASE = "base table"

DAYS_PER_PARTITION = 7
ID_BLOCK_BITS = 18

# Beyond this limit, blocks share partitions so that sparse ids do not each create a directory.
_MAX_ID_PARTITIONS = 2**16


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme: its `name` and a partition `number` expression of bounded cardinality."""

    name: str
    number: Column


def partition_by_days(date_col: Column, days: int = DAYS_PER_PARTITION) -> Partitioning:
    """Partition by ranges of calendar days. Shorter ranges mean smaller rewrites."""
    return Partitioning(
        f"{days} days", F.floor(F.unix_date(date_col.cast("date")) / days)
    )


def partition_by_id_blocks(
    row_id: Column, block_bits: int = ID_BLOCK_BITS
) -> Partitioning:
    """Partition by id block, adding partitions as ids grow, so a batch of nearby ids rewrites few rows."""
    block = F.pmod(F.shiftright(row_id, block_bits), F.lit(_MAX_ID_PARTITIONS))
    return Partitioning(f"{block_bits}-bit blocks", block)


def unpartitioned() -> Partitioning:
    """Use a single partition, for per-airport or per-day tables that every batch rewrites."""
    return Partitioning("none", F.lit(0))


class MergedTable:
    """A table maintained incrementally by merging batches of changes.

    Changes have the table's `schema`. `combine` takes the union of existing rows and changes and
    returns the new rows; rows that combine must be in the same partition. A merge reads only the
    partitions affected by its batch and rewrites them to a new version. Readers see the old state
    until that version is published. The first merge fixes the partitioning scheme.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self._schema = StructType.fromDDL(schema)
        self._scheme = partitioning.name
        self._partition = F.coalesce(partitioning.number.cast("bigint"), F.lit(-1))
        self._combine = combine
        self._versions = VersionedFolder(spark, path)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later merges do not affect the result."""
        locations = self.locations()
        selected = (
            locations if partitions is None else locations.keys() & set(partitions)
        )
        paths = [locations[partition] for partition in sorted(selected)]
        return read_parquet(self.spark, self._schema, paths)

    def locations(self) -> dict[int, str]:
        """Map each partition to its current data directory. All other directories are obsolete."""
        return {
            int(partition): self._versions.folder.child(
                f"{version}/{_PARTITION_COLUMN}={partition}"
            )
            for partition, version in self._state()["partitions"].items()
        }

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partitions that the rows of `df` map to."""
        return df.agg(F.collect_set(self._partition)).first()[0]

    def last_batch(self, writer_id: str) -> int:
        """Return the id of the latest batch merged by this writer, or -1 if there is none."""
        return self._state()["batches"].get(writer_id, -1)

    def merge(self, changes: DataFrame, writer_id: str, batch_id: int = 0) -> bool:
        """Merge a batch, unless `writer_id` has already merged it or a later one.

        Returns whether the batch was new.
        """
        if batch_id <= self.last_batch(writer_id):
            return False
        with Scratch(self.spark) as scratch:
            staged = scratch.save(
                changes.to(self._schema), touched=F.collect_set(self._partition)
            )
            affected = list(staged.metrics["touched"])
            self._replace(
                affected,
                self._combine(self.read(affected).unionByName(staged.rows)),
                writer_id,
                batch_id,
            )
        return True

    def follow(
        self, base: "MergedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute partitions changed in `base` since the last refresh. Partitioning must match."""
        last_version = self.last_batch(_BASE)
        versions = {
            int(p): parse_version_number(v)
            for p, v in base._state()["partitions"].items()
        }
        stale = [
            partition
            for partition, version in versions.items()
            if version > last_version
        ]
        if stale:
            self._replace(
                stale, transform(base.read(stale)), _BASE, max(versions.values())
            )

    def _replace(
        self, partitions: list[int], df: DataFrame, writer_id: str, batch_id: int
    ) -> None:
        state = self._state()
        version = self._versions.next_name()
        manifest = {
            p: v for p, v in state["partitions"].items() if int(p) not in partitions
        }
        target = Folder(self.spark, self._versions.folder.child(version))
        output = df.to(self._schema).withColumn(_PARTITION_COLUMN, self._partition)
        output.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target.path)
        partition_dirs = [
            name for name in target.names() if name.startswith(_PARTITION_COLUMN)
        ]
        manifest |= {
            name.removeprefix(f"{_PARTITION_COLUMN}="): version
            for name in partition_dirs
        }
        batches = {**state["batches"], writer_id: batch_id}
        self._versions.publish(
            version,
            {"scheme": self._scheme, "partitions": manifest, "batches": batches},
        )

    def _state(self) -> dict:
        latest = self._versions.latest()
        if latest and latest.note["scheme"] != self._scheme:
            raise ValueError(
                f"The table is partitioned by {latest.note['scheme']}, not {self._scheme}"
            )
        return latest.note if latest else {"partitions": {}, "batches": {}}

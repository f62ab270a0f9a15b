"""Detect new facts and weather members at a cost that scales with the incoming batch, not the full history.

If either side of the join is small, it is broadcast. Otherwise the stored natural keys are read from a
bucketed, sorted index, so that only the incoming batch is shuffled. The index is derived from its table and
is validated before use: their footer statistics must match. Missing rows are appended first, and any other
mismatch, such as a partial write, triggers a rebuild. The index is stored in the table's current version
directory, so a repair invalidates it unless the repair is known to preserve all keys.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import bloom
from skyledger.operators.joins import fits_broadcast, null_safe_join, unseen
from skyledger.storage.buckets import MAX_BUCKETS, BucketSpec
from skyledger.storage.files import Folder
from skyledger.storage.footers import FooterStats, read_footer_stats
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.schema import FACT_FLIGHT, Table
from skyledger.warehouse.store import Warehouse

KEYS_PER_BUCKET = 2**22
# Rebucket once buckets have grown by this factor, which keeps the amortized shuffle cost per key constant.
_MAX_GROWTH_FACTOR = 4
_KEY_SAMPLE_SIZE = 4096
_KEYS_FOLDER = "_keys"
_KEY_COLUMN = "natural_key"


class NaturalKeyIndex:
    """Natural key index for the fact table (including archived facts) or the weather dimension."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.columns = warehouse.identity if table is FACT_FLIGHT else table.natural_key
        self._warehouse, self._table = warehouse, table
        self._primary_key = table.schema[table.primary_key]

    def unseen(self, rows: DataFrame, among: DataFrame) -> DataFrame:
        """Return rows whose keys are not yet stored (null-safe anti join). See `joins.unseen` for `among`."""
        stored_df = self._stored()
        if not self._folders() or any(
            fits_broadcast(df.select(*self.columns)) for df in (stored_df, among)
        ):
            return unseen(rows, stored_df, self.columns, among)
        return self._joined(rows, "left_anti")

    def sift(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Prefilter the input, dropping nearly all already-stored rows if they make up most of it.

        When a source is resent in full, only its keys are then shuffled, not entire rows. A sample of the
        first keys determines whether this extra pass is worthwhile; rows with new keys are always retained.
        """
        if not self._folders() or fits_broadcast(rows):
            return rows
        keys_df = rows.select(*self.columns)
        sample = scratch.save(keys_df.limit(_KEY_SAMPLE_SIZE).distinct())
        matched_df = null_safe_join(
            self._stored(), F.broadcast(sample.rows), self.columns, "left_semi"
        )
        if 2 * matched_df.count() <= sample.count:
            return rows
        new_keys = scratch.save(self.unseen(keys_df.distinct(), among=keys_df))
        return (
            bloom.likely_among(rows, new_keys.rows, self.columns, new_keys.count)
            if new_keys.count
            else rows.limit(0)
        )

    def matching(self, wanted: DataFrame) -> DataFrame:
        """Return the primary and natural keys of stored rows matching `wanted`; may include false positives."""
        wanted = wanted.select(*self.columns)
        if (count := wanted.count()) <= bloom.CAPACITY:
            return bloom.likely_among(self._stored(), wanted, self.columns, count)
        return self._joined(wanted.distinct(), "inner")

    def follow(self, inserted_df: DataFrame) -> None:
        """Update the index after an insert. Small updates are deferred until the next large batch."""
        if not fits_broadcast(inserted_df.select(*self.columns)):
            self._current_copy()

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        bucket_spec, path = self._current_copy()
        schema = f"{self._primary_key.name} {self._primary_key.dataType.simpleString()}, {_KEY_COLUMN} string"
        index_df = bucket_spec.read(self._warehouse.spark, schema, path)
        return (
            bucket_spec.deal(self._with_key(rows))
            .join(index_df, _KEY_COLUMN, how)
            .drop(_KEY_COLUMN)
        )

    def _current_copy(self) -> tuple[BucketSpec, str]:
        """Update or rebuild the index as needed, and return its bucket spec and path (`<version>-<buckets>`)."""
        spark = self._warehouse.spark
        index_dir = Folder(
            spark, f"{self._warehouse.location(self._table)}/{_KEYS_FOLDER}"
        )
        table_stats = read_footer_stats(spark, self._primary_key, self._folders())
        version, num_buckets = max(
            (tuple(map(int, name.split("-"))) for name in index_dir.names()),
            default=(0, 0),
        )
        min_buckets = min(math.ceil(table_stats.rows / KEYS_PER_BUCKET), MAX_BUCKETS)

        missing_dfs = None
        if min_buckets < _MAX_GROWTH_FACTOR * num_buckets:
            missing_dfs = self._lacking(
                index_dir.child(f"{version}-{num_buckets}"), table_stats
            )
        if missing_dfs is None:
            num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            version = version + 1
            num_buckets = min(max(min_buckets, num_tasks), MAX_BUCKETS)
            missing_dfs = [self._stored()]
        bucket_spec = BucketSpec(_KEY_COLUMN, num_buckets)
        path = index_dir.child(f"{version}-{num_buckets}")
        for df in missing_dfs:
            bucket_spec.append(
                bucket_spec.deal(
                    self._with_key(df).select(self._primary_key.name, _KEY_COLUMN)
                ),
                path,
            )
        return bucket_spec, path

    def _lacking(self, path: str, table_stats: FooterStats) -> list[DataFrame] | None:
        """Return any rows missing from the index at `path`, or None if appending newer rows cannot sync it."""
        index_stats = read_footer_stats(
            self._warehouse.spark, self._primary_key, [path]
        )
        if index_stats == table_stats:
            return []
        newer_df = self._stored().where(
            F.col(self._primary_key.name) > F.lit(index_stats.highest)
        )
        return (
            [newer_df]
            if index_stats.rows
            < table_stats.rows
            == index_stats.rows + newer_df.count()
            else None
        )

    def _with_key(self, rows: DataFrame) -> DataFrame:
        """Add the natural key as a single non-null string, since bucketed joins require plain equality."""
        return rows.withColumn(
            _KEY_COLUMN,
            F.to_json(F.array(*(F.col(c).cast("string") for c in self.columns))),
        )

    def _stored(self) -> DataFrame:
        df = self._warehouse.read(self._table)
        if self._table is FACT_FLIGHT:
            df = df.union(self._warehouse.archived_facts())
        return df.select(self._primary_key.name, *self.columns)

    def _folders(self) -> list[str]:
        archive_paths = (
            self._warehouse.archive_folders() if self._table is FACT_FLIGHT else []
        )
        return self._warehouse.folders(self._table) + archive_paths


@contextmanager
def keeping_keys(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Preserve the key index across a table rewrite. The rewrite must not change or remove any keys."""
    previous_dir = Folder(warehouse.spark, warehouse.location(table))
    yield
    if (
        previous_dir.holds(_KEYS_FOLDER)
        and warehouse.location(table) != previous_dir.path
    ):
        previous_dir.hand_over(
            _KEYS_FOLDER, Folder(warehouse.spark, warehouse.location(table))
        )

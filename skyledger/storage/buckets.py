"""Bucketed Parquet directories, which Spark can join and group on the bucket key without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows by the `key` column into `buckets` files per write, each sorted by key.

    Spark gets bucketing metadata only from its catalog, so reads and writes temporarily register the
    directory as an external table. Dropping that table leaves the files intact.
    """

    key: str
    buckets: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, for writing or for joining to a bucketed table."""
        return df.repartition(self.buckets, self.key)

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows to the directory. Each task writes one file per bucket present in its data."""
        schema_ddl = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        with self.named(df.sparkSession, schema_ddl, path) as table_name:
            df.write.insertInto(table_name)

    def read(self, spark: SparkSession, schema_ddl: str, path: str) -> DataFrame:
        """Read a snapshot of the directory's current rows."""
        with self.named(spark, schema_ddl, path) as table_name:
            return spark.table(table_name)

    @contextmanager
    def named(self, spark: SparkSession, schema_ddl: str, path: str) -> Iterator[str]:
        """Register the directory as an external table, yield the table name and drop the table on exit."""
        table_name = f"skyledger_buckets_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION :path",
            {"path": path},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

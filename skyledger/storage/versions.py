"""Versioned Parquet directories, so that a table is never overwritten in place."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.files import Folder


@dataclass(frozen=True)
class Version:
    """A published version: its subdirectory `name` and the writer's commit metadata (`note`)."""

    name: str
    note: dict[str, Any]


class VersionedFolder:
    """Stores one subdirectory per version and a sequentially numbered commit marker per published version.

    A writer writes to the `next_name()` subdirectory and then publishes it. If it fails partway, readers
    still see the previous version. Old versions are retained; their subdirectories may be deleted,
    but the markers must be kept. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        number = self._latest_number()
        return (
            Version(**json.loads(self.folder.read_text(_marker_file_name(number))))
            if number
            else None
        )

    def require_latest(self) -> Version:
        """Return the latest published version, or raise `FileNotFoundError` if there is none."""
        if latest := self.latest():
            return latest
        raise FileNotFoundError(f"Nothing has been published at {self.folder.path}")

    def next_name(self) -> str:
        """Generate a unique name for the next version, avoiding collisions with aborted writes."""
        return f"v{self._latest_number() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def publish(self, name: str, metadata: dict[str, Any]) -> None:
        """Commit a fully written version, making it the current one."""
        self.folder.publish_text(
            _marker_file_name(parse_version_number(name)),
            json.dumps({"name": name, "note": metadata}),
        )

    def _latest_number(self) -> int:
        """Find the last commit marker by exponential search, which scales better than listing them all."""
        low, high = 0, 1
        while self.folder.holds(_marker_file_name(high)):
            low, high = high, 2 * high
        candidates = range(low + 1, high)
        return low + bisect_left(
            candidates, True, key=lambda n: not self.folder.holds(_marker_file_name(n))
        )


def parse_version_number(name: str) -> int:
    """Extract the version number from a version name."""
    return int(name.removeprefix("v").partition("-")[0])


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the table at `path`, and return the stored copy."""
    versions = VersionedFolder(df.sparkSession, path)
    name = versions.next_name()
    df.write.parquet(versions.folder.child(name))
    versions.publish(name, {})
    return df.sparkSession.read.schema(df.schema).parquet(versions.folder.child(name))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by `publish_table`."""
    versions = VersionedFolder(spark, path)
    return spark.read.parquet(versions.folder.child(versions.require_latest().name))


def _marker_file_name(number: int) -> str:
    return f"_published-{number:08d}.json"

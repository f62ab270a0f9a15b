"""Directory operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.caching import built_once

_GETTERS = {
    "FileStatus": ("getPath", "isFile", "getLen", "getModificationTime"),
    "Path": ("getName",),
}


class Folder:
    """A directory on any of the cluster's file systems. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._new_path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self.file_system.exists(self._new_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        return self._ask_each(self._entries(), "getPath", "getName")

    def listing(self) -> dict[str, bool]:
        """Map each entry name to whether the entry is a file."""
        return {name: is_file == "true" for name, is_file in self._described("isFile")}

    def files(self, recursive: bool = False) -> list[tuple[str, int, int]]:
        """List each file's relative path, size and modification time in epoch milliseconds."""
        results = []
        for name, is_file, *stats in self._described(
            "isFile", "getLen", "getModificationTime"
        ):
            if is_file == "true":
                results.append((name, *map(int, stats)))
            elif recursive:
                nested_files = Folder(self.spark, self.child(name)).files(recursive)
                results += [
                    (f"{name}/{path}", size, mtime)
                    for path, size, mtime in nested_files
                ]
        return results

    def uri(self) -> str:
        """Return the directory's fully qualified URI, for non-Spark readers."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def has_data(self) -> bool:
        """Return whether the directory contains an entry that Spark would read."""
        return any(not is_hidden(name) for name in self.names())

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self._new_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new small file."""
        target = self._new_path(self.child(name))
        staging_path = self._new_path(self.child(f".draft-{uuid.uuid4().hex}"))
        stream = self.file_system.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.file_system.exists(target) or not self.file_system.rename(
            staging_path, target
        ):
            raise FileExistsError(f"{self.child(name)} was published by another writer")

    def publish_rows(self, name: str, df: DataFrame) -> None:
        """Atomically write a new Parquet subdirectory."""
        staging_dir = Folder(self.spark, self.child(f".draft-{uuid.uuid4().hex}"))
        df.write.parquet(staging_dir.child(name))
        staging_dir.hand_over(name, self)
        self.file_system.delete(staging_dir.hadoop_path, False)

    def hand_over(self, name: str, destination: "Folder") -> None:
        """Atomically move an entry to another directory."""
        source, target = (
            self._new_path(folder.child(name)) for folder in (self, destination)
        )
        if destination.holds(name) or not self.file_system.rename(source, target):
            raise OSError(f"Could not move {self.child(name)} to {destination.path}")

    def _entries(self):
        if not self.file_system.exists(self.hadoop_path):
            return []
        return self.file_system.listStatus(self.hadoop_path)

    def _described(self, *getters: str) -> Iterator[tuple[str, ...]]:
        """Return each entry's name and getter results as strings, from a single directory listing."""
        entries = self._entries()
        names = self._ask_each(entries, "getPath", "getName")
        return zip(
            names, *(self._ask_each(entries, getter) for getter in getters), strict=True
        )

    def _ask_each(self, entries: Sequence[JavaObject], *getters: str) -> list[str]:
        """Apply a chain of getters to every entry, using only a few JVM calls for the whole list."""
        if not entries:
            return []
        jvm = self.spark._jvm
        iterator_utils = getattr(jvm, "org.apache.commons.collections4.IteratorUtils")
        values = iterator_utils.toList(iterator_utils.getIterator(entries))
        for getter in getters:
            values.replaceAll(_build_java_getters()[getter])
        return (
            getattr(jvm, "org.apache.commons.lang3.StringUtils")
            .join(values, "/")
            .split("/")
        )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read all Parquet files under `paths`. With no paths, return a relation Spark knows is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return spark.range(1).select().limit(0).to(schema)


@built_once
def _build_java_getters() -> dict[str, JavaObject]:
    """Wrap `_GETTERS` as Java functions that the JVM can apply to a whole list."""
    java = SparkContext.getOrCreate()._jvm.java
    method_lookup = java.lang.invoke.MethodHandles.publicLookup()
    load_class = java.lang.Class.forName
    return {
        name: java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
            load_class("java.util.function.UnaryOperator"),
            method_lookup.unreflect(
                load_class(f"org.apache.hadoop.fs.{class_name}").getMethod(name, None)
            ),
        )
        for class_name, getter_names in _GETTERS.items()
        for name in getter_names
    }

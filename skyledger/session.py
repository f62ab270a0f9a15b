"""SparkSession helpers and recommended settings for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sync reuses a few hundred generated classes, more than Spark's default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "skyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`.

    The master, cluster size and `spark.checkpoint.dir` are left to `spark-submit`.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with `settings` as overrides. The clone shares the cluster and the catalog."""
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    session = spark.newSession()
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    return session


def build_stream_session(spark: SparkSession, shuffle_partitions: int) -> SparkSession:
    """Clone the session for one stream, with a shuffle partition count sized for its micro-batches."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": shuffle_partitions})

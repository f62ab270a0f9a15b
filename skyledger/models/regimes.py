"""Cluster the high-cardinality weather dimension into a few weather regimes."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.storage.scratch import Scratch
from skyledger.storage.versions import VersionedFolder
from skyledger.warehouse.schema import MEASURES


@dataclass(frozen=True)
class Regimes:
    """Each measure's mean and standard deviation, and each regime's centroid as z-scores."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Regimes":
        """Load the latest version of the model from `path`."""
        return cls(**VersionedFolder(spark, path).require_latest().note)

    def store(self, spark: SparkSession, path: str) -> None:
        """Publish the model so that new rows can be assigned to regimes later."""
        versions = VersionedFolder(spark, path)
        versions.publish(versions.next_name(), asdict(self))

    def standardised(self) -> list[Column]:
        """Return a row's four measures as z-scores, using 0 for a measure with zero variance."""
        return [
            (F.col(name).cast("double") - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def distance(self, centroid: Column | list[float]) -> Column:
        """Return the Euclidean distance between a row's z-scores and `centroid`."""
        return F.sqrt(
            sum(
                (value - centroid[i]) ** 2
                for i, value in enumerate(self.standardised())
            )
        )

    def nearest(self) -> Column:
        """Return the index of the regime whose centroid is nearest to a row."""
        candidates = [
            F.struct(self.distance(c), F.lit(i).alias("n"))
            for i, c in enumerate(self.centres)
        ]
        return F.array_min(F.array(*candidates))["n"]


def cluster_weather_regimes(
    weather: DataFrame, path: str, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means on the distinct, non-null combinations of the four measures, and save the model.

    Returns each combination with its `regime` and its `distance` from the mean of the rows in that regime.
    """
    spark = weather.sparkSession
    values = [F.col(name).cast("double") for name in MEASURES]
    samples = Scratch(spark).save(
        weather.select(*MEASURES).dropna().distinct(),
        means=F.array(*(F.avg(value) for value in values)),
        deviations=F.array(
            *(F.when(F.min(v) < F.max(v), F.stddev_pop(v)) for v in values)
        ),
    )
    if not samples.count:
        return samples.rows.withColumns({"regime": F.lit(0), "distance": F.lit(0.0)})

    scaler = Regimes(
        list(samples.metrics["means"]), list(samples.metrics["deviations"]), []
    )
    features = samples.rows.select(
        array_to_vector(F.array(*scaler.standardised())).alias("features")
    )
    # The row solver handles having fewer distinct points than clusters; the block solver does not.
    centroids = (
        KMeans(k=num_clusters, seed=seed, tol=0.02, solver="row")
        .fit(features)
        .clusterCenters()
    )
    replace(scaler, centres=sorted(centroid.tolist() for centroid in centroids)).store(
        spark, path
    )

    regimes = Regimes.load(spark, path)
    assigned = samples.rows.withColumn("regime", regimes.nearest())
    mean_vector = F.array(*(F.avg(value) for value in regimes.standardised()))
    cluster_means = assigned.groupBy("regime").agg(mean_vector.alias("middle"))
    # Safe to broadcast: there are at most `num_clusters` rows.
    return assigned.join(F.broadcast(cluster_means), "regime").select(
        *MEASURES, "regime", regimes.distance(F.col("middle")).alias("distance")
    )

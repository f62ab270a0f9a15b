"""Logistic regression on hashed categorical features.

Feature hashing avoids collecting a vocabulary on a single node, and needs no special handling
for null or unseen values.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import named
from skyledger.storage.scratch import Scratch
from skyledger.storage.versions import VersionedFolder

_NUM_HASH_FEATURES = 2**14
_MAX_ITERATIONS = 30

# Prior standard deviation of a category's effect on the log-odds. It sets the L2 penalty, which
# shrinks rare categories toward the mean and weakens as the training set grows.
_PRIOR_STDDEV = 0.3


def bucketize(value: Column, *boundaries: float) -> Column:
    """Return the bucket index of `value` for ascending `boundaries`, or null if `value` is null."""
    return sum((value >= boundary).cast("int") for boundary in boundaries)


def train(
    df: DataFrame, label_col: str, features: Mapping[str, Column], path: str
) -> None:
    """Train a binary classifier and publish it as the next version under `path`.

    Unless both classes are present, the model predicts a constant: 0.5 if the training set is empty.
    """
    versions = VersionedFolder(df.sparkSession, path)
    version = versions.next_name()
    with Scratch(df.sparkSession) as scratch:
        examples = df.select(
            F.col(label_col).cast("double").alias("label"), *named(_texts(features))
        )
        saved = scratch.save(examples, positives=F.count_if(F.col("label") == 1))
        positives = saved.metrics["positives"]
        if positives in (0, saved.count):
            versions.publish(version, {"constant": (positives + 1) / (saved.count + 2)})
            return
        estimator = LogisticRegression(
            maxIter=_MAX_ITERATIONS,
            regParam=1 / (_PRIOR_STDDEV**2 * saved.count),
            standardization=False,
            tol=1e-4,
        )
        estimator.fit(_hash_features(saved.rows, features)).save(
            versions.folder.child(version)
        )
    versions.publish(version, {})


def score(
    df: DataFrame, output_col: str, features: Mapping[str, Column], path: str
) -> DataFrame:
    """Add the saved model's positive-class probability as `output_col`."""
    versions = VersionedFolder(df.sparkSession, path)
    latest = versions.require_latest()
    if "constant" in latest.note:
        return df.withColumn(output_col, F.lit(latest.note["constant"]))
    model = LogisticRegressionModel.load(versions.folder.child(latest.name))
    predictions = model.transform(
        _hash_features(df.withColumns(_texts(features)), features)
    )
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def _texts(features: Mapping[str, Column]) -> dict[str, Column]:
    return {f"_{name}": value.cast("string") for name, value in features.items()}


def _hash_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    input_cols = [f"_{name}" for name in features]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(df)

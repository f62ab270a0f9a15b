"""Evaluate models on held-out data."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.storage.versions import publish_table

_SCORE_DIGITS = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRun:
    """A model's published `predictions` and its single-row table of `quality` metrics."""

    predictions: DataFrame
    quality: DataFrame


def publish_run(
    predictions: DataFrame, output_dir: str, evaluate: Callable[[DataFrame], DataFrame]
) -> ModelRun:
    """Publish predictions under `output_dir`, then `evaluate` the published copy and publish the metrics."""
    published = publish_table(predictions, f"{output_dir}/predictions")
    metrics = publish_table(evaluate(published), f"{output_dir}/quality")
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", output_dir, metrics.first().asDict())
    return ModelRun(published, metrics)


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC, the mean predicted probability and the fraction of positive labels.

    Probabilities are rounded to four decimal places, so the ROC curve is computed over at most 10,001 rows.
    """
    bins = predictions.groupBy(
        F.round(probability_col, _SCORE_DIGITS).alias("score")
    ).agg(
        F.count_if(F.col(label_col)).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("score")) - F.col("negatives") / 2
    )
    positives = F.sum("positives").cast("double")
    negatives = F.sum("negatives").cast("double")
    return bins.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(positives + negatives).cast("bigint").alias("rows"),
        F.try_divide(
            F.sum(F.col("positives") * F.col("outranked")), positives * negatives
        ).alias("auc"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("positive_share"),
    )


def evaluate_against_baseline(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute MAE and MSE for `prediction_col` and `baseline` over rows with a non-null label."""

    def error(estimate_col: str) -> Column:
        return F.col(estimate_col) - F.col(label_col)

    return predictions.agg(
        F.count(label_col).alias("rows"),
        F.avg(F.abs(error(prediction_col))).alias("mean_absolute_error"),
        F.avg(F.abs(error("baseline"))).alias("baseline_absolute_error"),
        F.avg(error(prediction_col) ** 2).alias("mean_squared_error"),
        F.avg(error("baseline") ** 2).alias("baseline_squared_error"),
    )

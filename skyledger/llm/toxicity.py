"""Toxicity scoring with a recurrent network trained on a bounded sample and applied to all texts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batches
from skyledger.llm.documents import attach, document_text
from skyledger.llm.sampling import sample_per_label
from skyledger.llm.toxicity_model import NetworkSettings, ToxicityModel, fit
from skyledger.storage.scratch import Scratch


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labels_per_class: int = 50_000,
    bytes_per_class: int = 4 * 2**20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train the model on `(doc_id, toxic)` labels, where any non-zero value means toxic.

    For each class, about `labels_per_class` labels are joined to their documents, and about
    `bytes_per_class` of distinct, untruncated texts are collected to the driver for training. The base
    rate is computed over all labels. Labels with a null id or value are ignored, and a document with
    multiple labels is toxic if any of them is.
    """
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
        doc_labels = scratch.save(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
            toxic=F.count_if("toxic"),
        )
        num_toxic = doc_labels.metrics["toxic"]
        class_size = F.when(F.col("toxic"), num_toxic).otherwise(
            doc_labels.count - num_toxic
        )
        sampled_labels = scratch.save(
            doc_labels.rows.where(
                F.pmod(F.xxhash64("doc_id"), class_size) < labels_per_class
            )
        )
        labelled_docs = attach(
            docs.select("doc_id", "text"), sampled_labels, "doc_id", "text"
        )
        sample = sample_per_label(
            labelled_docs, "toxic", bytes_per_class, scratch
        ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        num_toxic / max(doc_labels.count, 1),
        settings,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with a toxicity score between 0 and 1.

    The score is the maximum over all overlapping windows of the text, or 0 if the text is null or has no
    words. Rows are scored independently from their text alone, without a shuffle. Very long texts are
    processed in overlapping slices, which does not affect the score. Empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("score", toxicity(document_text()))

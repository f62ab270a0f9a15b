"""Training samples whose size is bounded regardless of corpus size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import attach, document_text
from skyledger.storage.scratch import Scratch

# Texts are bucketed by hash into log-scale tiers. At any corpus size, each tier holds about 1% as many
# texts as all preceding tiers combined.
_TIERS_PER_DOUBLING = 64


def sample_per_label(
    docs: DataFrame, label_col: str, budget_bytes: int, scratch: Scratch
) -> DataFrame:
    """Sample about `budget_bytes` of distinct, untruncated `(label, text)` rows per non-null label.

    Labels under the budget keep all their texts. Texts that individually exceed the budget are sampled
    last so that they cannot displace the rest. The last tier included may overshoot the budget by about
    1% or by one text. The sample depends only on the texts, not on their ids or partitioning.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    log_rank = F.log2(text_hash + 1.0) + F.when(
        F.octet_length("text") > budget_bytes, 64
    ).otherwise(0)
    texts = (
        docs.select(F.col(label_col).alias("label"), document_text().alias("text"))
        .where(F.col("label").isNotNull())
        .withColumn("tier", F.floor(log_rank * _TIERS_PER_DOUBLING))
    )
    text_sizes = texts.select(
        "label", "tier", text_hash, F.octet_length("text").alias("bytes")
    ).distinct()
    tier_sizes = text_sizes.groupBy("label", "tier").agg(F.sum("bytes").alias("bytes"))
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("tier")
    ) - F.col("bytes")
    within_budget = tier_sizes.withColumn("earlier", preceding_bytes).where(
        F.col("earlier") < budget_bytes
    )
    cutoffs = scratch.save(
        within_budget.groupBy("label").agg(F.max("tier").alias("last_tier"))
    )
    sample = attach(texts, cutoffs, "label", "text").where(
        F.col("tier") <= F.col("last_tier")
    )
    return sample.select("label", "text").distinct()

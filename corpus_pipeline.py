"""Convert raw documents to token IDs: filter by language, deduplicate, redact PII, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages but
the last preserve their input columns, regardless of column names. Every stage processes the full text
without truncation and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py <directory with documents.parquet> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import language, mixing, pieces, pii, simhash
from skyledger.llm.queries import production_mix, read_table, token_digests
from skyledger.session import build_session
from skyledger.storage.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the training labels."""
    return language.filter_by_language(docs, language.train_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical texts, identical texts and repeated rows, keeping the lowest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for redacted rows. Other rows are unchanged."""
    return pii.find_personal_data(docs).redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its ID, to match the target source weights.

    The result has one shuffled partition per shard. Null text counts as zero words, rows with a null source
    are grouped as one source, and duplicate rows are counted separately.
    """
    return production_mix(docs).documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into `ids`, with digests of the IDs and the decoded text.

    Null or empty text yields only the EOS ID. Rows keep their `shard` and `position` in the written mix.
    """
    passthrough_cols = ("doc_id", "lang", "source", "shard", "position")
    encoded = pieces.encode(
        mixing.with_shard_positions(docs),
        pieces.PieceModel.load(),
        passthrough_cols,
        round_trip=True,
    )
    return encoded.select(*passthrough_cols, "ids", *token_digests())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.save(stage(spark, docs, sf_dir)).rows
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()

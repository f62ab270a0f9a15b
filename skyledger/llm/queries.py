"""Predefined jobs that run the corpus operators on a directory of tables with production settings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_pairs,
    fixity,
    host_quality,
    language,
    manifest,
    mixing,
    nearest,
    pieces,
    pii,
    sharding,
    simhash,
    toxicity,
    warc,
    whitening,
)
from skyledger.llm.documents import holdout_fold

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
TOXIC_FROM = 0.3
WHITENED_COMPONENTS = 4

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size using `SOURCE_WEIGHTS`, with each document used at most twice."""
    weight_fn = mixing.round_robin_weights(SOURCE_WEIGHTS)
    layout = mixing.ShardLayout(min_shards=SHARDS)
    return mixing.plan_mix(
        docs, weight_fn, total_share=1.5, max_passes=2, layout=layout
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `ids` and the `decoded` text."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, span counts by kind, and a digest of its seed-kind spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return (
        pii.find_personal_data(docs)
        .spans(docs)
        .select(
            "doc_id",
            *(
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in pii.SEED_KINDS
            ),
            F.sha2(format_spans(filter_spans(*pii.SEED_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("spans")).alias("spans"),
            F.size(filter_spans(pii.DISCOVERED)).cast("long").alias("n_discovered"),
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and connected component (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def replica_findings(spark: SparkSession, warc_dirs: Mapping[str, str]) -> DataFrame:
    """Compare the named WARC directories against the first (the primary) and return all discrepancies."""
    primary, *replicas = warc_dirs
    return fixity.audit(
        fixity.build_trees(warc.index_records(spark, warc_dirs)), primary, replicas
    ).findings


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether it passes the host-level filter."""
    return host_quality.evaluate_quality_by_host(
        read_table(spark, data_dir, "documents")
    ).documents


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag and the language whose model compresses it best."""
    docs = read_table(spark, data_dir, "documents")
    held_out = holdout_fold(3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode(docs, pieces.PieceModel.load(), round_trip=True)
    return encoded.select("doc_id", *token_digests())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    vector = nearest.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return nearest.top_inner_products(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, 20
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with `SHARDS` shards balanced by byte size."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        doc_sizes, SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and word count and positions in the mix."""
    return production_mix(read_table(spark, data_dir, "documents")).accounts()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = holdout_fold(4).eqNullSafe(2)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened value and fit diagnostics for each complete embedding and leading component."""
    embeddings = read_table(spark, data_dir, "embeddings").where(
        whitening.is_complete(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = embeddings.select("vec_id", quantized.alias("vector"))
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    deviation = model.centre.scaled_distance(F.col("vector")).alias("deviation")
    whitened = whitening.whiten(vectors, model).select("vec_id", deviation, "whitened")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.rows).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its packed BPE ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.encode(
        docs, byte_pairs.PairModel.load(), packed=True, round_trip=True
    ).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest_verdicts(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return each published document's hashes, proof digest, and whether its current row still verifies."""
    results = manifest.build_manifest(published).verify(current)
    proof = F.sha2(F.array_join(manifest.flatten_proof(F.col("proof")), ""), 256).alias(
        "proof_sha256"
    )
    copied_nodes = F.zeroifnull(F.array_size("copied")).alias("copied_nodes")
    return results.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof,
        "folded_root",
        "verified",
        copied_nodes,
    )

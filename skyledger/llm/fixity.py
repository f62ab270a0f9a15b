"""Fixity audits of replicated WARC archives using Merkle trees.

Each replica's record hashes are rolled up into byte ranges, then branches, files, buckets (by file name
hash) and finally a single root. If the roots match, the audit is complete. Otherwise only the children
of mismatched nodes are compared, down to individual records.

A node is identified by its path from the root: bucket, file, branch and range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import broadcast_if_small
from skyledger.llm.warc import RECORD_COLUMNS
from skyledger.operators.frames import union_all
from skyledger.storage.scratch import WriteResult, Scratch

_DEPTH = 4
_BUCKET_DIGITS = 3
# The finding to report when two differing records match on a field. Fields are tried in this order.
_FINDING_IF_EQUAL = {
    "content": "repacked",
    "digest": "moved",
    "record_id": "altered",
    "offset": "altered",
}


@dataclass(frozen=True)
class MerkleTrees:
    """The indexed `records` of all replicas, and `(replica, node, hash)` rows for each level, root first."""

    records: DataFrame
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """Return the root `hash` of each `replica` that has at least one file."""
        return self.levels[0].select("replica", "hash")

    def save(self, path: str) -> None:
        """Write the trees to a new directory so that later audits do not have to rescan these replicas."""
        self.records.write.parquet(f"{path}/records")
        for depth, level in enumerate(self.levels):
            level.write.parquet(f"{path}/level-{depth}")

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> "MerkleTrees":
        """Load and union saved trees. They must have the same range settings and distinct replica names."""

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(*(f"{path}/{name}" for path in paths))

        return cls(
            read_table("records"),
            [read_table(f"level-{depth}") for depth in range(_DEPTH + 1)],
        )


@dataclass(frozen=True)
class Audit:
    """The audit `findings` and the number of mismatched nodes at each visited level."""

    findings: DataFrame
    mismatches: list[int]


def build_trees(
    records: DataFrame, range_bytes: int = 2**16, ranges_per_branch: int = 256
) -> MerkleTrees:
    """Build one Merkle tree per replica from the output of `warc.index_records`, ignoring extra columns.

    A record belongs to the range containing its start offset. Duplicate rows count once, and a null file,
    offset or digest is hashed as an empty value.
    """
    range_index = F.expr(f"`offset` div {range_bytes}")
    branch_index = F.expr(f"`offset` div {range_bytes * ranges_per_branch}")
    file = F.coalesce("file", F.lit(""))
    path = F.array(
        F.left(F.md5(file), F.lit(_BUCKET_DIGITS)),
        file,
        _to_sortable_string(branch_index),
        _to_sortable_string(range_index),
    )
    records_with_node = records.select(
        "replica", "file", *RECORD_COLUMNS, path.alias("node")
    )

    scratch = Scratch(records.sparkSession)
    levels = []
    leaf = F.concat_ws(
        ":", _to_sortable_string(F.col("offset")), "length", "digest", "stored_digest"
    )
    children = records_with_node.select("replica", "node", leaf.alias("entry"))
    for _ in range(_DEPTH + 1):
        entries = F.array_join(F.sort_array(F.collect_set("entry")), "\n")
        level = scratch.save(
            children.groupBy("replica", "node").agg(F.sha2(entries, 256).alias("hash"))
        ).rows
        entry = F.concat_ws(":", F.try_element_at("node", F.lit(-1)), "hash")
        children = level.select(
            "replica", _parent().alias("node"), entry.alias("entry")
        )
        levels.insert(0, level)
    return MerkleTrees(records_with_node, levels)


def audit(trees: MerkleTrees, primary: str, replicas: Sequence[str]) -> Audit:
    """Find every record that differs between the `primary` and any of the `replicas`.

    A `finding` is `repacked` (a valid gzip member with different stored bytes), `moved` (the same record at
    another offset in the file), `altered` (different bytes with the same record id or, failing that, the same
    offset), `missing` or `unexpected`. `damaged` identifies the side whose record cannot be decoded or fails
    its length or digest check: `primary`, `replica`, `both`, or null if neither is known to be corrupt.
    Records in a file that moved by the same offset are grouped into one finding, which shows the first
    record and their count in `records`. If a replica has no records, all are reported as missing.
    There are no findings if the primary and the replicas are identical or all empty.
    """
    all_replicas = [primary, *replicas]
    scratch = Scratch(trees.records.sparkSession)
    mismatched_nodes = None
    mismatch_counts = []
    for level in trees.levels:
        nodes = level.where(F.col("replica").isin(all_replicas))
        if mismatched_nodes:
            nodes = _filter_by_parents(
                nodes.withColumn("parent", _parent()), mismatched_nodes
            )
        differs = (F.count("*") < len(all_replicas)) | (F.min("hash") != F.max("hash"))
        mismatched_nodes = scratch.save(
            nodes.groupBy("node")
            .agg(differs.alias("differs"))
            .where("differs")
            .select("node")
        )
        mismatch_counts.append(mismatched_nodes.count)
        if not mismatched_nodes.count:
            break
    records = _filter_by_parents(
        trees.records.withColumnRenamed("node", "parent"), mismatched_nodes
    ).drop("parent")
    return Audit(
        _classify_differences(records, primary, replicas, scratch), mismatch_counts
    )


def _classify_differences(
    records: DataFrame, primary: str, replicas: Sequence[str], scratch: Scratch
) -> DataFrame:
    is_primary = F.col("replica") == primary
    target_replica = F.explode(
        F.when(is_primary, F.lit(list(replicas))).otherwise(F.array("replica"))
    )
    record = F.struct(*RECORD_COLUMNS, F.struct("offset", "digest").alias("content"))
    tagged_records = records.where(F.col("replica").isin(primary, *replicas)).select(
        target_replica.alias("replica"),
        "file",
        record.alias("record"),
        is_primary.alias("expected"),
    )
    record_presence = tagged_records.groupBy("replica", "file", "record").agg(
        F.max("expected").alias("expected"),
        (F.max("expected") == F.min("expected")).alias("alone"),
    )
    unmatched = record_presence.where("alone").drop("alone")
    paired_findings = []
    for field, finding in _FINDING_IF_EQUAL.items():
        unmatched = scratch.save(unmatched).rows
        paired = _pair_by(unmatched, field)
        field_findings = (
            _group_by_offset_shift(paired)
            if finding == "moved"
            else paired.drop("shared")
        )
        paired_findings.append(field_findings.withColumn("finding", F.lit(finding)))
        keyed = unmatched.withColumn("shared", F.col("record")[field])
        unmatched = keyed.join(paired, ["replica", "file", "shared"], "left_anti").drop(
            "shared"
        )

    unpaired_findings = unmatched.select(
        "replica",
        "file",
        F.when(F.col("expected"), F.col("record")).alias("original"),
        F.when(~F.col("expected"), F.col("record")).alias("copy"),
        F.when(F.col("expected"), "missing").otherwise("unexpected").alias("finding"),
    )
    bad_primary = ~F.col("original.intact")
    bad_replica = ~F.col("copy.intact")
    damaged = (
        F.when(bad_primary & bad_replica, "both")
        .when(bad_primary, "primary")
        .when(bad_replica, "replica")
    )
    return union_all([unpaired_findings, *paired_findings]).select(
        "replica",
        "file",
        "finding",
        *(
            F.coalesce(f"original.{name}", f"copy.{name}").alias(name)
            for name in ("record_id", "url")
        ),
        F.col("original.offset").alias("primary_offset"),
        F.col("original.length").alias("primary_length"),
        F.col("copy.offset").alias("replica_offset"),
        F.col("copy.length").alias("replica_length"),
        damaged.alias("damaged"),
        F.coalesce("records", F.lit(1)).alias("records"),
    )


def _pair_by(unmatched: DataFrame, field: str) -> DataFrame:
    """Pair primary and replica records in the same file that match one-to-one on `field`."""
    is_primary = F.col("expected")
    record = F.col("record")
    return (
        unmatched.where(record[field].isNotNull())
        .groupBy("replica", "file", record[field].alias("shared"))
        .agg(
            F.min(F.when(is_primary, record)).alias("original"),
            F.min(F.when(~is_primary, record)).alias("copy"),
            ((F.count("*") == 2) & (F.count_if(is_primary) == 1)).alias("unique"),
        )
        .where(F.col("unique"))
        .drop("unique")
    )


def _group_by_offset_shift(moved_pairs: DataFrame) -> DataFrame:
    offset_shift = (F.col("copy.offset") - F.col("original.offset")).alias("distance")
    first_records = (F.min(side).alias(side) for side in ("original", "copy"))
    return moved_pairs.groupBy("replica", "file", offset_shift).agg(
        *first_records, F.count("*").alias("records")
    )


def _filter_by_parents(children: DataFrame, parents: WriteResult) -> DataFrame:
    return children.join(
        broadcast_if_small(parents).withColumnRenamed("node", "parent"),
        "parent",
        "left_semi",
    )


def _parent() -> Column:
    return F.slice("node", 1, F.size("node") - 1)


def _to_sortable_string(number: Column) -> Column:
    """Format a number as zero-padded hex so that string order matches numeric order."""
    return F.coalesce(F.lpad(F.hex(number), 16, "0"), F.lit(""))

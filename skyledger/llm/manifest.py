"""A dataset manifest stored as a persistent Merkle tree, using only built-in Spark expressions.

Each group's documents are the leaves of a subtree, and the subroots are the leaves of a top-level tree.
Nodes reference their children by hash, so a changed leaf creates a new tree version by path copying
(Driscoll et al., "Making data structures persistent", 1989): only its ancestors are copied, and all other
nodes are shared.

Trees are stored in aligned blocks of a few levels, one row per block. The block roots of one tier are the
block members of the next. A version copies ancestors within its leaf's block, then in the blocks above.
Every version passes through the top block, so shuffling versions upwards would cause skew. Instead, each
block is joined with its path to the root and computes its own versions locally.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import null_safe_key, attach, broadcast_if_small
from skyledger.operators.frames import from_records, named, union_all
from skyledger.operators.ordered import with_running_aggregates
from skyledger.storage.scratch import Scratch

_SETTINGS = """shape struct<fields: array<string>, group: string, arity: int, block_levels: int>,
    group_tiers int, top_tiers int"""
_LEAF = ("doc_id", "leaf", "subroot", "root")
_PATH = "array<struct<before: array<string>, after: array<string>>>"
_NODES = "array<struct<hash: string, children: array<string>>>"


@dataclass(frozen=True)
class TreeConfig:
    """Merkle tree settings: the `fields` hashed into a leaf, the grouping column, and node and block sizes.

    `block_levels` only controls how the work is partitioned; it does not affect any hash.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8
    block_levels: int = 3

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as `<byte length>:<text>`, or `-` if null."""
        texts = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = [
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        ]
        return _hash(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as tiers of blocks, from leaves to subroots and from subroots to the root."""

    shape: TreeConfig
    group_tiers: Sequence[DataFrame]
    top_tiers: Sequence[DataFrame]

    def root(self) -> str | None:
        """Return the root hash of the dataset, or None if it is empty."""
        return self.top_tiers[-1].agg(F.max("hash")).first()[0]

    def subroots(self) -> DataFrame:
        """Return the `subroot` hash of each `group`."""
        return (
            self.group_tiers[-1].select("id.tree.name", "hash").toDF("group", "subroot")
        )

    def nodes(self) -> DataFrame:
        """Return each internal node's `hash` and `children` hashes. All versions share these nodes."""
        blocks = union_all(
            tier.select("levels") for tier in (*self.group_tiers, *self.top_tiers)
        )
        child_groups = blocks.select(F.explode(F.flatten("levels")).alias("children"))
        return child_groups.select(_hash("children").alias("hash"), "children")

    def proofs(self) -> DataFrame:
        """Return the `doc_id`, `leaf`, `subroot`, `root` and inclusion `proof` of every leaf.

        A proof has one step per level, holding the siblings `before` and `after` the leaf or its ancestor.
        Use `compute_root_from_proof` to recompute the root.
        """
        return self._leaves(self._with_paths_above()).select(*_LEAF, _proof())

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `proofs`, each verified against the current documents.

        A leaf is unchanged if any row still has its hash. Otherwise its `current_leaf` is the smallest
        unlisted hash among the rows with its id, and it gets its own tree version: `copied` holds its new
        ancestors, bottom-up, whose other children are existing `nodes` and leaves of the manifest.
        `folded_root` is that version's root, or the root recomputed from the proof for an unchanged leaf.
        `verified` is true if it matches the manifest root. A deleted document has no version or
        `folded_root` and fails verification. Rows with new ids have no leaf; see `unlisted`.
        """
        scratch = Scratch(docs.sparkSession)
        changes = broadcast_if_small(scratch.save(self._changes(docs, scratch)))
        leaves = self._leaves(self._with_paths_above().join(changes, "id", "left"))
        current = F.col("current_leaf")
        is_changed = F.col("current_leaf") != F.col("leaf")
        initial_version = F.struct(
            current.alias("top"), F.array().cast(_NODES).alias("copied")
        )
        in_block = _copy_ancestors(initial_version, F.col("within"))
        versions = leaves.withColumn(
            "version", F.when(is_changed, _copy_ancestors(in_block, F.col("above")))
        )
        root = F.when(is_changed, F.col("version.top")).when(
            ~is_changed, compute_root_from_proof(F.col("leaf"), _proof())
        )
        results = versions.select(
            *_LEAF, _proof(), current, "version.copied", root.alias("folded_root")
        )
        return results.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct `doc_id` and `leaf` of changed or added rows that are not in the manifest."""
        current_leaves = docs.select(
            "doc_id", self.shape.leaf().alias("leaf")
        ).distinct()
        stored_leaves = self._places().select("leaf").distinct()
        return current_leaves.join(stored_leaves, "leaf", "left_anti").select(
            "doc_id", "leaf"
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory so that the dataset can be verified later."""
        tier_counts = {
            "group_tiers": len(self.group_tiers),
            "top_tiers": len(self.top_tiers),
        }
        tiers = (*self.group_tiers, *self.top_tiers)
        for i, tier in enumerate(tiers):
            tier.write.parquet(f"{path}/tier-{i}")
        settings = [{"shape": asdict(self.shape), **tier_counts}]
        from_records(tiers[0].sparkSession, settings, _SETTINGS).write.parquet(
            f"{path}/shape"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by `save`."""
        config, num_group_tiers, num_top_tiers = spark.read.parquet(
            f"{path}/shape"
        ).first()
        tiers = [
            spark.read.parquet(f"{path}/tier-{i}")
            for i in range(num_group_tiers + num_top_tiers)
        ]
        return cls(
            TreeConfig(*config), tiers[:num_group_tiers], tiers[num_group_tiers:]
        )

    def _with_paths_above(self) -> DataFrame:
        """Return the leaf blocks with their `subroot`, the `root` and their path to the root (`above`)."""
        *lower_tiers, blocks = (*self.group_tiers, *self.top_tiers)
        root_columns = {
            "above": F.array().cast(_PATH),
            "root": F.col("hash"),
            "subroot": F.col("hash"),
        }
        blocks = blocks.withColumns(root_columns)
        for tier in reversed(lower_tiers):
            paths = _explode_members(
                lambda member, slot: {"id": member.id, "within": self._path(slot)}
            )
            ancestor_paths = blocks.select(paths, "above", "subroot", "root").select(
                "id", F.concat("within", "above").alias("above"), "subroot", "root"
            )
            blocks = tier.join(ancestor_paths.hint("merge"), "id")
            if tier is self.group_tiers[-1]:
                blocks = blocks.withColumn("subroot", F.col("hash"))
        return blocks

    def _leaves(self, blocks: DataFrame) -> DataFrame:
        def build_leaf_columns(member: Column, slot: Column) -> dict[str, Column]:
            leaf = {
                "doc_id": member.id,
                "leaf": member.hash,
                "within": self._path(slot),
            }
            if "changes" in blocks.columns:
                change = F.try_element_at("changes", slot)
                leaf["current_leaf"] = F.when(change.isNull(), member.hash).otherwise(
                    change.current_leaf
                )
            return leaf

        return blocks.select(
            _explode_members(build_leaf_columns), "above", "subroot", "root"
        )

    def _path(self, slot: Column) -> Column:
        """Return the proof steps from the member at `slot` to its block's root."""
        arity = self.shape.arity

        def build_step(child_groups: Column, level: Column) -> Column:
            position = F.floor(slot / F.pow(F.lit(arity), level)).cast("int")
            group = child_groups[F.floor(position / arity).cast("int")]
            i = position % arity
            return F.struct(
                F.slice(group, 1, i).alias("before"),
                F.slice(group, i + 2, arity).alias("after"),
            )

        return F.transform("levels", build_step)

    def _places(self) -> DataFrame:
        members = self.group_tiers[0].select(
            "id", F.posexplode("members").alias("slot", "member")
        )
        document = F.struct(F.col("member.id").alias("doc_id"))
        return members.select(
            "id", "slot", document.alias("document"), F.col("member.hash").alias("leaf")
        )

    def _changes(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return one row per changed block, with a `changes` map from slot to `current_leaf`."""
        stored = self._places()
        current = docs.select(
            F.struct("doc_id").alias("document"), self.shape.leaf().alias("leaf")
        )
        combined = union_all(
            [
                current.withColumn("listed", F.lit(False)),
                stored.withColumn("listed", F.lit(True)),
            ]
        )
        unmatched = scratch.save(
            combined.groupBy("document", "leaf")
            .agg(F.min("listed").alias("listed"), F.max("listed").alias("ever"))
            .where(F.col("listed") == F.col("ever"))
        ).rows
        unlisted = unmatched.where(~F.col("listed"))
        replacements = unlisted.groupBy("document").agg(
            F.min("leaf").alias("current_leaf")
        )
        missing = attach(
            unmatched.where("listed"),
            scratch.save(replacements),
            "document",
            "leaf",
            "left",
        )
        changed_slots = attach(
            stored, scratch.save(missing.select("leaf", "current_leaf")), "leaf", "id"
        )
        entries = F.collect_list(F.struct("slot", F.struct("current_leaf")))
        return changed_slots.groupBy("id").agg(
            F.map_from_entries(entries).alias("changes")
        )


def build_manifest(docs: DataFrame, config: TreeConfig = TreeConfig()) -> Manifest:
    """Hash every row into a leaf, the leaves of each group into a subroot, and the subroots into the root.

    Leaves are sorted by `doc_id` (nulls first), then by hash; duplicate rows each get a leaf. Groups are
    sorted bytewise, nulls first. At each level, every `arity` consecutive nodes (possibly fewer at the end)
    form a parent, the SHA-256 of their hex digests. This repeats until only the tree's root remains.

    Null, empty and very long fields are hashed as described in `TreeConfig.leaf`; other columns are not
    read. Empty input gives a manifest with no nodes. Only hashes are shuffled, never texts.
    """
    if config.arity < 2 or config.block_levels < 1:
        raise ValueError(
            "A node needs room for two children, and a block for one level"
        )
    scratch = Scratch(docs.sparkSession)
    leaves = {
        "tree": null_safe_key(config.group),
        "id": F.col("doc_id"),
        "hash": config.leaf(),
    }
    with Scratch(docs.sparkSession) as leaf_scratch:
        group_tiers = _build_tiers(
            leaf_scratch.save(docs.select(*named(leaves))).rows, config, scratch
        )
    subroots = group_tiers[-1].select(
        null_safe_key(F.lit(None)).alias("tree"), "id", "hash"
    )
    return Manifest(config, group_tiers, _build_tiers(subroots, config, scratch))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _hash(step.before, node, step.after)
    )


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into an array of hashes, ordered by level and then from left to right."""
    return F.flatten(F.transform(proof, lambda step: F.concat(step.before, step.after)))


def _build_tiers(
    nodes: DataFrame, config: TreeConfig, scratch: Scratch
) -> list[DataFrame]:
    """Build tiers of blocks from `(tree, id, hash)` rows, bottom-up, until each tree has a single block."""
    nodes = with_running_aggregates(
        nodes, ["tree"], ["id", "hash"], sums={"position": F.lit(1)}
    )
    block_id = F.struct(
        "tree",
        F.expr(f"position div {config.arity**config.block_levels}").alias("number"),
    )
    members = F.sort_array(F.collect_list(F.struct("position", "id", "hash"))).alias(
        "members"
    )
    tiers = []
    while True:
        blocks = _hash_levels(nodes.groupBy(block_id.alias("id")).agg(members), config)
        tier = scratch.save(blocks, last=F.max("id.number"))
        tiers.append(tier.rows)
        if not tier.metrics["last"]:
            return tiers
        nodes = tier.rows.select(
            "id.tree", F.col("id.number").alias("position"), "id", "hash"
        )


def _hash_levels(blocks: DataFrame, config: TreeConfig) -> DataFrame:
    """Add each block's `levels` (child hashes grouped by parent, per level) and its root `hash`."""

    def hash_level(acc: Column, _: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(acc.top), F.lit(config.arity))
        child_groups = F.transform(
            starts, lambda start: F.slice(acc.top, start, config.arity)
        )
        hashes = F.transform(child_groups, lambda children: _hash(children))
        next_state = {"top": hashes, "levels": F.array_append(acc.levels, child_groups)}
        # A single node in a later block shares its level with nodes in earlier blocks, so it is still hashed.
        is_root = (F.size(acc.top) == 1) & (F.col("id.number") == 0)
        return F.when(is_root, acc).otherwise(F.struct(*named(next_state)))

    initial = {
        "top": F.col("members.hash"),
        "levels": F.array().cast("array<array<array<string>>>"),
    }
    tree = F.aggregate(
        F.array_repeat(F.lit(0), config.block_levels),
        F.struct(*named(initial)),
        hash_level,
    )
    hashed = blocks.withColumn("climbed", tree)
    return hashed.select(
        "id", "members", "climbed.levels", F.col("climbed.top")[0].alias("hash")
    )


def _copy_ancestors(version: Column, path: Column) -> Column:
    """Copy the ancestors along `path`, updating the version's `top` hash and appending to `copied`."""

    def copy_parent(acc: Column, step: Column) -> Column:
        children = F.concat(step.before, F.array(acc.top), step.after)
        node = F.struct(_hash(children).alias("hash"), children.alias("children"))
        return F.struct(
            node.hash.alias("top"), F.array_append(acc.copied, node).alias("copied")
        )

    return F.aggregate(path, version, copy_parent)


def _explode_members(
    to_columns: Callable[[Column, Column], dict[str, Column]],
) -> Column:
    """Explode a block into one row per member. Paths are extracted first to avoid copying the block."""
    return F.inline(
        F.transform(
            "members", lambda member, slot: F.struct(*named(to_columns(member, slot)))
        )
    )


def _proof() -> Column:
    return F.concat("within", "above").alias("proof")


def _hash(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)

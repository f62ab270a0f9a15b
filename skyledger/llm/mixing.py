"""Mixing sources to target weights with a hypergeometric splitting tree, in built-in expressions only.

Each source's documents are hashed into blocks, and every pass over a source permutes its blocks anew.
A source's quota is the number of blocks, in that order, that reach its target. The quotas of all
sources are split between the two halves of the output shards by one multivariate hypergeometric draw,
and so on down to single shards. Every shard thus gets a random but exactly accounted share of each
source, which it draws as its own stretch of the permuted blocks, and then only shuffles locally.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    WORD,
    null_safe_key,
    attach,
    wrap_rows,
    broadcast_if_small,
    document_key,
    deduplicate_by_key,
)
from skyledger.operators.ordered import number_rows
from skyledger.storage.scratch import WriteResult, Scratch

# Adds a `weight` to rows with a `source`, which is a struct of its `name`, and a `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]

_ROW_KEY = ["source", "key"]


@dataclass(frozen=True)
class ShardLayout:
    """The size of the output shards and their blocks.

    Beyond `max_shards` the shards and blocks grow instead. A corpus of any size thus has no more than
    `max_shards` times `blocks_per_shard` blocks, and one for each small source, to order and to split.
    A text without words takes the room of one word, so these sizes limit the number of rows as well.
    """

    shard_words: int = 2**23
    blocks_per_shard: int = 64
    min_shards: int = 1
    max_shards: int = 2**16
    seed: int = 0

    def sizes(self, mix_words: int, corpus_words: int) -> tuple[int, float]:
        """The number of shards, and the words in an average block."""
        shards = min(
            max(math.ceil(mix_words / self.shard_words), self.min_shards),
            self.max_shards,
        )
        return shards, max(
            max(mix_words / shards, corpus_words / self.max_shards)
            / self.blocks_per_shard,
            1,
        )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the targets of its `sources`, the `quotas` of its `shards`, and what they take."""

    sources: DataFrame
    quotas: DataFrame
    shards: int
    _rows: DataFrame
    _targets: WriteResult
    _blocks: WriteResult
    _seed: int

    def accounts(self) -> DataFrame:
        """For every input row its `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`.

        `places` lists where the row stands among the `documents`, as `shard:position` with commas between,
        and the words taken are counted from those places.
        """
        rows = _repeat_rows(self._with_draws(self._rows), F.col("repeats"), "copy")
        own = [*_ROW_KEY, "copy", "size", "source_size", "target"]
        drawn = rows.select(
            *own,
            F.inline_outer(
                F.filter("draws", lambda d: _is_within_cutoff(d.cut, F.col("copy")))
            )
        )
        # Rows that are not taken share no shard, and are kept apart by their keys.
        in_shard = Window.partitionBy("shard", F.when(F.isnull("shard"), F.col("key")))
        position = F.row_number().over(in_shard.orderBy(_order_in_shard(), "copy")) - 1
        place = F.when(
            F.isnotnull("shard"), F.struct("shard", position.alias("position"))
        )
        placed = (
            drawn.withColumn("place", place)
            .groupBy(*own)
            .agg(F.collect_list("place").alias("places"))
        )
        listed = F.transform(
            F.sort_array("places"), lambda at: F.concat_ws(":", at.shard, at.position)
        )
        return placed.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("places")).alias("taken"),
            F.col("source.name").alias("source"),
            F.array_join(listed, ",").alias("places"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mix of the planned rows, unchanged and as often as taken: one shuffled partition per shard.

        Rows find their shards by their blocks. If a target is reached amid rows with the same id and
        text, one of them stands for all that are still wanted.
        """
        rows = self._with_draws(
            wrap_rows(docs, source=null_safe_key("source"), key=document_key())
        )
        drawn = rows.select("row", *_ROW_KEY, F.inline("draws"))
        cut = F.col("cut")
        taken = drawn.where(cut.isNull() | (_position() < cut.position))
        if self._blocks.metrics["cuts_amid_repeats"]:
            amid = deduplicate_by_key(
                drawn.where(_position() == cut.position), _ROW_KEY
            )
            taken = taken.unionByName(
                _repeat_rows(amid, cut.copies, "copy").drop("copy")
            )
        dealt = taken.select("row", "shard", _order_in_shard().alias("order"))
        return (
            dealt.repartitionById(self.shards, "shard")
            .sortWithinPartitions("order")
            .select("row.*")
        )

    def _with_draws(self, rows: DataFrame) -> DataFrame:
        in_blocks = _with_block(rows, self._targets, self._seed)
        return in_blocks.join(broadcast_if_small(self._blocks), "block", "left")


def with_shard_positions(mixed: DataFrame) -> DataFrame:
    """Add the `shard` and `position` of each row of a mix that was written to Parquet and read back.

    They are the number of its file and its row there. Rows that do not come from such files have nulls.
    """
    try:
        file = mixed.metadataColumn("_metadata")
    except AnalysisException:
        file = F.lit(None).cast("struct<file_name: string, row_index: bigint>")
    shard = F.regexp_extract(file.file_name, r"^part-(\d+)", 1).try_cast("int")
    return mixed.withColumns({"shard": shard, "position": file.row_index})


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Give the named sources their weights, and every other source the weight `others`."""
    choices = [
        F.when(F.col("source.name").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*choices, F.lit(others))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Give the weights, over and over, to the sources in code point order, with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        by_name = [F.col("source.name").asc_nulls_last()]
        numbered = number_rows(
            sources, by_name, "number", Scratch(sources.sparkSession)
        ).rows
        turn = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(w) for w in weights])[turn]
        ).drop("number")

    return weigh


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_passes: int = 1,
    layout: ShardLayout = ShardLayout(),
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus's words, shared among its sources by weight.

    No source is passed over more than `max_passes` times; what it cannot supply is shared among the
    others. Documents are taken whole, so a source misses its target by at most half of one of them.
    A source without words or without a positive weight gives nothing.

    A null text has size 0, and rows without a source form one source. Every row counts, whether or not
    its id is null or repeated. The plan depends only on ids, texts, sources and the seed. Texts are only
    counted, whatever their length, and an empty table gives an empty mix.
    """
    results = Scratch(docs.sparkSession)
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long")
    sized = docs.select(
        null_safe_key("source").alias("source"),
        document_key().alias("key"),
        size.alias("size"),
    )
    rows = results.save(
        sized.groupBy(*_ROW_KEY, "size").agg(F.count("*").alias("repeats"))
    ).rows

    with Scratch(docs.sparkSession) as scratch:
        bulk = F.sum(F.greatest("size", F.lit(1)) * F.col("repeats")).alias("bulk")
        sources = rows.groupBy("source").agg(F.sum(_words()).alias("source_size"), bulk)
        wanted = scratch.save(
            _targets(scratch.save(weigh(sources)).rows, total_share, max_passes),
            mix_words=F.zeroifnull(
                F.sum(F.floor(F.col("target") * F.try_divide("bulk", "source_size")))
            ),
            corpus_words=F.zeroifnull(F.sum("bulk")),
        )
        shards, block_words = layout.sizes(**wanted.metrics)
        block_count = F.ceil(F.col("bulk") / block_words)
        targets = results.save(
            wanted.rows.withColumn("blocks", block_count).drop("bulk")
        )

        in_blocks = _with_block(rows, targets, layout.seed)
        draws = scratch.save(_draw_blocks(in_blocks, max_passes, layout.seed)).rows
        whole_quotas = draws.groupBy("source").agg(F.count("*").alias("quota"))
        quotas = results.save(split_quotas(whole_quotas, shards, layout.seed)).rows
        last_draws = scratch.save(
            draws.where("wanted < words").select("block", "draw", "wanted")
        )
        cuts = _find_cutoffs(attach(in_blocks, last_draws, "block", "key"))
        blocks = results.save(
            _assign_draws_to_shards(
                draws.join(cuts, ["source", "draw"], "left"), quotas
            ),
            cuts_amid_repeats=F.count_if(
                F.exists("draws", lambda draw: draw.cut.copies > 0)
            ),
        )

    def named(table: DataFrame) -> DataFrame:
        return table.withColumn("source", F.col("source.name"))

    return MixPlan(
        named(targets.rows), named(quotas), shards, rows, targets, blocks, layout.seed
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each `source`'s `quota` into one per `shard`; the shards' totals are at most one apart.

    A node of the tree is a run of shards with an urn of tickets, one for each block of its quotas.
    Its first half gets the tickets of the lowest hashes, which is a draw without replacement, so the
    counts by source are multivariate hypergeometric. Only these counts pass to the next level.
    """
    nodes = quotas.withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    shard = F.col("shard")
    width = F.col("width")
    node = Window.partitionBy("shard")
    half = F.shiftright(width, 1)
    for level in range((shards - 1).bit_length()):
        shuffled = node.orderBy(
            F.xxhash64("source", "ticket", shard, F.lit(level), F.lit(seed)), "source"
        )
        drawn = (
            F.row_number().over(shuffled).cast("long") * width
            <= F.count("*").over(node) * half
        )
        tickets = _repeat_rows(nodes, F.col("quota"), "ticket").withColumn(
            "drawn", drawn
        )
        counts = tickets.groupBy(shard, width, "drawn", "source").agg(
            F.count("*").alias("quota")
        )
        nodes = counts.select(
            "source",
            "quota",
            F.when(F.col("drawn"), shard).otherwise(shard + half).alias("shard"),
            F.when(F.col("drawn"), half).otherwise(width - half).alias("width"),
        )
    return nodes.select("shard", "source", "quota")


def _targets(sources: DataFrame, total_share: float, max_passes: int) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not exhausted make up the total."""
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * max_passes
    level = 0.0
    while True:
        exhausted = limit < weight * level
        words, supplied, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(exhausted, limit).otherwise(0)),
            F.sum(F.when(~exhausted, weight.cast("decimal(38,18)"))),
        ).first()
        raised = (
            (total_share * words - supplied) / float(open_weight)
            if open_weight
            else level
        )
        if raised <= level:
            return sources.withColumn(
                "target", F.least(limit.cast("double"), weight * level)
            )
        level = raised


def _with_block(rows: DataFrame, targets: WriteResult, seed: int) -> DataFrame:
    number = F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")).alias("number")
    return attach(rows, targets, "source", "key").withColumn(
        "block", F.struct("source", number)
    )


def _draw_blocks(rows: DataFrame, max_passes: int, seed: int) -> DataFrame:
    """Each source's blocks in order of `draw`, as far as needed, with the words still `wanted` of each."""
    blocks = rows.groupBy("source", "target", "block").agg(
        F.sum(_words()).alias("words")
    )
    permuted = Window.partitionBy("source").orderBy(
        "pass", F.xxhash64("block", "pass", F.lit(seed)), "block"
    )
    wanted = F.col("target") - (F.sum("words").over(permuted) - F.col("words"))
    ordered = _repeat_rows(blocks, F.lit(max_passes), "pass").withColumns(
        {"draw": F.row_number().over(permuted) - 1, "wanted": wanted}
    )
    return ordered.where(F.col("wanted") > 0).select(
        "source", "block", "draw", "words", "wanted"
    )


def _assign_draws_to_shards(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Give each shard the next stretch of every source's draws; list the `draws` of each block."""
    first = F.sum("quota").over(Window.partitionBy("source").orderBy("shard")) - F.col(
        "quota"
    )
    stretches = _repeat_rows(quotas.withColumn("first", first), F.col("quota"), "step")
    shard_of_draw = stretches.select(
        "source", (F.col("first") + F.col("step")).alias("draw"), "shard"
    )
    by_block = draws.join(shard_of_draw, ["source", "draw"]).groupBy("block")
    return by_block.agg(F.collect_list(F.struct("draw", "shard", "cut")).alias("draws"))


def _find_cutoffs(rows: DataFrame) -> DataFrame:
    """Where the draw that reaches a target stops: at a row's `position`, after some `copies` of it."""
    earlier = (
        F.sum(_words()).over(Window.partitionBy("block").orderBy(_position()))
        - _words()
    )
    room = F.col("wanted") - F.col("earlier")
    copies = F.when(room >= _words(), F.col("repeats")).when(
        room > 0, F.round(room / F.col("size"))
    )
    cut = F.struct(
        _position().alias("position"), F.zeroifnull(copies.cast("long")).alias("copies")
    )
    fitted = rows.withColumn("earlier", earlier).withColumn("cut", cut)
    return (
        fitted.where("cut.copies < repeats")
        .groupBy("source", "draw")
        .agg(F.min("cut").alias("cut"))
    )


def _is_within_cutoff(cut: Column, copy: Column) -> Column:
    return (
        cut.isNull()
        | (_position() < cut.position)
        | ((_position() == cut.position) & (copy < cut.copies))
    )


def _position() -> Column:
    """A row's place in the random order of its block."""
    return F.struct(F.xxhash64("key").alias("order"), "key")


def _order_in_shard() -> Column:
    return F.xxhash64(*_ROW_KEY, "draw")


def _words() -> Column:
    return F.col("size") * F.col("repeats")


def _repeat_rows(rows: DataFrame, times: Column, number: str) -> DataFrame:
    """Each row that many times, numbered from 0, in two steps so that no long array is built."""
    stride = 2**16
    starts = rows.where(times > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(0), times - 1, F.lit(stride)))
    )
    numbers = F.sequence("_from", F.least(F.col("_from") + stride, times) - 1)
    return starts.withColumn(number, F.explode(numbers)).drop("_from")

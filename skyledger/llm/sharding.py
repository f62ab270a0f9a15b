"""Shards of nearly equal size from sampled splitters, in built-in expressions only.

Keys are sampled with a probability that follows their record's size, and the sample's weighted
quantiles cut the key space into many small ranges. The ranges are then measured exactly. Any that is
overfull is sampled again and subdivided, until none is. Consecutive ranges make up a shard, so a
shard misses its share by less than one range or group, and no task numbers more than one range's records.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import wrap_rows
from skyledger.storage.scratch import Scratch

# A key is three hexadecimal numbers of this length: for the group, the id and the row itself.
_HASH_DIGITS = 16
_HIGH_SENTINEL = "~"
_SKEW_FACTOR = 2


@dataclass(frozen=True)
class SplitConfig:
    """How finely to cut: ranges per shard, the largest size to aim a range at, and samples per range."""

    ranges_per_shard: int = 128
    max_range_size: int = 2**30
    samples_per_range: int = 16
    seed: int = 0


def text_size() -> Column:
    """The bytes that a document takes as a line: its text in UTF-8, none if null, and one more."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    record_id: Column,
    splitting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Add a `shard` from 0 and a gapless `slot` from 0 to every record, replacing columns of those names.

    Records are ordered by the hashes of `group` and then of `record_id`; null is a value like any other.
    A group therefore lies together and in one shard. Only one that outweighs a whole shard fills several in
    a row, divided by id, and rows that repeat an id by position. A size that is null or below 1 counts as 1.
    With no, few or very large records some shards stay empty. Reruns give the same assignment.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    parts = (
        F.xxhash64(group, F.lit(splitting.seed)),
        F.xxhash64(record_id),
        F.monotonically_increasing_id(),
    )
    key = F.concat(*(F.lpad(F.hex(part), _HASH_DIGITS, "0") for part in parts))
    sized = wrap_rows(records, key=key, size=F.greatest(size.cast("long"), F.lit(1)))
    keyed = Scratch(records.sparkSession).save(sized, total=F.zeroifnull(F.sum("size")))
    total = keyed.metrics["total"]
    target = min(
        max(total / (shards * splitting.ranges_per_shard), 1), splitting.max_range_size
    )
    splitters, ranges = _find_ranges(keyed.rows, target, splitting)
    shard_of_range, first_slot = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, total, shards
    )

    number = F.col("range")
    place = F.row_number().over(Window.partitionBy(number).orderBy("key")) - 1
    placed = keyed.rows.withColumn(
        "range", _range_index(F.col("key"), splitters)
    ).withColumn("place", place)
    row = F.col("row").withField("shard", _array_literal(shard_of_range, "int")[number])
    row = row.withField(
        "slot", _array_literal(first_slot, "long")[number] + F.col("place")
    )
    return placed.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, shards: int, splitting: SplitConfig = SplitConfig()
) -> None:
    """Write documents to new Parquet folders `shard=N` by `text_size`, with equal texts side by side."""
    assigned = assign_shards(
        docs, shards, text_size(), F.col("text"), F.col("doc_id"), splitting
    )
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_ranges(
    keyed: DataFrame, target: float, splitting: SplitConfig
) -> tuple[list[str], list[Row]]:
    """The splitters, and the measures of each range that has records. One row per range is collected."""
    splitters = []
    while True:
        ranged = keyed.select(
            "key", "size", _range_index(F.col("key"), splitters).alias("range")
        )
        measures = F.sum("size").alias("size"), F.count("*").alias("rows")
        ends = F.min("key").alias("low"), F.max("key").alias("high")
        ranges = ranged.groupBy("range").agg(*measures, *ends).collect()
        overfull = [
            found
            for found in ranges
            if found.size > _SKEW_FACTOR * target and found.rows > 1
        ]
        if not overfull:
            return splitters, ranges
        splitters = sorted(
            {
                *splitters,
                *_subdivide(ranged, overfull, len(splitters) + 1, target, splitting),
            }
        )


def _subdivide(
    ranged: DataFrame,
    overfull: list[Row],
    ranges: int,
    target: float,
    splitting: SplitConfig,
) -> list[str]:
    """New splitters for the overfull ranges, cutting each between the coarsest units that it holds."""
    unit_digits = [0] * ranges
    for found in overfull:
        unit_digits[found.range] = next(
            n * _HASH_DIGITS
            for n in (1, 2, 3)
            if found.low[: n * _HASH_DIGITS] != found.high[: n * _HASH_DIGITS]
        )
    unit = F.left("key", _array_literal(unit_digits, "int")[F.col("range")]).alias(
        "unit"
    )
    in_overfull = ranged.select("range", unit, "size").where(F.col("unit") != "")
    units = in_overfull.groupBy("range", "unit").agg(F.sum("size").alias("size"))

    # A sampled unit stands for `step` of size, or for itself if it is larger.
    step = target / splitting.samples_per_range
    draw = F.shiftrightunsigned(F.xxhash64("unit", F.lit(ranges)), 11) / 2.0**53
    sample = units.where(draw * step < F.col("size")).select(
        "range", "unit", F.greatest("size", F.lit(step))
    )

    # Cutting off each range's last unit guarantees progress, however the sample falls.
    splitters = [found.high[: unit_digits[found.range]] for found in overfull]
    for _, drawn in groupby(sorted(sample.collect()), key=lambda row: row.range):
        filled = 0.0
        for _, name, weight in drawn:
            if filled + weight > target:
                splitters.append(name)
                filled = 0.0
            if weight > target:
                splitters.append(name + _HIGH_SENTINEL)
            else:
                filled += weight
    return splitters


def _assign_ranges_to_shards(
    ranges: list[Row], count: int, total: int, shards: int
) -> tuple[list[int], list[int]]:
    """For each range, the shard in which the middle of its lot lies, and the slot of its first record."""
    shard_of_range = [0] * count
    first_slot = [0] * count
    filled = [0] * shards
    before = 0
    for lot in _group_ranges(ranges, total / shards):
        size = sum(found.size for found in lot)
        shard = (2 * before + size) * shards // (2 * total)
        for found in lot:
            shard_of_range[found.range], first_slot[found.range] = shard, filled[shard]
            filled[shard] += found.rows
        before += size
    return shard_of_range, first_slot


def _group_ranges(ranges: list[Row], share: float) -> Iterator[list[Row]]:
    """The ranges of a subdivided group as one lot, unless they outweigh a shard, and all others alone."""
    for _, of_group in groupby(
        sorted(ranges), key=lambda found: found.low[:_HASH_DIGITS]
    ):
        lot = list(of_group)
        yield from (
            [lot]
            if sum(found.size for found in lot) <= share
            else ([found] for found in lot)
        )


def _range_index(key: Column, splitters: Sequence[str]) -> Column:
    """How many of the sorted splitters are at most the key, by binary search."""
    if not splitters:
        return F.lit(0)
    table = _array_literal(splitters, "string")
    strides = F.lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))])

    def advance(passed: Column, stride: Column) -> Column:
        return F.when(
            F.get(table, passed + stride - 1) <= key, passed + stride
        ).otherwise(passed)

    return F.aggregate(strides, F.lit(0), advance)


def _array_literal(values: Sequence, data_type: str) -> Column:
    """A constant array, sent to the JVM as one literal instead of one call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{data_type}>")

"""Near-duplicate detection with SimHash fingerprints and a grid of segment popcounts.

Each fingerprint is split into segments and mapped to a grid point whose coordinates are the segment
popcounts. Flipping a bit moves the point one step, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Two points are within a given distance
if and only if their neighbourhoods of half that radius share a cell. The range join therefore becomes
an equi-join on those cells, and the candidate pairs are then filtered by exact Hamming distance.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batches, iter_utf8_bytes, word_slices
from skyledger.llm.documents import (
    attach,
    wrap_rows,
    broadcast_if_small,
    document_key,
    deduplicate_by_key,
    split_join_candidates,
)
from skyledger.operators.graph import connected_components
from skyledger.storage.scratch import Scratch

_BITS = 64
_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles after lowercasing ASCII letters.

    A text shorter than `shingle_words` is treated as one shingle. Null texts and texts with no words give 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return simhash(text.cast("string"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its connected component's lowest id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so all texts with no
    words form one group. Duplicate rows each get a result, and rows that share an id are grouped by their
    own texts. `component_id` is null only if every id in the group is null. No other input columns are
    read. Very long texts are hashed in slices without truncation. Empty input returns no rows.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, num_segments)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
) -> DataFrame:
    """Keep exactly one unmodified row with the lowest id from each of the `near_duplicate_groups`."""
    grouped = _with_representatives(docs, shingle_words, max_distance, num_segments)
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = Scratch(docs.sparkSession).save(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)),
        repeated_leaders=F.count_if("leads"),
    )
    candidates, unique_rows = split_join_candidates(
        wrap_rows(docs, key=document_key()), duplicate_keys, "key"
    )
    deduplicated = candidates.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    if duplicate_keys.metrics["repeated_leaders"]:
        repeated_rows = candidates.join(
            broadcast_if_small(duplicate_keys).where("leads"), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(repeated_rows, ["key"])
        )
    return deduplicated.unionByName(unique_rows).select("row.*")


def close_pairs(points: DataFrame, max_distance: int, num_segments: int) -> DataFrame:
    """Find all pairs `a < b` within Hamming distance `max_distance` in distinct `(fingerprint, cell)` rows.

    A pair is returned once per shared cell. With 32 segments and a distance of 2, a point expands to
    49 cells on average, and two unrelated points collide with probability below 1e-10.
    """
    left = _expand_to_neighbour_cells(
        points, (max_distance + 1) // 2, num_segments
    ).withColumnRenamed("fingerprint", "a")
    right = _expand_to_neighbour_cells(
        points, max_distance // 2, num_segments
    ).withColumnRenamed("fingerprint", "b")
    is_match = (F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )
    # Force a sort-merge join: the optimizer misses the fan-out from cell expansion and might broadcast.
    return left.join(right.hint("merge"), "cell").where(is_match).select("a", "b")


def popcount_cell(bits: Column, num_segments: int) -> Column:
    """Encode a fingerprint's grid cell as an integer whose digits are the segment popcounts."""
    width = _segment_width(num_segments)

    def count_set_bits(n: int) -> Column:
        return F.bit_count(
            F.shiftrightunsigned(bits, n * width).bitwiseAND((1 << width) - 1)
        )

    return sum(
        count_set_bits(n).cast("long") * (width + 1) ** n for n in range(num_segments)
    )


def _expand_to_neighbour_cells(
    points: DataFrame, radius: int, num_segments: int
) -> DataFrame:
    base = _segment_width(num_segments) + 1
    offsets = [
        0,
        *(direction * base**n for n in range(num_segments) for direction in (-1, 1)),
    ]
    offset_col = F.explode(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    ).alias("move")
    new_popcount = F.expr(f"cell div greatest(abs(move), 1) % {base} + sign(move)")
    for step in range(radius):
        in_bounds = points.select("fingerprint", "cell", offset_col).where(
            new_popcount.between(0, base - 1)
        )
        points = in_bounds.select(
            "fingerprint", (F.col("cell") + F.col("move")).alias("cell")
        )
        points = points.distinct() if step else points
    return points


def _segment_width(num_segments: int) -> int:
    if num_segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    return _BITS // num_segments


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the key of its group's representative).

    Fingerprints are deduplicated before the self-join, so exact copies add nothing to its cost.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    result_scratch = Scratch(spark)
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = result_scratch.save(
        docs.select(document_key().alias("key"), fingerprint_col)
    ).rows
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")

    with Scratch(spark) as scratch:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
        points = scratch.save(
            distinct.withColumn(
                "cell", popcount_cell(F.col("fingerprint"), num_segments)
            )
        ).rows
        edges = close_pairs(
            points.select("fingerprint", "cell"), max_distance, num_segments
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = scratch.save(
            points.join(components, "fingerprint", "left")
            .where(F.col("component").isNotNull() | (F.col("rows") > 1))
            .select(
                "fingerprint",
                "first",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        ).rows
        min_keys = scratch.save(
            members.groupBy("component").agg(F.min("first")["key"].alias("leader"))
        )
        representatives = result_scratch.save(
            attach(members, min_keys, "component", "fingerprint").select(
                "fingerprint", "leader"
            )
        )

    grouped = attach(fingerprints, representatives, "fingerprint", "key", "left")
    return grouped.withColumn("leader", F.coalesce("leader", "key"))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _shingles(text: bytes, length: int) -> Iterator[Iterable[bytes]]:
    """Yield the text's shingles one slice at a time, carrying trailing words over to the next slice."""
    words, too_short = [], True
    for next_words in word_slices(text):
        words = words + next_words
        if len(words) >= length:
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(length))),
            )
            words, too_short = words[len(words) - length + 1 :], False
    if too_short and words:
        yield [b" ".join(words)]

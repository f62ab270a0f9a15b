"""Finding personal data by bootstrapped contextual extraction, in built-in expressions only.

Validated e-mail addresses, IP addresses, card and phone numbers are the seeds. The words around
them induce patterns such as `call _` or `write to _`. Patterns and the identifiers that fill them
form a graph, which is scored in turns (after Agichtein and Gravano, "Snowball", 2000): a pattern is
as reliable as the share of all its uses in the corpus that trusted identifiers fill, and an
identifier earns trust from the reliable patterns it fills. Newly trusted identifiers induce further
patterns, and are marked wherever they occur.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    attach,
    wrap_rows,
    broadcast_if_small,
    document_key,
    split_join_candidates,
    document_text,
)
from skyledger.storage.scratch import WriteResult, Scratch

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED)

# Possessive repeats and checks of the preceding character keep all searches linear in the text.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What may fill a pattern: a token with a digit or an at sign, spaced digits, a spelt-out address.
_CANDIDATE = (
    r"(?<![\p{L}0-9_@.%+/-])(?=[\p{L}_.%+/-]*+(?:[0-9@]| ?[\[(]at[\])]))[.%+/-]*+[\p{L}0-9_@]++"
    r"(?:(?:[.%+/-]|(?<=[0-9])[ ()-]{1,2}(?=[0-9])| ?[\[(](?:at|dot)[\])] ?)[\p{L}0-9_@]++)*+"
)
_PREFILTER_PATTERN = r"[0-9@\[(]"
_FIRST_TWO_WORDS = r"\p{L}++\P{L}*+\p{L}*+"
# Uses that every pattern is assumed to have had in vain, so that a rare one must earn its score.
_PRIOR_MISSES = 2
_CONFIDENCE_DECIMALS = 2
# The filter has at most two to this power rows of 64 bits.
_FILTER_ADDRESS_BITS = 20


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is reliable with this confidence and this many different trusted identifiers.

    A token of fewer than `shortest_identifier` characters, such as a year or a price, is not taken for an
    identifier. Scoring goes on until no score changes, unless `max_turns` is set to limit semantic drift.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    shortest_identifier: int = 6
    max_turns: int | None = None


@dataclass(frozen=True)
class PersonalData:
    """What was found in a corpus: the reliable `patterns`, and the spans of each of its texts."""

    patterns: DataFrame
    _found: WriteResult

    def spans(self, docs: DataFrame) -> DataFrame:
        """Each row's `doc_id` and `spans` of `(kind, start, end)`, by kind as in `KINDS`, then start.

        Positions count code points and ends are exclusive. A null or clean text has an empty list.
        """
        joined = docs.select(document_key().alias("key")).join(
            broadcast_if_small(self._found), "key", "left"
        )

        def ranked(s: Column) -> Column:
            return F.struct(
                F.array_position(F.lit(list(KINDS)), s.kind), s.start, s.end, s.kind
            )

        def plain(s: Column) -> Column:
            return F.struct(
                s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")
            )

        in_order = F.transform(F.array_sort(F.transform("spans", ranked)), plain)
        return joined.select(
            "key.doc_id", F.coalesce(in_order, F.array()).alias("spans")
        )

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """All rows, with each span of `text` replaced by its kind, such as `[EMAIL]`.

        Overlapping spans give one placeholder, that of the first. If there is a `length_column`, it
        gets the characters of each changed text. Other texts, nulls among them, and other columns stay.
        """
        suspect, clean = split_join_candidates(
            wrap_rows(docs, key=document_key()), self._found, "key"
        )
        rows = suspect.join(broadcast_if_small(self._found), "key", "left")
        text = F.col("row.text")

        def cut(data: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                return F.substring(data, start + 1, end - start).cast("string")

            def up_to(s: Column) -> Column:
                return F.format_string(
                    "%s[%S]", between(s.covered, s.byte_start), s.kind
                )

            pieces = F.transform(
                F.filter("spans", lambda s: s.byte_start >= s.covered), up_to
            )
            return F.concat(
                F.array_join(pieces, ""),
                between(F.array_max("spans.byte_end"), F.length(data)),
            )

        # Bytes, unlike characters, are reached without a scan; the one-element array converts them once.
        redacted = F.transform(F.array(F.make_valid_utf8(text).cast("binary")), cut)[0]
        rows = rows.withColumn("redacted", F.when(F.col("spans").isNotNull(), redacted))
        row = F.col("row").withField("text", F.coalesce("redacted", text))
        if length_column in docs.columns:
            row = row.withField(
                length_column,
                F.coalesce(F.length("redacted"), F.col("row")[length_column]),
            )
        return (
            rows.select(row.alias("row")).select("row.*").union(clean.select("row.*"))
        )


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> PersonalData:
    """Search every whole text for the seed kinds, then for identifiers that share their contexts.

    Seeds are the leftmost matches of each kind that pass its check; one that fails is not retried in
    part. Discovered spans never overlap them. Null and empty texts have no spans. A text's spans do
    not depend on its id, which may be null or repeated, and no other column is read. An empty table gives
    no patterns. A task holds one whole text with its words, however long it is.
    """
    results = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.save(
            _extract_mentions(docs, bootstrap.shortest_identifier)
        ).rows
        seeds = (
            mentions.where(_is_seed())
            .select("instance", F.lit(1.0).alias("trust"))
            .distinct()
        )
        graph = _build_pattern_graph(docs, mentions, bootstrap.min_support, scratch)
        patterns, trusted = _score_graph(graph, scratch.save(seeds), bootstrap, scratch)

        in_text = Window.partitionBy("key").orderBy("start", "end", "kind")
        covered = F.max("byte_end").over(
            in_text.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = F.struct("start", "end", "kind", "byte_start", "byte_end", "covered")
        found = (
            attach(mentions, trusted, "instance", "key")
            .withColumn("covered", F.zeroifnull(covered))
            .groupBy("key")
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
        readable = patterns.rows.select(
            F.col("wording").alias("pattern"), "confidence", "support"
        )
        return PersonalData(results.save(readable).rows, results.save(found))


def _extract_mentions(docs: DataFrame, shortest_identifier: int) -> DataFrame:
    """Every seed, and every candidate beside them, with its place and the words around it."""
    text, value = F.col("text"), F.col("value")
    detectors = _SEED_DETECTORS | {
        DISCOVERED: (_CANDIDATE, lambda v: F.length(v) >= shortest_identifier)
    }
    searches = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
            F.split(text, pattern).alias("before"),
        )
        for kind, (pattern, _) in detectors.items()
    ]
    valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind, check(value))
            for kind, (_, check) in detectors.items()
        )
    )
    preceding = _words(
        F.reverse(F.regexp_extract(F.reverse("before"), _FIRST_TWO_WORDS, 0))
    )
    context = F.struct(
        F.lower(value).alias("instance"),
        F.try_element_at(preceding, F.lit(-2)).alias("far"),
        F.try_element_at(preceding, F.lit(-1)).alias("near"),
        F.get(_words(F.regexp_extract("after", _FIRST_TWO_WORDS, 0)), 0).alias("next"),
    )
    matches = (
        docs.where(text.rlike(_PREFILTER_PATTERN))
        .select(document_key().alias("key"), document_text().alias("text"))
        .select("key", F.inline(F.array(*searches)))
        .withColumn("after", F.slice("before", 2, F.size(value)))
        .select(
            "key",
            "kind",
            F.posexplode(F.arrays_zip("value", "before", "after")).alias(
                "number", "match"
            ),
        )
        .select("key", "kind", "number", "match.*")
        .where(value.isNotNull())
        .groupBy(
            "key",
            "kind",
            "number",
            F.length("before").alias("chars_before"),
            F.length(value).alias("chars"),
            F.octet_length("before").alias("bytes_before"),
            F.octet_length(value).alias("bytes"),
            F.when(valid, context).alias("context"),
        )
        .agg(F.count("*").alias("uses"))
    )
    return _without_overlapping_candidates(_with_offsets(matches))


def _with_offsets(matches: DataFrame) -> DataFrame:
    so_far = Window.partitionBy("key", "kind").orderBy("number")

    def end(unit: str) -> Column:
        return F.sum(F.col(f"{unit}_before") + F.col(unit)).over(so_far).cast("int")

    return (
        matches.repartition("key")
        .withColumns({"end": end("chars"), "byte_end": end("bytes")})
        .withColumns(
            {"start": F.expr("`end` - chars"), "byte_start": F.expr("byte_end - bytes")}
        )
        .where(F.col("context").isNotNull())
        .select(
            "key", "kind", "start", "end", "byte_start", "byte_end", "uses", "context.*"
        )
    )


def _without_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    in_text = Window.partitionBy("key")
    start = F.col("start")
    end = F.col("end")
    last_seed_end = F.max(F.when(_is_seed(), end)).over(in_text.orderBy(start))
    next_seed_start = F.min(F.when(_is_seed(), start)).over(
        in_text.orderBy(start.desc())
    )
    overlaps = F.coalesce(
        (last_seed_end > start) | (next_seed_start < end), F.lit(False)
    )
    return (
        mentions.withColumn("overlaps", overlaps)
        .where(_is_seed() | ~F.col("overlaps"))
        .drop("overlaps")
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int, scratch: Scratch
) -> DataFrame:
    """Edges `(pattern, instance)`, with the `share` of the pattern's uses that the instance fills."""
    induced = [
        F.struct(F.xxhash64(*parts).alias("pattern"), F.concat(*parts).alias("wording"))
        for parts in _pattern_parts(F.col("far"), F.col("near"), F.col("next"))
    ]
    fills = scratch.save(
        mentions.select("instance", "uses", F.inline(F.array(*induced)))
        .where(F.col("wording").isNotNull())
        .groupBy("pattern", "wording", "instance")
        .agg(F.sum("uses").alias("fills"))
    ).rows
    supported = scratch.save(
        fills.groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("fills").alias("all_fills"))
        .where(F.col("instances") >= min_support)
    ).rows
    uses = scratch.save(
        supported.join(
            _count_pattern_occurrences(docs, supported), "pattern", "left"
        ).select(
            "pattern", (F.greatest("uses", "all_fills") + _PRIOR_MISSES).alias("uses")
        )
    )
    edges = attach(fills, uses, "pattern", "instance")
    return scratch.save(
        edges.select("pattern", "wording", "instance", F.expr("fills / uses AS share"))
    ).rows


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the patterns, and a few others, occur in all texts, whatever fills their slots.

    A Bloom filter of a fixed size keeps nearly all other word pairs out of the shuffle.
    """
    text = document_text()
    position = F.col("position")
    prose = F.when(
        text.rlike(_PREFILTER_PATTERN), F.regexp_replace(text, _CANDIDATE, " ")
    ).otherwise(text)
    around = _pattern_parts(
        F.get("words", position - 1), F.col("word"), F.get("words", position + 1)
    )
    slots = (
        docs.select(_words(prose).alias("words"))
        .select("words", F.posexplode_outer("words").alias("position", "word"))
        .select(
            F.explode(F.array(*(F.xxhash64(*parts) for parts in around))).alias(
                "pattern"
            )
        )
    )
    cell = F.shiftrightunsigned("pattern", 64 - _FILTER_ADDRESS_BITS).alias("cell")
    marks = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(pattern, {n}) & 63))" for n in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        patterns.groupBy(cell).agg(F.bit_or(marks).alias("bits"))
    )
    likely = (
        slots.select("pattern", cell)
        .join(bloom_filter, "cell")
        .where(marks.bitwiseAND(F.col("bits")) == marks)
    )
    return likely.groupBy("pattern").agg(F.count("*").alias("uses"))


def _score_graph(
    edges: DataFrame, seeds: WriteResult, bootstrap: BootstrapConfig, scratch: Scratch
) -> tuple[WriteResult, WriteResult]:
    """The reliable patterns and the trusted instances. Scores only rise, in whole steps, so they settle."""
    confidence = F.round(F.sum(F.col("trust") * F.col("share")), 9).alias("confidence")
    reliable = (F.col("confidence") >= bootstrap.min_confidence) & (
        F.col("support") >= bootstrap.min_support
    )
    any_is_right = F.round(
        1 - F.product(1 - F.col("confidence")), _CONFIDENCE_DECIMALS
    ).alias("trust")
    all_trust = F.zeroifnull(
        F.sum(F.col("trust").cast(f"decimal(18,{_CONFIDENCE_DECIMALS})"))
    )
    trusted, trust_before = seeds, seeds.count
    for turn in count(1):
        by_pattern = attach(edges, trusted, "instance", "pattern").groupBy(
            "pattern", "wording"
        )
        patterns = scratch.save(
            by_pattern.agg(confidence, F.count("*").alias("support")).where(reliable)
        )
        extracted = attach(edges.drop("wording"), patterns, "pattern", "instance")
        scores = extracted.groupBy("instance").agg(any_is_right).unionByName(seeds.rows)
        trusted = scratch.save(
            scores.groupBy("instance").agg(F.max("trust").alias("trust")),
            trust=all_trust,
        )
        if trusted.metrics["trust"] == trust_before or turn == bootstrap.max_turns:
            return patterns, trusted
        trust_before = trusted.metrics["trust"]


def _pattern_parts(far: Column, near: Column, following: Column) -> list[list[Column]]:
    """The patterns of one slot: one word before it, two before it, and one on either side."""
    return [
        [near, F.lit(" _")],
        [far, F.lit(" "), near, F.lit(" _")],
        [near, F.lit(" _ "), following],
    ]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _is_seed() -> Column:
    return F.col("kind") != DISCOVERED


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    digits = F.reverse(F.split(_digits(value), "").cast("array<int>"))
    luhn = F.transform(
        digits,
        lambda d, n: F.when(n % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.length(_digits(value)).between(16, 19) & (
        F.aggregate(luhn, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


_SEED_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL, lambda value: F.lit(True)),
    "ip": (_IP, _is_ip_address),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, lambda value: F.length(_digits(value)).between(8, 15)),
}

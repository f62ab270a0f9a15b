"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context in which it was seen, plus an escape cost for each longer context. Escapes follow
method C with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). Counts are
frozen after training, and the predicted language is the one that encodes the full text in the fewest bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    batch_by_size,
    limit_arrow_batches,
    lengths_to_offsets,
    release_memory,
    iter_utf8_bytes,
)
from skyledger.llm.documents import wrap_rows, document_text
from skyledger.llm.sampling import sample_per_label
from skyledger.storage.scratch import Scratch

UNDETERMINED = "und"

# Start-of-text padding, used as context for the first byte. This value never occurs in UTF-8.
_START = b"\xff"
_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length. An n-gram is a context and its next byte, packed into one integer.

    `escape_bits` includes the saving in the next shorter context from excluding the bytes seen here.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The PPM contexts of one language, with one level per context length, starting at zero."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, longest_grams: np.ndarray, occurrences: np.ndarray, order: int
    ) -> "ContextTree":
        """Build the tree from the highest-order n-gram counts, deriving lower orders from their suffixes."""
        levels, lower_order = [], None
        for length in range(order + 1):
            grams, gram_idx = np.unique(
                _last_bytes(longest_grams, length + 1), return_inverse=True
            )
            counts = np.bincount(gram_idx, occurrences)
            contexts, first_idx, ctx_idx, num_symbols = np.unique(
                grams >> 8, return_index=True, return_inverse=True, return_counts=True
            )
            totals = np.bincount(ctx_idx, counts) + num_symbols
            if lower_order is None:
                remaining = 256 - num_symbols
            else:
                lower_grams, lower_counts, lower_totals = lower_order
                suffix = np.searchsorted(lower_grams, _last_bytes(grams, length))
                remaining = (
                    1
                    - np.bincount(ctx_idx, lower_counts[suffix])
                    / lower_totals[suffix[first_idx]]
                )
            escape_bits = np.log2(totals / num_symbols * remaining)
            levels.append(
                _ContextLevel(
                    grams, np.log2(totals[ctx_idx] / counts), contexts, escape_bits
                )
            )
            lower_order = grams, counts, totals[ctx_idx]
        return cls(tuple(levels))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], length + 1)
            indices, gram_found = _find(level.grams, suffixes)
            bits[pending[gram_found]] += level.gram_bits[indices[gram_found]]
            pending = pending[~gram_found]
            indices, context_found = _find(level.contexts, suffixes[~gram_found] >> 8)
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of the trained languages, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_ids, offsets, grams in _iter_ngram_blocks(
            iter_utf8_bytes(texts), self.order
        ):
            encoded = pc.dictionary_encode(grams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                np.add.at(
                    lengths[:, column],
                    text_ids,
                    np.add.reduceat(tree.bits(distinct)[indices], offsets),
                )
        return lengths


def train_languages(
    labelled_docs: DataFrame,
    order: int = 3,
    sample_bytes: int = 8 * 2**20,
    max_grams: int = 8_000_000,
) -> LanguageModel:
    """Train a model with contexts of up to `order` bytes on the `text` of rows with a non-null `lang`.

    Each language is fitted on about `sample_bytes` of distinct, untruncated texts; languages with no text
    are skipped. The model is sent to every task, so exceeding `max_grams` n-gram counts raises ValueError.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    limit_arrow_batches(labelled_docs.sparkSession)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for _, _, grams in _iter_ngram_blocks(iter_utf8_bytes(texts), order):
                    distinct, counts = pc.value_counts(grams).flatten()
                    columns = [pa.repeat(language, len(distinct)), distinct, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "occurrences"])

    with Scratch(labelled_docs.sparkSession) as scratch:
        training_docs = labelled_docs.select(F.col("lang").cast("string"), "text")
        block_counts = sample_per_label(
            training_docs, "lang", sample_bytes, scratch
        ).mapInArrow(count_grams, "lang string, gram long, occurrences long")
        saved = scratch.save(
            block_counts.groupBy("lang", "gram").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        if saved.count > max_grams:
            raise ValueError(
                f"The model has {saved.count} counts; lower order or sample_bytes"
            )
        counts = saved.rows.toArrow()

    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        trees[language] = ContextTree.from_counts(
            language_counts["gram"].to_numpy(),
            language_counts["occurrences"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` columns, overwriting any that already exist.

    The score is the language's posterior probability among the trained languages and a raw-byte baseline,
    so it is near 0 for an unknown script. Ties are broken by language name. Null texts and texts with no
    letters get `und`, score 0 and null bits, as do all texts if the model is empty. Texts are never
    truncated, and rows are scored independently, without a shuffle. Empty input gives empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    prediction = _predict_language(model)
    is_scorable = _has_letter() & F.lit(bool(model.trees))
    return docs.withColumns(
        {
            "lang_pred": F.when(is_scorable, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_scorable, prediction["score"]).otherwise(0.0),
            "bits_per_byte": F.when(is_scorable, prediction["bits_per_byte"]),
        }
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least `min_score` in a trained language.

    Rows are returned unchanged. An empty model cannot score texts, so only the letter check applies.
    """
    limit_arrow_batches(docs.sparkSession)
    docs_with_letters = docs.where(_has_letter())
    if not model.trees:
        return docs_with_letters
    scored = wrap_rows(docs_with_letters, score=_predict_language(model)["score"])
    return scored.where(F.col("score") >= min_score).select("row.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    schema = "struct<language: string, score: double, bits_per_byte: double>"
    if not model.trees:
        return F.lit(None).cast(schema)

    @F.arrow_udf(schema)
    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts)
        sizes = pc.binary_length(texts).to_numpy()
        release_memory()
        min_bits = bits.min(axis=1)
        candidate_bits = np.column_stack([bits, 8.0 * sizes])
        score = np.exp2(
            -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
        )
        columns = [
            pa.array(list(model.trees)).take(bits.argmin(axis=1)),
            score,
            min_bits / np.maximum(sizes, 1),
        ]
        return pa.StructArray.from_arrays(
            columns, ["language", "score", "bits_per_byte"]
        )

    return predict_batch(document_text())


def _iter_ngram_blocks(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, start offsets, n-grams) for each block, with one n-gram per input byte.

    Long texts span multiple blocks, and their context is preserved across block boundaries.
    """

    def iter_chunks() -> Iterator[tuple[int, bytes]]:
        for text_id, text in enumerate(texts):
            padded = _START * order + text
            for start in range(0, len(text), _BLOCK_BYTES):
                yield text_id, padded[start : start + _BLOCK_BYTES + order]

    for block in batch_by_size(iter_chunks(), _BLOCK_BYTES, lambda item: len(item[1])):
        text_ids, chunks = zip(*block)
        windows = [
            np.ndarray(len(chunk) - order, ">u8", chunk + bytes(7), strides=(1,))
            for chunk in chunks
        ]
        grams = np.concatenate(windows, dtype=np.uint64) >> np.uint64(8 * (7 - order))
        yield np.array(text_ids), lengths_to_offsets(map(len, windows))[
            :-1
        ], grams.view(np.int64)


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return indices, keys[indices] == wanted

"""Word tokenization, sliding token windows, and hashed word and character n-gram features."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.batches import lengths_to_offsets, iter_utf8_bytes

# Runs longer than 32 bytes are split into several tokens, so scripts without spaces are tokenized in chunks.
_WORD = re.compile(rb"[a-z0-9\x80-\xff]{1,32}")
_GRAM_BYTES = (4, 6, 8)
_PADDING = b" " * (max(_GRAM_BYTES) - min(_GRAM_BYTES))
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def tokenize_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split each text into lowercase words on ASCII whitespace, control characters and punctuation."""
    return map(_WORD.findall, iter_utf8_bytes(pc.utf8_lower(texts)))


def split_passages(
    texts: pa.Array, overlap: int, stride: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (text index, words) for overlapping passages `stride` words apart, skipping texts with no words."""
    for text_index, text in enumerate(iter_utf8_bytes(pc.utf8_lower(texts))):
        words = (
            iter(_WORD.findall(text))
            if len(text) < stride
            else map(re.Match.group, _WORD.finditer(text))
        )
        passage = []
        new_words = list(islice(words, overlap + stride))
        while new_words:
            passage = passage[-overlap:] + new_words
            yield text_index, passage
            new_words = list(islice(words, stride))


@dataclass(frozen=True)
class Tokens:
    """Texts encoded as `indices` into a `vocabulary`; text n is `indices[bounds[n]:bounds[n + 1]]`."""

    vocabulary: list[bytes]
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[list[bytes]]) -> "Tokens":
        """Dictionary-encode the words of the given texts."""
        encoded = pa.array(
            list(chain.from_iterable(texts)), pa.large_binary()
        ).dictionary_encode()
        return cls(
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
            lengths_to_offsets(map(len, texts)),
        )

    def window_starts(
        self, window_size: int, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and start position. A text's last window ends at its last token."""
        text_lengths = np.diff(self.bounds)
        max_starts = np.maximum(text_lengths - window_size, 0)
        window_counts = np.where(text_lengths > 0, -(-max_starts // stride) + 1, 0)
        text_indices = np.repeat(np.arange(len(text_lengths)), window_counts)
        window_indices = (
            np.arange(len(text_indices))
            - lengths_to_offsets(window_counts)[text_indices]
        )
        return text_indices, self.bounds[text_indices] + np.minimum(
            window_indices * stride, max_starts[text_indices]
        )

    def positions(
        self, text_indices: np.ndarray, starts: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return token positions with one column per window, padded with -1 past the end of a short text."""
        positions = starts + np.arange(window_size)[:, None]
        return np.where(positions < self.bounds[text_indices + 1], positions, -1)


@dataclass(frozen=True)
class Features:
    """Hashes of words and their character n-grams; word i has the n-grams `grams[bounds[i]:bounds[i + 1]]`."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Iterable[bytes]) -> "Features":
        """Hash the words and their n-grams, including boundary markers. A short word gets one n-gram per size."""
        padded_words = [
            (b"<" + word + b">").ljust(min(_GRAM_BYTES)) + _PADDING for word in words
        ]
        lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
        counts = lengths - max(_GRAM_BYTES) + 1
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            lengths_to_offsets(lengths)[:-1] - offsets[:-1], counts
        )
        data = b"".join(padded_words)
        uint64_windows = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))[
            starts
        ]
        ngrams = np.stack(
            [uint64_windows & np.uint64(256**size - 1) for size in _GRAM_BYTES], axis=1
        ).ravel()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, padded_words), np.uint64, len(padded_words)
        )
        return cls(word_hashes, ngrams * _GOLDEN_RATIO, offsets * len(_GRAM_BYTES))

"""Sparse embeddings of hashed features, which stay exactly zero until their gradients are consistent.

Most words in a labelled sample occur in only one or two texts, so a network could use them to memorize
those texts. Adaptive dual averaging with a group lasso penalty (Duchi, Hazan and Singer, "Adaptive
subgradient methods", 2011) moves a feature's vector only as far as its accumulated gradient exceeds a
noise threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Embeddings:
    """Embedding table with one row of `vectors` per key, plus a final zero row for unknown features."""

    keys: np.ndarray
    vectors: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the embedding for each feature hash."""
        return self.vectors.take(
            pc.index_in(hashes, pa.array(self.keys)).fill_null(len(self.keys)), axis=0
        )


class DualAveraging:
    """Learns embeddings for the given features. `penalty` is the fraction of a gradient treated as noise."""

    def __init__(
        self, features: np.ndarray, size: int, learning_rate: float, penalty: float
    ):
        # Add the maximum uint64 as a sentinel so that searchsorted always returns a valid row.
        self._keys = np.union1d(features, np.array([2**64 - 1], np.uint64))
        self._sums, self._squares = np.zeros(
            (len(self._keys), size), np.float32
        ), np.zeros(len(self._keys))
        self._rate = learning_rate
        self._penalty = penalty
        self._steps = 0

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the current embedding for each feature hash. Unknown features get the zero vector."""
        rows, is_known, inverse = self._find(hashes)
        return (self._vectors(rows) * is_known[:, None])[inverse]

    def step(self, hashes: np.ndarray, gradients: np.ndarray) -> None:
        """Accumulate one batch of gradients, given as one row per feature occurrence."""
        rows, is_known, inverse = self._find(hashes)
        grad_sums = np.column_stack(
            [np.bincount(inverse, column) for column in gradients.T]
        )[is_known]
        self._sums[rows[is_known]] += grad_sums
        self._squares[rows[is_known]] += np.square(grad_sums).sum(axis=1)
        self._steps += 1

    def frozen(self) -> Embeddings:
        """Return a snapshot of the non-zero embeddings."""
        vectors = self._vectors(slice(None))
        is_nonzero = vectors.any(axis=1)
        return Embeddings(
            self._keys[is_nonzero], np.pad(vectors[is_nonzero], ((0, 1), (0, 0)))
        )

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unique hash's row index and whether it is a known key, plus the inverse indices."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        rows = np.searchsorted(self._keys, unique_hashes)
        return rows, self._keys[rows] == unique_hashes, inverse

    def _vectors(self, rows: np.ndarray | slice) -> np.ndarray:
        grad_sums = self._sums[rows]
        scale = np.sqrt(self._squares[rows]) + 1e-30
        norms = np.linalg.norm(grad_sums, axis=1)
        excess = np.maximum(norms / scale - self._penalty * np.sqrt(self._steps), 0)
        return (
            grad_sums
            * (-self._rate * excess / (norms + 1e-30)).astype(np.float32)[:, None]
        )

"""Truncated SVD of a tall matrix using Golub-Kahan-Lanczos bidiagonalisation.

Alternating products u = X v and v = X^T u build orthonormal bases U and V with X V = U B, where B is small
and bidiagonal (Golub and Kahan, "Calculating the singular values and pseudo-inverse of a matrix", 1965).
Both bases use full reorthogonalisation.

V has one entry per column and stays on the driver. U has one entry per row, so it is stored in slices
co-located with the blocks of X, in the same buckets. Each step scans the blocks once without shuffling them
and appends one slice per block. If an executor is lost, only its running tasks need to be retried.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Step 0 stores a block's rows; each later step stores the block's slice of a left Lanczos vector.
BLOCK_COLUMNS = "block bigint, step int, data binary"

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_BLOCK_SCHEMA = pa.schema({"block": "int64", "step": "int32", "data": "binary"})
# Relative to the matrix norm: the rounding error threshold, and the cutoff for nonzero singular values.
_ROUNDING_TOLERANCE = 1e-14
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Spectrum:
    """Singular `values` in descending order, and their right singular `vectors` as rows."""

    values: np.ndarray
    vectors: np.ndarray

    def merged(self, other: "Spectrum", k: int, threshold: float) -> "Spectrum":
        """Merge two spectra, keeping the top `k` singular values that exceed `threshold`."""
        values = np.concatenate([self.values, other.values])
        top_indices = np.argsort(-values, kind="stable")[
            : min(k, np.count_nonzero(values > threshold))
        ]
        return Spectrum(
            values[top_indices], np.vstack([self.vectors, other.vectors])[top_indices]
        )


class TallMatrix:
    """A matrix stored in a `BLOCK_COLUMNS` table bucketed by block. `unpack` decodes a block to an array."""

    def __init__(
        self, spark: SparkSession, table: str, unpack: Callable[[pa.Buffer], np.ndarray]
    ):
        self.steps = 0
        self._spark = spark
        self._table = table
        self._unpack = unpack

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `block_fn` to each block's rows and return the element-wise sum of the results."""
        unpack = self._unpack

        @F.arrow_udf("array<double>")
        def map_blocks(blocks: pa.Array) -> pa.Array:
            return pa.array(
                [block_fn(unpack(data.as_buffer())) for data in blocks],
                _FLOAT_LIST_TYPE,
            )

        blocks = self._spark.table(self._table).where(F.col("step") == 0)
        totals = (
            blocks.select(F.posexplode(map_blocks("data")))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return np.array([total for _, total in sorted(totals)])

    def extend(
        self, v: np.ndarray, recurrence: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray]:
        """Append p = X v - P `recurrence` to the table and return P^T p, p^T p and X^T p.

        P holds the most recently stored left vectors. The products are aggregated during the write, and
        each task is counted exactly once, even if it is retried.
        """
        num_previous = len(recurrence)
        observation = Observation()
        sum_exprs = ", ".join(
            f"sum(sums[{n}])" for n in range(num_previous + 1 + len(v))
        )
        slices = self.next_slices(v, recurrence).observe(
            observation, F.expr(f"array({sum_exprs}) AS sums")
        )
        slices.drop("sums").write.insertInto(self._table)
        self.steps += 1
        sums = np.array(observation.get["sums"])
        return sums[:num_previous], sums[num_previous], sums[num_previous + 1 :]

    def next_slices(self, v: np.ndarray, recurrence: np.ndarray) -> DataFrame:
        """Compute each block's slice of p and its partial sums of P^T p, p^T p and X^T p."""
        unpack, step = self._unpack, self.steps + 1

        def compute_slice(block: pa.Table) -> pa.Table:
            buffers = [
                block["data"][n].as_buffer()
                for n in np.argsort(block["step"].to_numpy())
            ]
            rows = unpack(buffers[0])
            previous = np.array(
                [np.frombuffer(buffer) for buffer in buffers[1:]]
            ).reshape(-1, len(rows))
            p = rows @ v - recurrence @ previous
            sums = pa.array(
                [np.concatenate([previous @ p, [p @ p], p @ rows])], _FLOAT_LIST_TYPE
            )
            return block_row(
                block["block"][0].as_py(), step, p.tobytes()
            ).append_column("sums", sums)

        inputs = self._spark.table(self._table).where(
            f"step = 0 OR step >= {step - len(recurrence)}"
        )
        return inputs.groupBy("block").applyInArrow(
            compute_slice, f"{BLOCK_COLUMNS}, sums array<double>"
        )


def block_row(block: int, step: int, data: bytes) -> pa.Table:
    """Build a single-row Arrow table with the `BLOCK_COLUMNS` schema."""
    return pa.table([[block], [step], [data]], schema=_BLOCK_SCHEMA)


def truncated_svd(
    matrix: TallMatrix, num_cols: int, norm: float, k: int, seed: int = 0
) -> Spectrum:
    """Return the top `k` singular values and their vectors, or fewer if the matrix rank is below `k`.

    `norm` is the Frobenius norm of the matrix. A single run finds a repeated singular value only once, so
    the iteration restarts orthogonally to the vectors found so far until a run adds nothing or spans the
    whole remaining subspace.
    """
    rng = np.random.default_rng(seed)
    spectrum = Spectrum(np.empty(0), np.empty((0, num_cols)))
    while len(spectrum.values) < num_cols:
        threshold = _RANK_TOLERANCE * norm + (
            spectrum.values[-1] if len(spectrum.values) == k else 0
        )
        num_needed = max(k - len(spectrum.values), 1)
        run, exhausted = _bidiagonalise(
            matrix, rng.normal(size=num_cols), spectrum.vectors, num_needed, norm
        )
        spectrum = spectrum.merged(run, k, _RANK_TOLERANCE * norm)
        if exhausted or run.values[0] <= threshold:
            break
    return spectrum


def _bidiagonalise(
    matrix: TallMatrix, v0: np.ndarray, locked: np.ndarray, k: int, norm: float
) -> tuple[Spectrum, bool]:
    """Run Lanczos bidiagonalisation in the orthogonal complement of the `locked` vectors.

    Return the leading singular values and vectors, and whether the run spanned that entire subspace.
    """
    subspace_dim = len(v0) - len(locked)
    tolerance = _ROUNDING_TOLERANCE * norm
    v_basis = xt_u = np.empty((0, len(v0)))
    # The stored vectors are not orthonormal; multiplying them by `correction` gives the left basis.
    correction = np.empty((0, 0))
    recurrence = np.empty(0)
    residual = _orthogonalise(locked, v0)
    alphas = []
    betas = []
    while True:
        v_basis = np.vstack([v_basis, residual / np.linalg.norm(residual)])
        products, squared_norm, xt_p = matrix.extend(v_basis[-1], recurrence)
        projections = correction @ products
        alphas.append(np.sqrt(max(squared_norm - projections @ projections, 0)))
        residual = np.zeros_like(v0)
        if alphas[-1] > tolerance:
            correction_row = np.append(-projections @ correction, 1) / alphas[-1]
            correction = np.vstack(
                [np.pad(correction, ((0, 0), (0, 1))), correction_row]
            )
            xt_u = np.vstack([xt_u, (xt_p - projections @ xt_u) / alphas[-1]])
            residual = _orthogonalise(
                np.vstack([locked, v_basis]), xt_u[-1] - alphas[-1] * v_basis[-1]
            )
        beta = np.linalg.norm(residual)

        left_factor, values, right_factor = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        converged = (
            len(v_basis) >= k and beta * np.abs(left_factor[-1, :k]).max() <= tolerance
        )
        if beta <= tolerance or len(v_basis) == subspace_dim:
            return (
                Spectrum(values, right_factor @ v_basis),
                len(v_basis) == subspace_dim,
            )
        # Once the basis spans half the subspace, completing it is cheaper than another restart.
        if converged and 2 * len(v_basis) < subspace_dim:
            return Spectrum(values[:k], right_factor[:k] @ v_basis), False
        betas.append(beta)
        recurrence = beta * correction[-1]


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Orthogonalise `vector` against `basis`. The second Gram-Schmidt pass removes rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector

"""PCA whitening: centre embeddings and scale their leading principal components to unit variance.

The components come from a bidiagonalisation of the centred rows (`lanczos`), so no covariance matrix is
formed and the driver holds only a few vectors of the embedding dimension.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType

from skyledger.llm.batches import limit_arrow_batches
from skyledger.llm.lanczos import BLOCK_COLUMNS, TallMatrix, block_row, truncated_svd
from skyledger.storage.buckets import MAX_BUCKETS, BucketSpec
from skyledger.storage.scratch import WriteResult, Scratch

_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class CentringStats:
    """The number of distinct vectors and their per-dimension `sums`, which are exact for integer vectors."""

    rows: int
    sums: tuple[int, ...] | tuple[float, ...]

    @cached_property
    def _mean(self) -> np.ndarray:
        """The mean of integer vectors as quotients and remainders, to avoid precision loss on large means."""
        return (
            np.array([divmod(total, self.rows) for total in self.sums]).reshape(-1, 2).T
        )

    def subtracted_from(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors by subtracting the mean."""
        if vectors.dtype.kind == "f":
            return vectors - np.array(self.sums, float) / self.rows
        quotients, remainders = self._mean
        return (vectors - quotients) - remainders / self.rows

    def scaled_distance(self, vector: Column) -> Column:
        """Return the exact sum of (`rows` * x - `sums`)^2 for an integer vector x, or null on 64-bit overflow."""
        quotients, remainders = (
            F.lit(part.tolist()).cast("array<long>") for part in self._mean
        )

        def squared_deviation(quotient: Column, index: Column) -> Column:
            difference = F.try_subtract(F.zeroifnull(F.get(vector, index)), quotient)
            scaled = F.try_subtract(
                F.try_multiply(difference, F.lit(self.rows)), remainders[index]
            )
            return F.try_multiply(scaled, scaled)

        return F.aggregate(
            F.transform(quotients, squared_deviation), F.lit(0).cast("long"), F.try_add
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm principal `components` (one per row) and their standard `deviations`, in descending order.

    `total_variance` is summed over all dimensions. `identity_error` is the maximum absolute difference
    between the identity matrix and the measured covariance of the whitened distinct vectors. All variances
    are population variances over the distinct vectors.
    """

    centre: CentringStats
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [
            float(deviation**2 / self.total_variance) for deviation in self.deviations
        ]

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Project centred vectors onto the components and scale them to unit variance."""
        return centred @ self.components.T / self.deviations


def is_complete(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its elements are finite."""
    is_finite = F.forall(
        vector, lambda element: F.abs(element.cast("double")) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def fit_whitening(
    df: DataFrame,
    num_components: int,
    column: str = "vector",
    block_entries: int = 2**19,
) -> WhiteningModel:
    """Fit the top `num_components` principal components of the distinct vectors in `column`.

    No other column is read. Vectors are deduplicated, those failing `is_complete` are dropped, and shorter
    ones are zero-padded. The number of components is capped by the rank of the centred vectors, so an empty
    table or a single vector gives none. Components with equal variance form an arbitrary orthonormal basis
    of their subspace. Each component's sign is chosen so that its largest-magnitude entry is positive. A
    task holds one block of about `block_entries` values in memory at a time.
    """
    if num_components < 1:
        raise ValueError("components must be positive")
    limit_arrow_batches(df.sparkSession)
    with Scratch(df.sparkSession) as scratch:
        distinct_vectors = scratch.save(
            df.select(_numeric_vector(df, column).alias("vector")).dropna().distinct()
        )
        centre = _compute_centring_stats(distinct_vectors)
        if centre.rows < 2 or not centre.sums:
            return WhiteningModel(centre, np.empty((0, len(centre.sums))), np.empty(0))
        with _centred_matrix(
            distinct_vectors.rows, centre, block_entries, scratch.path("matrix")
        ) as matrix:
            model = _principal_components(matrix, centre, num_components)
            return replace(model, identity_error=_identity_error(matrix, model))


def whiten(df: DataFrame, model: WhiteningModel, column: str = "vector") -> DataFrame:
    """Add or replace the `whitened` column, a vector with one element per component.

    It is null for vectors that fail `is_complete`. Dimensions not seen during fitting are ignored. Rows are
    projected independently, so duplicates are kept, empty input gives empty output and there is no shuffle.
    """
    limit_arrow_batches(df.sparkSession)

    @F.arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        projected = model.project(
            model.centre.subtracted_from(_as_matrix(vectors, len(model.centre.sums)))
        )
        offsets = pa.array(np.arange(len(vectors) + 1) * projected.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )

    return df.withColumn("whitened", whiten_vectors(_numeric_vector(df, column)))


def _numeric_vector(df: DataFrame, column: str) -> Column:
    element_type = df.schema[column].dataType.elementType
    vector = F.when(is_complete(F.col(column)), F.col(column))
    return (
        vector
        if isinstance(element_type, IntegralType | FloatType)
        else vector.cast("array<double>")
    )


def _compute_centring_stats(distinct_vectors: WriteResult) -> CentringStats:
    is_integral = isinstance(
        distinct_vectors.rows.schema["vector"].dataType.elementType, IntegralType
    )
    total = F.sum(F.col("col").cast("decimal(28,0)" if is_integral else "double"))
    sums = sorted(
        distinct_vectors.rows.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(total)
        .collect()
    )
    return CentringStats(
        distinct_vectors.count,
        tuple(int(value) if is_integral else value for _, value in sums),
    )


@contextmanager
def _centred_matrix(
    vectors: DataFrame, centre: CentringStats, block_entries: int, path: str
) -> Iterator[TallMatrix]:
    """Store the vectors in blocks using the narrowest dtype that fits, and yield a matrix centred on read."""
    spark = vectors.sparkSession
    num_dims = len(centre.sums)
    num_blocks = math.ceil(centre.rows * num_dims / block_entries)
    num_tasks = max(
        num_blocks // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    bucket_spec = BucketSpec("block", min(num_blocks, num_tasks, MAX_BUCKETS))

    def serialize_block(block: pa.Table) -> pa.Table:
        values = _as_matrix(block["vector"], num_dims)
        sink = pa.BufferOutputStream()
        if values.dtype.kind == "i":
            values = values.astype(np.min_scalar_type(min(values.min(), ~values.max())))
        pa.ipc.write_tensor(pa.Tensor.from_numpy(values), sink)
        return block_row(block["block"][0].as_py(), 0, sink.getvalue().to_pybytes())

    def load_centred_block(data: pa.Buffer) -> np.ndarray:
        return centre.subtracted_from(
            pa.ipc.read_tensor(pa.BufferReader(data)).to_numpy()
        )

    bucketed_df = bucket_spec.deal(
        vectors.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(num_blocks)))
    )
    with bucket_spec.named(spark, BLOCK_COLUMNS, path) as table:
        bucketed_df.groupBy("block").applyInArrow(
            serialize_block, BLOCK_COLUMNS
        ).write.insertInto(table)
        yield TallMatrix(spark, table, load_centred_block)


def _principal_components(
    matrix: TallMatrix, centre: CentringStats, num_components: int
) -> WhiteningModel:
    (sum_of_squares,) = matrix.total(lambda block: np.array([np.square(block).sum()]))
    svd = truncated_svd(
        matrix, len(centre.sums), math.sqrt(sum_of_squares), num_components
    )
    largest_entries = np.take_along_axis(
        svd.vectors, np.abs(svd.vectors).argmax(1)[:, None], 1
    )
    deviations = svd.values / math.sqrt(centre.rows)
    return WhiteningModel(
        centre,
        svd.vectors * np.sign(largest_entries),
        deviations,
        sum_of_squares / centre.rows,
    )


def _identity_error(matrix: TallMatrix, model: WhiteningModel) -> float:
    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        whitened = model.project(block)
        return (whitened.T @ whitened).ravel()

    covariance = matrix.total(compute_gram_matrix) / model.centre.rows
    return float(
        np.abs(covariance - np.eye(len(model.deviations)).ravel()).max(initial=0)
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to `num_dims` columns."""
    truncated = pc.list_slice(vectors, 0, max(num_dims, 1))
    values = np.asarray(pc.list_flatten(truncated))
    lengths = np.asarray(pc.list_value_length(truncated).fill_null(0))
    matrix = np.zeros((len(vectors), max(num_dims, 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :num_dims]

"""Tests for whitening against a reference eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.lanczos import TallMatrix
from skyledger.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import with_clashing_columns
from tests.support import get_query_plan, collect_sorted_rows


def _vectors(spark, vectors, element_type="long"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, vector array<{element_type}>"
    )


def _reference_eigendecomposition(vectors):
    """Return the eigenvalues and eigenvectors of the distinct vectors' covariance, largest eigenvalue first."""
    distinct = np.unique(np.array(vectors), axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov((distinct - distinct[0]).T, bias=True)
    )
    return eigenvalues[::-1], eigenvectors.T[::-1]


def _assert_matches_reference(model, vectors, num_components):
    eigenvalues, eigenvectors = _reference_eigendecomposition(vectors)
    assert model.deviations**2 == pytest.approx(eigenvalues[:num_components], rel=1e-10)
    assert np.abs(model.components @ eigenvectors[:num_components].T) == pytest.approx(
        np.eye(num_components), abs=1e-9
    )
    assert (
        model.total_variance == pytest.approx(eigenvalues.sum())
        and model.identity_error < 1e-10
    )


def test_fit_handles_many_blocks_constant_dimension_large_mean_and_duplicates(
    spark, monkeypatch
):
    plans = []
    original_next_slices = TallMatrix.next_slices

    def spy_next_slices(*args):
        plans.append(get_query_plan(slices_df := original_next_slices(*args), "simple"))
        return slices_df

    monkeypatch.setattr(TallMatrix, "next_slices", spy_next_slices)
    vectors = (
        np.random.default_rng(0).integers(-99, 99, (300, 7)) * [1, 1, 1, 0, 2, 1, 1]
        + 2**55
    ).tolist()
    model = fit_whitening(
        _vectors(spark, vectors + vectors[:1] * 200), 4, block_entries=200
    )
    _assert_matches_reference(model, vectors, 4)
    assert (model.centre.rows, model.centre.sums) == (
        300,
        tuple(map(sum, zip(*vectors))),
    )
    assert len(plans) <= 7 and not any("Exchange" in plan for plan in plans)


def test_decaying_spectrum_converges_in_far_fewer_steps_than_dimensions(
    spark, monkeypatch
):
    steps, original_extend = [], TallMatrix.extend
    monkeypatch.setattr(
        TallMatrix, "extend", lambda *args: steps.append(1) or original_extend(*args)
    )
    vectors = (
        np.random.default_rng(1).normal(size=(400, 200)) * 0.3 ** np.arange(200)
    ).tolist()
    _assert_matches_reference(
        fit_whitening(_vectors(spark, vectors, "double"), 2), vectors, 2
    )
    assert len(steps) < 20


def test_finds_all_components_with_repeated_eigenvalues(spark):
    axes = np.diag([5, 5, 5, 2, 2, 1])
    model = fit_whitening(_vectors(spark, np.vstack([axes, -axes]).tolist()), 4)
    assert model.deviations**2 == pytest.approx(np.array([25, 25, 25, 4]) / 6)
    assert model.identity_error < 1e-10


def test_handles_invalid_vectors_low_rank_and_clashing_columns(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    vectors_df = with_clashing_columns(
        _vectors(
            spark, [[], [3.0, 4.0, 0.0], [3.0, 4.0, 0.0], *invalid_vectors], "float"
        )
    )
    model = fit_whitening(vectors_df, 4)
    assert (model.centre.rows, model.explained) == (2, [pytest.approx(1)])
    assert model.components == pytest.approx(np.array([[0.6, 0.8, 0]]))
    whitened_df = whiten(vectors_df.withColumn("whitened", F.lit("extra")), model)
    assert whitened_df.columns == [*vectors_df.columns, "whitened"]
    values = [
        value and round(value[0], 9)
        for _, value in collect_sorted_rows(whitened_df, "vec_id", "whitened")
    ]
    assert values == [-1, 1, 1, None, None, None, None]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2], [1, 2]], [[1], [1, 0]]])
def test_zero_variance_yields_no_components(spark, vectors):
    vectors_df = _vectors(spark, vectors)
    whitened_rows = collect_sorted_rows(
        whiten(vectors_df, fit_whitening(vectors_df, 4)), "whitened"
    )
    assert whitened_rows == [(None if vector is None else [],) for vector in vectors]


def test_distance_is_null_on_int64_overflow(spark):
    vectors_df = _vectors(spark, [[0], [2**40], [2**41]])
    distances_df = vectors_df.select(
        "vec_id", fit_whitening(vectors_df, 1).centre.scaled_distance(F.col("vector"))
    )
    assert collect_sorted_rows(distances_df) == [(0, None), (1, 0), (2, None)]


def test_whitening_job_matches_reference_on_realistic_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.floor(256 * np.array(table["embedding"].to_pylist())).astype(np.int64)
    distinct, (eigenvalues, eigenvectors) = np.unique(
        vectors, axis=0
    ), _reference_eigendecomposition(vectors)
    result_pdf = (
        queries.whitened_embeddings(spark, sample_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = {
        name: result_pdf[name].to_numpy().reshape(len(vectors), 4)
        for name in result_pdf
    }

    expected = (
        (vectors - distinct.mean(axis=0))
        @ eigenvectors[:4].T
        / np.sqrt(eigenvalues[:4])
    )
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] * signs == pytest.approx(expected, abs=1e-10)
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["explained"][0] == pytest.approx(eigenvalues[:4] / eigenvalues.sum())
    assert actual["identity_error"].max() < 1e-12

"""Test rank-one updates and whitening against a direct eigendecomposition."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.llm import whitening
from storepulse.llm.spectrum import Spectrum, rank_one_update
from storepulse.llm.whitening import WhiteningModel
from storepulse.session import create_local_df

EDGE_CASE_MAGNITUDES = st.sampled_from(
    [0.0, 1e-30, 1e-15, 1e-8, 1.0, 1 + 1e-15, 1 + 1e-12, 3.0, 1e9]
)


def make_embeddings_df(spark, vectors, partitions=1):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    conflicting_columns = {
        name: F.lit("extra") for name in ("row", "vector", "whitened", "part", "count")
    }
    return df.withColumns(conflicting_columns).repartition(partitions)


def generate_correlated_vectors(num_rows, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def collect_whitened_rows(model, df):
    return dict(model.transform(df).select("row.vec_id", "whitened").collect())


def assert_eigendecomposition(eigenvalues, eigenvectors, matrix, tolerance=1e-13):
    assert np.all(np.diff(eigenvalues) >= 0)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
        < tolerance
    )
    assert (
        np.abs(eigenvectors * eigenvalues @ eigenvectors.T - matrix).max()
        <= tolerance * np.abs(matrix).max()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_MAGNITUDES, EDGE_CASE_MAGNITUDES, st.booleans()),
        min_size=1,
        max_size=12,
    )
)
def test_rank_one_update_is_accurate_with_repeated_eigenvalues_and_tiny_weights(
    entries,
):
    eigenvalues = np.sort([value for value, _, _ in entries])
    update = np.array(
        [
            -magnitude if is_negative else magnitude
            for _, magnitude, is_negative in entries
        ]
    )
    updated = rank_one_update(eigenvalues, np.eye(len(eigenvalues)), update)
    assert_eigendecomposition(*updated, np.diag(eigenvalues) + np.outer(update, update))


@pytest.mark.parametrize("block_rows", [1, 7, 100])
def test_merged_spectra_match_centred_scatter_matrix_for_any_block_size(block_rows):
    vectors = generate_correlated_vectors(200, 12) + 50
    spectra = [Spectrum.empty(12), Spectrum.empty(12)]
    for block_index, start in enumerate(range(0, len(vectors), block_rows)):
        spectra[block_index % 2] = spectra[block_index % 2].with_rows(
            vectors[start : start + block_rows]
        )
    merged = spectra[0].merged(spectra[1])
    centred = vectors - vectors.mean(axis=0)
    assert merged.count == 200 and np.allclose(merged.mean, vectors.mean(axis=0))
    assert_eigendecomposition(merged.values, merged.axes, centred.T @ centred, 1e-12)


@pytest.mark.parametrize("partitions", [1, 11])
def test_whitening_is_numerically_stable_with_large_mean(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 3)
    vectors = generate_correlated_vectors(900, 40) + 1e6
    df = make_embeddings_df(spark, vectors.tolist(), partitions)
    model = WhiteningModel.fit(df, components=5)
    centred = vectors - vectors.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    assert np.allclose(
        model.explained, variances[:-6:-1] / variances.sum(), rtol=1e-9, atol=0
    )
    actual = np.array(
        [vector for _, vector in sorted(collect_whitened_rows(model, df).items())]
    )
    expected = centred @ eigenvectors[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    assert (
        np.abs(actual - expected * np.sign((actual * expected).sum(axis=0))).max()
        < 1e-8
    )
    assert model.identity_error(df) < 1e-12
    assert model.identity_error(
        make_embeddings_df(spark, (2 * vectors).tolist())
    ) == pytest.approx(3, 1e-3)


def test_fit_skips_invalid_vectors_and_counts_duplicates(spark):
    valid_vectors = [[1.0, 0.0], [1.0, 0.0], [-2.0, 0.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = make_embeddings_df(spark, valid_vectors + invalid_vectors, 3)
    model = WhiteningModel.fit(df)
    assert model.count == 3 and model.variances.tolist() == pytest.approx([2.0])
    actual = collect_whitened_rows(model, df)
    assert [actual[vec_id][0] for vec_id in range(3)] == pytest.approx(
        [0.5**0.5, 0.5**0.5, -(2**0.5)]
    )
    assert [actual[vec_id] for vec_id in range(3, 9)] == [None] * 6
    assert model.transform(df).select("row.*").columns == df.columns


@pytest.mark.parametrize("rows", [0, 1, 50])
def test_model_round_trips_through_save_and_load(spark, tmp_path, rows):
    model = WhiteningModel.fit(
        make_embeddings_df(spark, generate_correlated_vectors(rows, 6).tolist()),
        components=4,
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = WhiteningModel.load(spark, str(tmp_path / "model"))
    assert all(
        np.array_equal(value, vars(loaded)[name]) for name, value in vars(model).items()
    )
    holdout_df = make_embeddings_df(
        spark, generate_correlated_vectors(1, 6, seed=1).tolist()
    )
    assert collect_whitened_rows(loaded, holdout_df)[0] == pytest.approx(
        collect_whitened_rows(model, holdout_df)[0]
    )


def test_equal_variances_yield_orthogonal_components(spark):
    df = make_embeddings_df(spark, np.vstack([np.eye(6), -np.eye(6)]).tolist(), 4)
    model = WhiteningModel.fit(df)
    assert model.explained.tolist() == pytest.approx([1 / 6] * 6)
    assert model.identity_error(df) < 1e-13


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors, 2)
    model = WhiteningModel.fit(df)
    assert not len(model.explained) and model.identity_error(df) is None
    assert list(collect_whitened_rows(model, df).values()) == [
        vector and [] for vector in vectors
    ]

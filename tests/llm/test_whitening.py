"""Tests for whitening, checked against rational arithmetic and LAPACK. All vectors are synthetic."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm.exact_eigen import characteristic_polynomial, leading_eigenpairs
from mailsift.llm.whitening import Whitening, quantize
from tests.llm.corpora import get_physical_plan

NAN, INFINITY = float("nan"), float("inf")


def make_gram_matrix(seed: int, n_rows: int, size: int, max_abs: int) -> np.ndarray:
    rows = (
        np.random.default_rng(seed)
        .integers(-max_abs, max_abs, (n_rows, size), endpoint=True)
        .astype(object)
    )
    return rows.T @ rows


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


def dense_whitening(
    codes: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    centred = codes - codes.min(axis=0)
    centred = centred - centred.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(codes))
    components = vectors[:, ::-1][:, :n_components]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(n_components)]
    )
    return (
        centred @ components / np.sqrt(variances[::-1][:n_components]),
        variances[::-1][:n_components] / variances.sum(),
    )


def make_codes_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, codes array<bigint>"
    ).coalesce(3)


@pytest.mark.parametrize(
    "n_rows, size, largest",
    [(30, 12, 10**15), (3, 9, 1), (40, 20, 1), (1, 1, 5), (2, 4, 0)],
)
def test_characteristic_polynomial_is_exact(n_rows, size, largest):
    for seed in range(5):
        matrix = make_gram_matrix(seed, n_rows, size, largest)
        assert characteristic_polynomial(matrix) == reference_characteristic_polynomial(
            matrix
        )


@pytest.mark.parametrize(
    "n_rows, count, n_found", [(60, 10, 10), (5, 10, 5), (60, 99, 24)]
)
def test_eigenpairs_are_accurate_to_double_precision_and_capped_at_rank(
    n_rows, count, n_found
):
    matrix = make_gram_matrix(1, n_rows, 24, 1000)
    values, vectors = leading_eigenpairs(matrix, count)
    values = np.array(values, float)
    dense = matrix.astype(float)

    np.testing.assert_allclose(
        values, np.linalg.eigvalsh(dense)[::-1][:n_found], rtol=1e-13
    )
    np.testing.assert_allclose(
        vectors @ dense / values[0], vectors * (values / values[0])[:, None], atol=1e-15
    )
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(n_found), atol=1e-15)


@pytest.mark.parametrize(
    "diagonal",
    [(7, 7, 7, 3), (10**40, 10**20, 2, 1), (10**30 + 2, 10**30 + 1, 10**30, 5)],
)
def test_repeated_tiny_and_nearly_equal_eigenvalues(diagonal):
    rotation = np.array(
        [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
    )
    values, vectors = leading_eigenpairs(
        rotation.T @ np.diag(np.array(diagonal, object)) @ rotation, 4
    )

    assert all(
        abs(value / (4 * entry) - 1) < Fraction(1, 10**35)
        for value, entry in zip(values, diagonal)
    )
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    np.testing.assert_allclose(np.abs(vectors[3] @ rotation[3]), 2, rtol=1e-15)


def test_whitening_drops_invalid_rows_and_matches_lapack(spark):
    rng = np.random.default_rng(3)
    valid = (
        (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)))
        .astype(np.float32)
        .tolist()
    )
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 7,
        *([entry] + [0.0] * 5 for entry in (None, NAN, INFINITY, -INFINITY, 3e38)),
    ]
    rows = [
        *enumerate(valid),
        (0, valid[0]),
        (None, valid[1]),
        *enumerate(invalid, 1000),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["codes", "whitened", "deviation", "length"], F.lit("x"))
    )
    codes_df = quantize(embeddings_df, zero_point=10**15)
    model = Whitening.fit(codes_df, 4)
    whitened_df = model.transform(codes_df)

    codes = (
        np.floor(64 * np.array([vector for _, vector in rows[:402]])).astype(np.int64)
        + 10**15
    )
    expected, explained = dense_whitening(codes, 4)
    ids, whitened, deviations = zip(*whitened_df.collect())
    assert (model.n, list(ids)) == (402, [vec_id for vec_id, _ in rows[:402]])
    assert (
        list(deviations)
        == ((402 * codes - codes.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(whitened, expected, atol=1e-11)
    np.testing.assert_allclose(model.explained, explained, rtol=1e-12)
    assert model.identity_error(codes_df) < 1e-13
    assert "Exchange" not in get_physical_plan(whitened_df)


def test_fit_on_large_codes_is_bitwise_identical_after_repartitioning(spark):
    codes = np.random.default_rng(4).integers(-(2**61), 2**61, (300, 3))
    codes_df = make_codes_df(spark, codes.tolist())
    first = Whitening.fit(codes_df)
    second = Whitening.fit(codes_df.repartition(7))

    assert first.sums == tuple(codes.astype(object).sum(axis=0))
    assert (first.components == second.components).all() and (
        first.variances == second.variances
    ).all()
    assert first.identity_error(codes_df) < 1e-13
    assert {row.deviation for row in first.transform(codes_df).collect()} == {None}


def test_identity_error_detects_drift(spark):
    corners = [[0, 0], [0, 2], [2, 0], [2, 2]]
    model = Whitening.fit(make_codes_df(spark, corners))
    assert model.variances.tolist() == [1, 1]
    assert model.identity_error(
        make_codes_df(spark, (3 * np.array(corners)).tolist())
    ) == pytest.approx(8)


@pytest.mark.parametrize("vectors, n", [([], 0), ([None, []], 0), ([[5, 1]] * 3, 3)])
def test_zero_variance_yields_no_components(spark, vectors, n):
    codes_df = make_codes_df(spark, vectors)
    model = Whitening.fit(codes_df)
    assert (model.n, len(model.components), model.identity_error(codes_df)) == (n, 0, 0)
    assert [row[1:] for row in model.transform(codes_df).collect()] == [([], 0)] * n


def test_fit_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="at most 1024 entries"):
        Whitening.fit(make_codes_df(spark, [[0] * 1025]))

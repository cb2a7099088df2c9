"""Whitening against numpy's own eigenvectors, on vectors that the tests draw."""

import numpy as np
import pytest

from finmart.llm import queries, whitening


def rotated(rng, eigenvalues):
    q = np.linalg.qr(rng.standard_normal((len(eigenvalues),) * 2))[0]
    return q @ np.diag(eigenvalues) @ q.T


@pytest.mark.parametrize("eigenvalues", [
    [3.0], [1, 1], [5, 5, 5, 5 - 1e-12, 1, 0, 0], [9, 4, 4, 4, 4, 1e-9], [1e12, 1, 1e-6, 0], list(range(80)), [0, 0, 0]])
def test_leading_components_of_known_matrices(eigenvalues):
    matrix = rotated(np.random.default_rng(3), eigenvalues)
    values, vectors = whitening.leading_components(matrix, 4)
    largest = max(eigenvalues) or 1
    np.testing.assert_allclose(values, sorted(eigenvalues, reverse=True)[:4], atol=1e-13 * largest)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * largest)


def test_query_weighs_different_vectors_once(spark, tmp_path):
    rng = np.random.default_rng(5)
    drawn = {i: v.tolist() for i, v in enumerate(rng.normal(size=(90, 6)) * [4, 3, 2, 1, .5, .1])}
    good = drawn | {i: drawn[7] for i in range(100, 400)}
    odd = {900: None, 901: [None] * 6, 902: [float("nan")] * 6, 903: [float("inf")] + [0.0] * 5}
    spark.createDataFrame([(i, v, "clash") for i, v in (good | odd).items()],
                          "vec_id long, embedding array<double>, values string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {(r.vec_id, r.component): r for r in queries.whitened_embeddings(spark, str(tmp_path)).collect()}
    assert found.keys() == {(i, c) for i in good for c in range(1, 5)}

    x = np.array([np.floor(256 * np.array(v)) for v in drawn.values()]).astype(int)
    covariance = np.cov(x.T, bias=True)
    eigenvalues, vectors = np.linalg.eigh(covariance)
    for (i, c), r in found.items():
        own = x[7 if i >= 100 else i]
        along = (own - x.mean(axis=0)) @ vectors[:, -c] / np.sqrt(eigenvalues[-c])
        assert abs(abs(r.whitened) - abs(along)) < 1e-9 and r.n == 90
        assert r.deviation == ((90 * own - x.sum(axis=0)) ** 2).sum()
        assert abs(r.explained - eigenvalues[-c] / np.trace(covariance)) < 1e-12 and r.identity_error < 1e-9


def test_deviations_beyond_64_bits_stay_exact():
    x = np.array([[3, -7], [10 ** 9, 5]])
    n, sums = 10 ** 10, [10 ** 9 + 3, -2]
    assert whitening._exact_deviations(x, n, sums) == [
        sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]


def test_equal_and_missing_vectors(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (2, [5, 5]), (3, None)], "id long, values array<long>")
    found = whitening.whiten(same, 4).collect()
    assert len(found) == 6 and all(r.whitened is None and r.explained is None and r.deviation == "0" for r in found)
    assert whitening.whiten(same.limit(0), 4).count() == 0
    shorter = spark.createDataFrame([(1, [1, 2]), (2, [4]), (3, [0, 7])], "id long, values array<long>")
    assert max(r.identity_error for r in whitening.whiten(shorter, 2).collect()) < 1e-9

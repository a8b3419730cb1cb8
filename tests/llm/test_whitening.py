import numpy as np
import pytest

from ordermill.llm.spectral import leading_eigenvectors, polar_factor
from ordermill.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


def symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * np.array(values)) @ q.T


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [3, 3, 3, 1, 1, 0, 0], [1e9, 1, 1e-3, 0], [2, 2 + 1e-9, 1], [0, 0, 0], [7], [1, -1, 0], list(range(40))])
def test_eigenvectors_span_the_matrix(values):
    a = symmetric([float(v) for v in values])
    a = (a + a.T) / 2
    found, vectors = leading_eigenvectors(a, len(values))
    scale = max(np.abs(a).max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * scale * len(values))
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-13 * scale * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_only_the_leading_ones():
    a = symmetric(list(range(1, 31)))
    found, vectors = leading_eigenvectors(a, 4)
    assert np.allclose(found, [30, 29, 28, 27]) and vectors.shape == (30, 4)


def test_polar_factor_is_the_matrix_sign():
    a = symmetric([3.0, 1e-9, -2.0])
    assert np.allclose(polar_factor(a), symmetric([1.0, 1.0, -1.0]), atol=1e-6)


def test_whitened_values_against_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 10)) * np.linspace(0.05, 0.5, 10) + 0.3).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [float("nan")] * 10, 1), (1002, [None] * 10, 1), (1003, [float("inf")] * 10, 1), (1004, [], 1)]
    rows += [(None, rows[0][1], 1), rows[1]]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()

    x = np.array([np.floor(1024 * np.array(r[1], np.float32).astype(float)) for r in rows]).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, columns = np.linalg.eigh(np.cov(x.T, bias=True))
    values, columns = values[::-1], columns[:, ::-1]
    assert len(got) == 8 * n and set(got["n"]) == {n} and set(got.columns) >= {"vec_id", "identity_error"}
    assert got["vec_id"].isna().sum() == 8 and got["identity_error"].max() < 1e-9
    expected = (x - sums / n) @ columns[:, :8] / np.sqrt(values[:8])
    for component, part in got[got["vec_id"] < 400].groupby("component"):
        part = part.drop_duplicates().sort_values("vec_id")
        want = expected[:400, component - 1]
        sign = np.sign(want @ part["whitened"])
        assert np.allclose(part["whitened"] * sign, want, atol=1e-9)
        assert np.allclose(part["explained"], values[component - 1] / values.sum(), rtol=1e-9)
        assert part["deviation"].tolist() == [int(((n * row - sums) ** 2).sum()) for row in x[:400]]


def test_large_entries_and_no_variance(spark):
    got = whiten(spark.createDataFrame([(1, [1e30, 0.0], 0), (2, [-1e30, 0.0], 0)], SCHEMA)).collect()
    assert [(r.component, r.deviation, round(abs(r.whitened), 9)) for r in got] == [(1, None, 1.0)] * 2
    assert whiten(spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="differ in length"):
        whiten(spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 2.0], 0)], SCHEMA).repartition(1))

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def made_up(kind: str) -> np.ndarray:
    draw = np.random.default_rng(3)
    x = draw.standard_normal((300, 20))
    if kind == "equal variances":
        x = np.vstack([np.eye(20), -np.eye(20)]) @ np.linalg.qr(x[:20])[0]
    if kind == "few rows":
        x = x[:7]
    if kind == "fixed and repeated columns":
        x[:, 3], x[:, 5] = 2.0, x[:, 6]
    if kind == "graded":
        x *= 10.0 ** -np.arange(20)
    return x


@pytest.mark.parametrize("kind", ["plain", "equal variances", "few rows", "fixed and repeated columns", "graded"])
def test_directions_are_eigenvectors(kind):
    x = made_up(kind)
    y = x - x.mean(0)
    r = np.linalg.qr(y, mode="r")
    diagonal, upper, v = whitening.bidiagonal(np.vstack([r, np.zeros((20 - len(r), 20))]))
    squares = whitening.squared_singular_values(diagonal, upper)
    want = np.append(np.linalg.svd(y, compute_uv=False) ** 2, np.zeros(20))[:20]
    assert abs(squares - want).max() < 1e-13 * want[0]
    varied = squares[squares > 1e-28 * squares[0]]
    z = v @ whitening.twisted_vectors(diagonal, upper, varied)
    assert abs(z.T @ z - np.eye(len(varied))).max() < 1e-10
    assert abs(y.T @ (y @ z) - z * varied).max() < 1e-12 * want[0]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.floats(-8, 8).map(lambda x: 0.0 if abs(x) < 1e-6 else x), min_size=3, max_size=15))
def test_values_of_any_bidiagonal_matrix(entries):
    n = len(entries) // 2 + 1
    diagonal, upper = np.array(entries[:n]), np.array((entries[n:] + [0.0] * n)[: n - 1])
    want = np.linalg.svd(np.diag(diagonal) + np.diag(upper, 1), compute_uv=False) ** 2
    assert np.allclose(whitening.squared_singular_values(diagonal, upper), want, atol=1e-12 * max(want[0], 1e-30))


def test_whitened_vectors(spark):
    """Odd vectors are left out, repeated rows count twice, and other columns do not matter."""
    x = made_up("plain").astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist())]
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 19), (903, [float("nan")] * 20), (904, [float("inf")] * 20)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "'x' as whitened", "1 as n")
    found = whitening.whitened_components(frame, components=6).toPandas()
    n = len(rows)
    whole = np.floor(64 * np.array([v for _, v in rows], dtype=float)).astype(np.int64) + 1_000_000
    assert len(found) == 6 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(abs(got), abs(want[:-1]), atol=1e-8)
    exact = ((n * whole - whole.sum(0)) ** 2).sum(1)
    assert found.groupby("vec_id").deviation.first().tolist() == exact[:-1].tolist()
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:6] / values.sum())


def test_nothing_to_whiten(spark):
    assert whitening.whitened_components(spark.createDataFrame([(1, None)], SCHEMA)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0])] * 3, SCHEMA)).count() == 0
    with pytest.raises(Exception, match="different lengths"):
        whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], SCHEMA))

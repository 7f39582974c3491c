"""Principal components and whitening, against NumPy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.whitening import polar_factor, principal_components, whiten

SCHEMA = "vec_id bigint, embedding array<float>"


def matrices() -> dict[str, np.ndarray]:
    random_ = np.random.default_rng(2)
    turn = np.linalg.qr(random_.standard_normal((40, 40)))[0]
    spread = lambda values: turn @ np.diag(values) @ turn.T
    return {
        "even": spread(np.linspace(1, 2, 40)),
        "steep": spread(10.0 ** -np.linspace(0, 14, 40)),
        "one large": spread([1e6, *np.linspace(1, 2, 39)]),
        "equal": spread([5.0] * 3 + [2.0] * 30 + [0.0] * 7),
        "identity": np.eye(40),
        "zero": np.zeros((40, 40)),
        "diagonal": np.diag(np.arange(40.0)),
        "single": np.array([[3.0]]),
    }


@pytest.mark.parametrize("name", matrices())
def test_components_equal_those_of_numpy(name):
    matrix = matrices()[name]
    matrix = (matrix + matrix.T) / 2
    values, vectors = principal_components(matrix)
    scale = max(np.linalg.norm(matrix, 2), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * scale


def test_polar_factor_is_the_matrix_sign():
    matrix = matrices()["even"] - 1.5 * np.eye(40)
    values, vectors = np.linalg.eigh(matrix)
    assert np.abs(polar_factor(matrix) - vectors @ np.diag(np.sign(values)) @ vectors.T).max() < 1e-12


def test_whitened_vectors(spark):
    random_ = np.random.default_rng(5)
    vectors = (random_.standard_normal((300, 6)) @ random_.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    table = spark.createDataFrame([*rows, rows[0], (None, rows[1][1]), *odd], SCHEMA).repartition(4)
    found = whiten(table).toPandas()
    assert len(found) == 4 * 302 and set(found["vec_id"].dropna()) == set(range(300))

    x = np.floor(vectors.astype(float) * 256)
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / 300
    values, components = np.linalg.eigh(covariance)
    wide = found[found["vec_id"] > 0].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (centred @ components / np.sqrt(values))[1:, ::-1][:, :4]
    expected *= np.sign((expected * wide).sum(axis=0))
    assert np.abs(wide - expected).max() < 1e-9
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, (values / values.sum())[::-1][:4]) and (found["identity_error"] < 1e-9).all()
    deviations = found.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert (found["n"] == 300).all() and deviations[7] == int(((300 * x[7] - x.sum(axis=0)) ** 2).sum())


def test_vectors_without_variance_or_of_other_lengths(spark):
    rows = [(1, [1.0, 2.0, 0.5]), (2, [1.0, 3.0, 0.5]), (3, [4.0]), (4, [4.0]), (5, [1e18, 1.0]), (6, [-1e18, 1.0])]
    found = {(r["vec_id"], r["component"]): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 3 + 3 + 1 + 1 + 2 + 2
    assert abs(found[1, 1]["whitened"]) == pytest.approx(1) and found[1, 2]["whitened"] is None and found[1, 2]["explained"] == 0
    assert found[3, 1]["whitened"] is None and found[3, 1]["explained"] is None and found[3, 1]["n"] == 1
    assert found[5, 1]["deviation"] is None and found[5, 1]["whitened"] == pytest.approx(-found[6, 1]["whitened"])
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0

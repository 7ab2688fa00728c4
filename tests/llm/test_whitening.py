"""Whitened coordinates against a dense eigendecomposition."""

import numpy as np
import pytest

from courtside.llm import queries, whitening

FORM = "vec_id long, embedding array<float>, component string"


def dense(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    off = x - x.mean(axis=0)
    values, turned = np.linalg.eigh(off.T @ off / len(x))
    return off, values[::-1], turned[:, ::-1]


def vectors(n, width, seed=5):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) * np.linspace(3, 0.3, width) + rng.normal(size=width)).tolist()


def test_equals_dense_solution(spark, tmp_path):
    good = vectors(300, 40)
    odd = [None, [], [float("nan")] * 40, [float("inf")] + [0.0] * 39, [None] + [0.0] * 39, [1.0, 2.0]]
    rows = [(i, v, "extra") for i, v in enumerate(good + odd)]
    spark.createDataFrame(rows, FORM).repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    off, values, turned = dense(good)
    assert len(got) == 300 * 32 and set(got["n"]) == {300}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = off @ turned[:, :32] / np.sqrt(values[:32])
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-9)
    first = got[got.component == 1].sort_values("vec_id")
    x = np.floor(np.array(good, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    assert first["deviation"].tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[got.vec_id == 0].sort_values("component")["explained"], values[:32] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


@pytest.mark.parametrize("rows,components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[0.0, 5.0], [1.0, 5.0], [1.0, 5.0]], 1),
    # equal variance along every axis: the first directions are closed under the rows
    ([[sign * float(i == axis) for i in range(3)] for axis in range(3) for sign in (1, -1)], 3),
])
def test_rank_decides_the_number_of_components(spark, rows, components):
    frame = spark.createDataFrame([(i, r, None) for i, r in enumerate(rows)], FORM)
    got = whitening.whiten(frame).toPandas()
    assert len(got) == components * len(rows)
    if components:
        assert got["identity_error"].max() < 1e-9 and abs(got[got.vec_id == 0]["explained"].sum() - 1) < 1e-9

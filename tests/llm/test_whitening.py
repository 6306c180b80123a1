"""Whitened vectors against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cairn.llm.whitening import largest_eigenpairs, whiten, whitened_embeddings

SCHEMA = "vec_id long, x array<long>, n string, component string"


@pytest.mark.parametrize("width", [1, 3, 9, 64, 300])
@pytest.mark.parametrize("kind", ["flat", "steep", "equal", "none"])
def test_eigenpairs_reach_double_precision(width, kind):
    rng = np.random.default_rng(width)
    values = {
        "flat": 1000 + rng.random(width) * 400,
        "steep": 10.0 ** -np.arange(width),
        "equal": np.repeat(rng.random(width), 3)[:width] + 1,
        "none": np.zeros(width),
    }[kind]
    turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    passes = []
    found, vectors = largest_eigenpairs(lambda x: passes.append(1) or matrix @ x, width, 4)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1][:4]).max() <= 1e-12 * scale
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13
    assert len(passes) < 200


def test_rows_are_whitened_along_the_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(3, [90, 60, 40, 30, 9, 5], (400, 6))).astype(int)
    x[200:300] = x[7]
    frame = spark.createDataFrame([(k, v.tolist(), "n", None) for k, v in enumerate(x)], SCHEMA).repartition(3)
    rows = sorted(whiten(frame).collect(), key=lambda r: (r["component"], r["vec_id"]))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert [(r["vec_id"], r["component"]) for r in rows] == [(k, c) for c in range(1, 5) for k in range(400)]
    sums = fit.sum(axis=0)
    assert [r["deviation"] for r in rows[:400]] == [int(((len(fit) * v - sums) ** 2).sum()) for v in x]
    for c in range(1, 5):
        own = np.array([r["whitened"] for r in rows[(c - 1) * 400 : c * 400]])
        expected = (x - fit.mean(axis=0)) @ axes[:, -c] / np.sqrt(values[-c])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-10
        assert rows[c * 400 - 1]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-12)
    assert {r["n"] for r in rows} == {len(fit)}
    assert all(r["identity_error"] < 1e-12 for r in rows)


def test_few_and_equal_vectors(spark, tmp_path):
    def found(rows: list[tuple]) -> list[tuple]:
        frame = spark.createDataFrame([(k, v, "n", None) for k, v in rows], SCHEMA)
        return sorted(map(tuple, whiten(frame).collect()), key=lambda r: r[:2])

    assert found([]) == found([(1, [])]) == []
    assert found([(1, [4, 5]), (1, [4, 5])]) == [(1, c, 1, 0, None, None, None) for c in (1, 1, 2, 2)]
    one, two = found([(1, [1]), (2, [3, 0])])[::2]
    assert (one[:4], two[:4]) == ((1, 1, 2, 4), (2, 1, 2, 4))
    assert abs(one[4]) == pytest.approx(1) and one[4] == pytest.approx(-two[4]) and one[5] == pytest.approx(1)
    rows = [(1, None), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, [0.5, 1.0]), (5, [0.25, 3.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r["vec_id"] for r in whitened_embeddings(spark, str(tmp_path)).collect()} == {4, 5}

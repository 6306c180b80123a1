"""Largest inner products against the products of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cairn.llm import products
from cairn.llm.products import largest_products, partners_of_embeddings
from cairn.llm.vectors import whole_vectors

SCHEMA = "vec_id long, x array<long>"


def expected(vectors: list[tuple], queries: list[tuple], count: int) -> list[tuple]:
    def score(a: list[int], b: list[int]) -> int:
        return sum(x * y for x, y in zip(a, b, strict=False))

    out = []
    for key, x in queries:
        best = sorted((-score(x, y), other) for other, y in vectors if other != key)[:count]
        out += [(key, rank, other, -value) for rank, (value, other) in enumerate(best, 1)]
    return sorted(out)


def found(spark, vectors: list[tuple], queries: list[tuple], count: int) -> list[tuple]:
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (vectors, queries)]
    return sorted(map(tuple, largest_products(*frames, count).collect()))


@pytest.fixture
def small_buckets(monkeypatch):
    """Many buckets and groups, so that pruning has something to leave out."""
    monkeypatch.setattr(products, "BUCKET", 16)
    monkeypatch.setattr(products, "GROUP_BYTES", 16 * 8 * 40)


def test_all_pairs_agree(spark, small_buckets):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 60, (8, 6))
    rows = []
    for key in range(700):
        # Copies, near copies of few centres, and vectors of very different lengths.
        x = centres[key % 8] + rng.normal(0, [0, 1, 25][key % 3], 6) if key % 5 else rng.normal(0, rng.choice([1, 20, 300]), 6)
        rows.append((key * 7 % 701 - 50, [int(v) for v in np.floor(x)]))
    rows += [(2000, []), (2001, [5]), (2002, [0] * 6), (2003, [-9] * 6)]
    queries = [r for r in rows if r[0] % 10 == 0]
    assert found(spark, rows, queries, 5) == expected(rows, queries, 5)


def test_few_rows_ties_and_large_numbers(spark):
    rows = [(3, [1, 1]), (1, [1, 1]), (2, [1, 1])]
    assert found(spark, rows, rows[:1], 5) == [(3, 1, 1, 2), (3, 2, 2, 2)]
    assert found(spark, rows[:1], rows[:1], 5) == []
    assert found(spark, [], [], 5) == found(spark, [], rows, 5) == []
    large = [(k, [2**24 + k, 3 - 2**24]) for k in range(40)]
    assert found(spark, large, large[:9], 3) == expected(large, large[:9], 3)
    with pytest.raises(ValueError, match="do not fit"):
        found(spark, [(1, [2**40])], [(1, [2**40])], 1)


def test_odd_embeddings_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, -0.001], "a"), (50, [1.0, 2.0], "b"), (3, None, "c"), (100, [1.0, None], "d"), (5, [float("nan"), 1.0], "e"), (6, [float("inf"), 1.0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in whole_vectors(frame).collect()] == [(0, [128, -1]), (50, [256, 512])]
    assert sorted(map(tuple, partners_of_embeddings(spark, str(tmp_path)).collect())) == [(0, 1, 50, 32256), (50, 1, 0, 32256)]

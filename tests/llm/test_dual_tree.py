"""Tree search against scoring every pair, also by SQL over the test tables."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from steelyard.llm.dual_tree import cover_tree, nearest_vectors, quantized, search, top_matches
from tests.conftest import sf_dir


def brute(queries, vectors, k):
    out = []
    for i, q in queries:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in vectors if j != i)[:k]
        out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scored)]
    return sorted(out)


def test_tree_covers_all_points():
    points = np.random.default_rng(1).normal(size=(700, 5))
    order, root = cover_tree(points)
    assert sorted(order) == list(range(700))
    stack = [root]
    while stack:
        node = stack.pop()
        away = np.sqrt(((points[order[node.low:node.high]] - node.centre) ** 2).sum(1))
        assert away.max() <= node.radius + 1e-9
        stack += node.children


def test_clustered_points_and_ties():
    rng = np.random.default_rng(3)
    centres = rng.integers(-300, 300, (12, 6))
    data = centres[rng.integers(0, 12, 900)] + rng.integers(-9, 9, (900, 6))
    data[:100] = data[100:200]
    ids = rng.permutation(900)
    place, match, score = top_matches(data[:60], ids[:60], data, ids, 4)
    ranks = [i - np.searchsorted(np.sort(place), p) + 1 for i, p in enumerate(np.sort(place))]
    got = sorted(zip(ids[place].tolist(), ranks, match.tolist(), score.tolist()))
    rows = list(zip(ids.tolist(), data.tolist()))
    assert got == brute(rows[:60], rows, 4)


def test_blocks_odd_vectors_and_repeats(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 1.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [nan, 1.0]), (3, None), (4, [inf, 0.0]), (5, [None, 1.0]),
            (None, [1.0, 1.0]), (6, []), (7, [-0.001]), (8, [2.0, -1.0, 3.0]), (0, [0.5, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    vectors = quantized(table)
    got = sorted(map(tuple, search(vectors, vectors.where("vec_id = 0"), 5, 2, 3).collect()))
    plain = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    assert got == brute([p for p in plain if p[0] == 0][:1], plain, 5)
    assert search(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_over_the_tables(spark, folder):
    rows = [(r.vec_id, r.vec) for r in quantized(spark.read.parquet(f"{sf_dir(folder)}/embeddings.parquet")).collect()]
    got = sorted(map(tuple, nearest_vectors(spark, sf_dir(folder)).collect()))
    assert got == brute([r for r in rows if r[0] % 50 == 0], rows, 5)


def test_many_equal_vectors_take_little_memory():
    queries, data = np.full((2048, 8), 7), np.full((8192, 8), 7)
    tracemalloc.start()
    place, match, score = top_matches(queries, np.arange(2048), data, np.arange(8192), 5)
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert len(place) == 5 * 2048 and set(score.tolist()) == {8 * 49}
    assert sorted(match[place == 2].tolist()) == [0, 1, 3, 4, 5]

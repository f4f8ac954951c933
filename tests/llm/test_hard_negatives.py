"""Tree search for hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np

from steelyard.llm.hard_negatives import hyperplane_tree, mine_hard_negatives


def brute(rows, anchors, positives=5, negatives=10):
    out = []
    for i, label, a in {(i, y, tuple(v)) for i, y, v in anchors}:
        scored = sorted((-sum(p * q for p, q in zip(a, v)), j, y) for j, y, v in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(i, j, r + 1, n, -p, -s) for r, (s, n, _) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    shape = "vec_id long, label long, vec array<long>"
    got = mine_hard_negatives(spark.createDataFrame(rows, shape), spark.createDataFrame(anchors, shape), **options)
    return sorted(map(tuple, got.collect()))


def test_tree_ranges_hold_every_point():
    rng = np.random.default_rng(4)
    points = np.vstack((rng.normal(size=(900, 6)), np.ones((300, 6)))) * 100
    labels = rng.integers(0, 5, len(points))
    order, root = hyperplane_tree(points, labels)
    assert sorted(order) == list(range(len(points)))
    stack = [root]
    while stack:
        node = stack.pop()
        own = labels[order[node.low:node.high]]
        assert node.labels == (own.min(), own.max())
        for j, child in enumerate(node.children):
            for i, pivot in enumerate(node.pivots):
                away = np.sqrt(((points[order[child.low:child.high]] - pivot) ** 2).sum(1))
                assert node.near[i, j] - 1e-4 <= away.min() and away.max() <= node.far[i, j] + 1e-4
        stack += node.children


def test_clustered_vectors_ties_and_blocks(spark):
    rng = np.random.default_rng(8)
    centres = rng.integers(-200, 200, (8, 5))
    vectors = centres[rng.integers(0, 8, 700)] + rng.integers(-60, 60, (700, 5))
    vectors[300:500] = vectors[300]
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors.tolist())]
    want = brute(rows, rows[::20])
    assert len(want) > 500
    assert mined(spark, rows, rows[::20]) == want
    assert mined(spark, rows, rows[::20], ask_block=30, data_block=90) == want


def test_odd_rows(spark):
    rows = [(0, 1, [5, 5]), (1, 1, [4]), (1, 1, [4]), (2, 2, [3, 1]), (2, 2, [3, 1]), (3, 2, [2, 0]), (4, 2, []), (5, 1, [-9, -9]),
            (6, 3, [1 << 30, 0]), (0, 2, [3, 0])]
    nulls = [(None, 1, [4, 4]), (7, None, [3, 1]), (8, 2, None)]
    assert mined(spark, rows + nulls, [rows[0], rows[0], rows[8], *nulls]) == brute(rows, [rows[0], rows[8]])
    assert mined(spark, [], rows[:1]) == mined(spark, rows, []) == []

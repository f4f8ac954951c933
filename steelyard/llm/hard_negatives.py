"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Vectors are indexed by a multiway hyperplane tree.  A split assigns every point to
the nearest of some pivots, and stores how near and how far each pivot's points
lie from every other pivot.  A search looks for points in a window of scores,
which is a ring of distances around the anchor; a sibling whose stored range
misses that ring, seen from any pivot, is left out as a whole.  Leaves are scored
exactly.

Inner products turn into distances once every point gets one more component that
brings all points to the same length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steelyard.llm.storage import keep

PIVOTS, LEAF = 12, 96
ANY = 1 << 62  # stands for a score window without an end
NONE = np.iinfo(np.int64).min


@dataclass
class Split:
    """The points ``low`` to ``high`` of the tree's order; a leaf has no pivots.

    near[i, j], far[i, j]: the least and the greatest distance from pivot i to a point of child j;
    labels: the least and the greatest label below.
    """

    low: int
    high: int
    labels: tuple[int, int]
    pivots: np.ndarray | None = None
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    children: list[Split] = field(default_factory=list)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two arrays."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


def hyperplane_tree(points: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, Split]:
    """The order of ``points`` in which every subtree is a stretch, and the root."""
    order = np.arange(len(points))
    top = Split(0, 0, (0, 0), children=[None])
    todo = [(0, len(points), top, 0)]
    while todo:
        low, high, parent, place = todo.pop()
        own = order[low:high]
        node = parent.children[place] = Split(low, high, (int(labels[own].min()), int(labels[own].max())))
        if high - low <= LEAF:
            continue
        # Pivots lie far from each other: each is the farthest point from those before it.
        picks, nearest = [0], np.full(high - low, np.inf)
        while True:
            away = np.sqrt(((points[own] - points[own[picks[-1]]]) ** 2).sum(1))
            nearest = np.minimum(nearest, away)
            if len(picks) == PIVOTS or nearest.max() == 0:
                break
            picks.append(int(nearest.argmax()))
        if len(picks) == 1:
            continue  # all points are equal
        node.pivots = points[own[picks]]
        away = _apart(points[own], node.pivots)
        away[picks, range(len(picks))] = 0  # every pivot's child holds the pivot, so each child is smaller
        owner = away.argmin(1)
        owner[picks] = range(len(picks))
        sort = np.argsort(owner, kind="stable")
        order[low:high] = own[sort]
        cuts = np.searchsorted(owner[sort], np.arange(len(picks)))
        node.near = np.minimum.reduceat(away[sort], cuts, axis=0).T
        node.far = np.maximum.reduceat(away[sort], cuts, axis=0).T
        node.children = [None] * len(picks)
        edges = [*(low + cuts).tolist(), high]
        todo += [(a, b, node, j) for j, (a, b) in enumerate(zip(edges, edges[1:]))]
    return order, top.children[0]


class _Search:
    """The ``k`` best points in each ask's score window, by score and then smaller id."""

    def __init__(self, asks: dict[str, np.ndarray], points: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int, same: bool):
        self.asks, self.k, self.same = asks, k, same
        asked = asks["vec"]
        exact = max(np.abs(asked).max(initial=0), np.abs(points).max(initial=0)) < 1 << 22
        kind = np.float64 if exact else np.int64  # sums of small integers are exact in either; floats multiply faster
        plain = points.astype(float)
        lengths = (plain * plain).sum(1)
        top = lengths.max()
        lifted = np.column_stack((plain, np.sqrt(top - lengths)))
        order, self.root = hyperplane_tree(lifted, labels)
        self.points, self.ids, self.labels = points[order].astype(kind), ids[order], labels[order]
        self.queries, self.lifted = asked.astype(kind), np.column_stack((asked.astype(float), np.zeros(len(asked))))
        self.square = (self.lifted ** 2).sum(1) + top
        self.slack = 1e-6 * (np.sqrt(self.square) + 1)
        self.inner = self._distance(asks["high"]) - self.slack
        self.outer = self._distance(asks["low"]) + self.slack
        self.best = np.full((len(asked), k), NONE)
        self.found = np.full((len(asked), k), np.iinfo(np.int64).max)

    def _distance(self, score: np.ndarray, asks=slice(None)) -> np.ndarray:
        return np.sqrt(np.maximum(self.square[asks] - 2.0 * score, 0))

    def run(self) -> None:
        self._visit(self.root, np.arange(len(self.queries)))

    def _visit(self, node: Split, asks: np.ndarray) -> None:
        label, (least, most) = self.asks["label"][asks], node.labels
        asks = asks[(label >= least) & (label <= most) if self.same else (label != least) | (label != most)]
        if not len(asks):
            return
        if node.pivots is None:
            for at in range(node.low, node.high, LEAF):
                self._score(asks, slice(at, min(at + LEAF, node.high)))
            return
        away = _apart(self.lifted[asks], node.pivots)
        home = away.argmin(1)
        # First each ask's nearest child, whose points narrow its ring; then the siblings that the ring still meets.
        for j, child in enumerate(node.children):
            self._visit(child, asks[(home == j) & self._meets(node, j, away, asks)])
        for j, child in enumerate(node.children):
            self._visit(child, asks[(home != j) & self._meets(node, j, away, asks)])

    def _meets(self, node: Split, child: int, away: np.ndarray, asks: np.ndarray) -> np.ndarray:
        inner, outer = self.inner[asks, None], self.outer[asks, None]
        return ((np.maximum(away - outer, inner - away) <= node.far[:, child]) & (away + outer >= node.near[:, child])).all(1)

    def _score(self, asks: np.ndarray, near: slice) -> None:
        scores = (self.queries[asks] @ self.points[near].T).astype(np.int64)
        own = self.asks["label"][asks, None] == self.labels[near]
        fits = (own if self.same else ~own) & (self.asks["vec_id"][asks, None] != self.ids[near])
        least = np.maximum(self.asks["low"][asks], self.best[asks, -1])
        fits &= (scores >= least[:, None]) & (scores <= self.asks["high"][asks, None])
        some = fits.any(1)
        asks = asks[some]
        if not len(asks):
            return
        scores = np.hstack((self.best[asks], np.where(fits[some], scores[some], NONE)))
        other = np.hstack((self.found[asks], np.broadcast_to(self.ids[near], fits[some].shape)))
        order = np.lexsort((other, ~scores), axis=1)[:, :self.k]  # ~ turns the order around without overflow
        self.best[asks], self.found[asks] = np.take_along_axis(scores, order, 1), np.take_along_axis(other, order, 1)
        kth = self.best[asks, -1]
        full = kth > NONE
        self.outer[asks[full]] = np.minimum(self.outer[asks[full]], self._distance(kth[full], asks[full]) + self.slack[asks[full]])


def _vectors(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def best_in_window(vectors: DataFrame, asks: DataFrame, k: int, same_label: bool, ask_block: int = 4096,
                   data_block: int = 16384) -> DataFrame:
    """For each of ``asks`` the ``k`` best scores between its ``low`` and ``high``, among one label or all others.

    ``vectors`` has ``vec_id``, ``label`` and ``vec`` (array of long); ``asks`` also has
    ``ask`` (a long of its own for each row), ``low`` and ``high``.  A row never
    answers an ask with its own ``vec_id``.  Asks and vectors are dealt to a grid of
    blocks of bounded size, each with its own tree.  Returns ``ask``, ``rank``, ``vec_id`` and ``score``.
    """
    across, down = -(-asks.count() // ask_block) or 1, -(-vectors.count() // data_block) or 1
    columns = ["ask", "vec_id", "label", "vec", "low", "high"]

    def deal(df: DataFrame, own: str, n_own: int, other: str, n_other: int, *key: str) -> DataFrame:
        return df.select(F.pmod(F.xxhash64(*key), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other), *columns)

    zero = F.lit(0).cast("long")
    data = vectors.select(F.lit(None).cast("string").alias("ask"), "vec_id", "label", "vec", zero.alias("low"), zero.alias("high"))
    grid = deal(asks.withColumn("ask", F.col("ask").cast("string")), "across", across, "down", down, "ask").unionByName(
        deal(data, "down", down, "across", across, "vec_id", "vec"))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["ask"].notna().to_numpy()
        if not own.any() or own.all():
            return pd.DataFrame({"ask": [], "vec_id": [], "score": []}, dtype="int64")
        points = _vectors(rows["vec"], rows["vec"].map(len).max())
        asked = {c: rows[c][own].to_numpy(np.int64) for c in ("vec_id", "label", "low", "high")} | {"vec": points[own]}
        search = _Search(asked, points[~own], rows["vec_id"][~own].to_numpy(np.int64), rows["label"][~own].to_numpy(np.int64),
                         k, same_label)
        search.run()
        ask, rank = np.nonzero(search.best > NONE)
        return pd.DataFrame({"ask": rows["ask"][own].to_numpy()[ask].astype(np.int64), "vec_id": search.found[ask, rank],
                             "score": search.best[ask, rank]})

    best = grid.groupBy("across", "down").applyInPandas(block, "ask long, vec_id long, score long")
    order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("ask", "rank", "vec_id", "score")


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, **blocks: int) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    Both tables have ``vec_id`` and ``label`` (long) and ``vec`` (array of long; shorter
    ones count as padded with zeros).  A negative's score, its inner product with the
    anchor, lies between ``least`` and ``most`` percent of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; ties go to the smaller id.  Rows with a null id, label or
    vector take no part.  Rows under the anchor's own id are never its positives;
    an anchor repeated exactly is answered once.  A positive with a score below zero
    has no negatives.
    """
    vectors, anchors = (t.select("vec_id", "label", "vec").dropna() for t in (vectors, anchors))
    asks = keep(anchors.dropDuplicates().select(F.monotonically_increasing_id().alias("ask"), "vec_id", "label", "vec",
                                                F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")))
    near = best_in_window(vectors, asks, positives, True, **blocks).select(
        "ask", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = keep(asks.drop("low", "high").join(near.where("positive_score >= 0"), "ask").select(
        F.monotonically_increasing_id().alias("ask"), "vec_id", "label", "vec", "positive_id", "positive_score",
        F.expr(f"(positive_score * {least} + 99) div 100").alias("low"), F.expr(f"positive_score * {most} div 100").alias("high")))
    found = best_in_window(vectors, pairs, negatives, False, **blocks).select(
        "ask", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, "ask").select(F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id",
                                           "positive_score", "negative_score")

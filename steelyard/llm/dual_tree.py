"""Exact top-k search by inner product, with cover trees over queries and data.

Both sides of a block are indexed by nested balls whose radius shrinks from level
to level.  Node pairs are visited best first; a pair is left out when even its
closest possible points can't beat the worst kth score among the node's queries.
Queries and data are dealt to a grid of blocks of bounded size, every pair of
blocks keeps its own best, and those few are merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHRINK = 1.3  # a child's radius is at most its parent's divided by this
LEAF = 48  # points that are compared without further levels
PART = 512  # points of each side of a leaf that are compared at a time


@dataclass
class Node:
    """A ball over the points ``low`` to ``high`` of the tree's order."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """The order of ``points`` in which every node is a stretch, and the root."""
    order = np.arange(len(points))

    def build(low: int, high: int) -> Node:
        own = points[order[low:high]]
        centre = own.mean(0)
        far = np.sqrt(((own - centre) ** 2).sum(1))
        node = Node(low, high, centre, float(far.max()), float(np.sqrt(centre @ centre)))
        if high - low <= LEAF or node.radius == 0:
            return node
        # Points farthest from all centres so far become centres until every ball is small enough.
        nearest, owner, centres = np.full(len(own), np.inf), np.zeros(len(own), int), 0
        pick = int(far.argmax())
        while centres == 0 or nearest.max() > node.radius / SHRINK and centres < max(2, len(own) // LEAF):
            away = np.sqrt(((own - own[pick]) ** 2).sum(1))
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], centres
            centres += 1
            pick = int(nearest.argmax())
        if len(np.unique(owner)) == 1:
            return node
        order[low:high] = order[low:high][np.argsort(owner, kind="stable")]
        at = low
        for size in np.bincount(owner):
            if size:
                node.children.append(build(at, at + int(size)))
                at += int(size)
        return node

    return order, build(0, len(points))


def top_matches(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> list[list]:
    """(query's place, id, score) of each query's ``k`` best other points; ties go to the smaller id."""
    exact = max(np.abs(queries).max(initial=0), np.abs(data).max(initial=0)) < 1 << 22
    kind = np.float64 if exact else np.int64  # sums of small integers are exact in either; floats multiply faster
    q_order, q_root = cover_tree(queries.astype(float))
    d_order, d_root = cover_tree(data.astype(float))
    q, d, q_ids, d_ids = queries[q_order].astype(kind), data[d_order].astype(kind), query_ids[q_order], ids[d_order]
    best = np.full((len(q), k), np.iinfo(np.int64).min)
    found = np.full((len(q), k), np.iinfo(np.int64).max)

    def bound(a: Node, b: Node) -> float:
        top = a.centre @ b.centre + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return float(top + abs(top) * 1e-9 + 1e-6)

    def compare(rows: slice, near: slice) -> None:
        scores = (q[rows] @ d[near].T).astype(np.int64)
        other = np.broadcast_to(d_ids[near], scores.shape)
        scores = np.where(q_ids[rows, None] == other, np.iinfo(np.int64).min, scores)
        scores, other = np.hstack((best[rows], scores)), np.hstack((found[rows], other))
        order = np.lexsort((other, ~scores), axis=1)[:, :k]  # ~ turns the order around without overflow
        best[rows], found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(other, order, 1)

    stack = [(bound(q_root, d_root), q_root, d_root)]
    while stack:
        most, a, b = stack.pop()
        if most < best[a.low:a.high, -1].min():
            continue
        if not a.children and not b.children:
            # Equal points stay in one leaf however many they are, so leaves are compared part by part.
            for i, j in product(range(a.low, a.high, PART), range(b.low, b.high, PART)):
                compare(slice(i, min(i + PART, a.high)), slice(j, min(j + PART, b.high)))
            continue
        pairs = ([(c, b) for c in a.children] if a.children and (not b.children or a.radius > b.radius)
                 else [(a, c) for c in b.children])
        stack += sorted(((bound(*p), *p) for p in pairs), key=lambda x: x[0])
    rows, ranks = np.nonzero(best > np.iinfo(np.int64).min)
    return [q_order[rows], found[rows, ranks], best[rows, ranks]]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = 4096, data_block: int = 16384) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` (long) and ``vec`` (array of long; shorter vectors count as
    padded with zeros).  A row is no match for a query with its own id.  Returns
    ``query_id``, ``rank`` (int, from 1), ``vec_id``, ``score``; ties go to the smaller id.
    Repeated rows are separate matches; a query repeated with the same vector is
    answered once, with another vector once more.
    """
    asked = queries.withColumn("query", F.xxhash64("vec_id", "vec")).dropDuplicates(["query"])
    n_queries, n_data = asked.count(), vectors.count()
    across, down = -(-n_queries // query_block) or 1, -(-n_data // data_block) or 1

    def deal(df: DataFrame, own: str, n_own: int, other: str, n_other: int, key) -> DataFrame:
        return (df.withColumn(own, F.pmod(key, F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    grid = (deal(asked, "qb", across, "db", down, F.xxhash64("query")).select("qb", "db", "query", "vec_id", "vec")
            .unionByName(deal(vectors, "db", down, "qb", across, F.xxhash64("vec_id", "vec"))
                         .select("qb", "db", F.lit(None).cast("long").alias("query"), "vec_id", "vec")))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["query"].notna().to_numpy()
        width = rows["vec"].map(len).max()
        points = np.zeros((len(rows), width), np.int64)
        for i, v in enumerate(rows["vec"]):
            points[i, :len(v)] = v
        ids = rows["vec_id"].to_numpy(np.int64)
        if not own.any() or own.all():
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        place, match, score = top_matches(points[own], ids[own], points[~own], ids[~own], k)
        return pd.DataFrame({"query": rows["query"][own].to_numpy()[place], "query_id": ids[own][place],
                             "vec_id": match, "score": score})

    # Keys of queries go as text: pandas would turn longs beside nulls into floats.
    grid = grid.withColumn("query", F.col("query").cast("string"))
    best = grid.groupBy("qb", "db").applyInPandas(block, "query string, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256,
              also: tuple[str | Column, ...] = ()) -> DataFrame:
    """``vec_id``, ``vec`` with every component x as floor(``scale`` * x), and the columns in ``also``.

    Rows with a null id or vector, or a null or non-finite component, are left out.
    """
    double = F.col(vector_col).cast("array<double>")
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(double, lambda x: F.floor(x * scale).cast("long")).alias("vec"), *also))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings of ``root`` for every one whose id divides by 50."""
    vectors = quantized(spark.read.parquet(f"{root}/embeddings.parquet"))
    return search(vectors, vectors.where("vec_id % 50 = 0"))

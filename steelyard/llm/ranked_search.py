"""Ranks all documents for many queries at once, adding up what the queries share only once.

Queries often hold the same terms.  Term sets that several queries share are mined
first: the pair of terms found together in the most queries becomes a node of
its own, and so on, which gives a graph of sums that ends in the queries.  For
every slice of documents each node's partial scores are computed once, from its
two parts, and every query above it reuses them.

Documents are read twice as small posting rows and never compared with each
other; each task keeps only the best ``k`` documents of a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.llm.storage import keep
from steelyard.llm.terms import Terms, slices

CELLS = 1 << 23  # partial scores held at a time, 8 bytes each
WIDEST = 96  # a query's most shared nodes that are paired while mining; more would cost time, and change no score


@dataclass
class SharedSums:
    """Queries as sums over nodes: terms come first, then each level's pairs of earlier nodes."""

    levels: list[np.ndarray]  # per level an array of (left, right) nodes
    queries: list[np.ndarray]  # each query's nodes
    size: int  # nodes in all


def share_sums(queries: list[np.ndarray], n_terms: int) -> SharedSums:
    """Mine node pairs that two or more ``queries`` (arrays of distinct terms) share, most shared first."""
    queries, size, levels = [np.asarray(q, np.int64) for q in queries], n_terms, []
    while True:
        spread = np.bincount(np.concatenate(queries), minlength=size) if queries else np.zeros(size, int)
        pairs = []
        for q in queries:
            q = q[spread[q] > 1]
            q = np.sort(q[np.argsort(-spread[q], kind="stable")[:WIDEST]])
            left, right = np.triu_indices(len(q), 1)
            pairs.append(q[left] * size + q[right])
        pair, count = np.unique(np.concatenate(pairs) if pairs else np.zeros(0, np.int64), return_counts=True)
        pair, count = pair[count > 1], count[count > 1]
        chosen, partner = [], {}
        for p in pair[np.argsort(-count, kind="stable")].tolist():
            a, b = divmod(p, size)
            if a not in partner and b not in partner:
                partner[a], partner[b] = b, a
                chosen.append((a, b))
        if not chosen:
            return SharedSums(levels, queries, size)
        levels.append(np.array(chosen))
        node = {a: size + i for i, (a, _) in enumerate(chosen)}
        for i, q in enumerate(queries):
            held = set(q.tolist())
            merged = [a for a in held if a in node and partner[a] in held]
            held -= {x for a in merged for x in (a, partner[a])}
            queries[i] = np.array(sorted(held | {node[a] for a in merged}), np.int64)
        size += len(chosen)


def _postings(vocabulary: np.ndarray):
    """Each document's number of terms, and how often it holds each term of the sorted ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, terms in (x for batch in batches for x in slices(batch, 1)):
            sizes = np.diff(terms.offsets)
            row = np.repeat(np.arange(len(sizes)), sizes)
            term = np.searchsorted(vocabulary, terms.values)
            known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == terms.values)
            cell, times = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
            ends = np.searchsorted(cell, np.arange(len(sizes) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((cell % len(vocabulary)).astype(np.int32), times)]
            out = pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *lists], ["doc_id", "n", "terms", "times"])
            yield out.filter(pa.array(sizes > 0))
    return run


def _holders(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    rows = postings.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[rows["term"].to_numpy()] = rows["docs"].to_numpy()
    return out


class _Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)  # a score must reach the kth best, and be above zero
        self.rows = [np.zeros(0, np.int64)] * 4  # query, score, whether the id is null, id

    def add(self, scores: np.ndarray, unnamed: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        new = (query, scores[query, doc], unnamed[doc], ids[doc])
        query, score, none, doc = (np.concatenate(x) for x in zip(self.rows, new))
        order = np.lexsort((doc, none, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.rows = [query[rank < self.k], score[kept], none[kept], doc[kept]]
        full = rank == self.k - 1
        self.least[query[full]] = score[order[full]]


def _score(plan: SharedSums, weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """Over posting rows: each query's ``k`` best documents of the task."""
    asked = np.flatnonzero([len(q) > 0 for q in plan.queries])
    nodes = np.concatenate([plan.queries[i] for i in asked]) if len(asked) else np.zeros(0, np.int64)
    cuts = np.cumsum([0, *(len(plan.queries[i]) for i in asked)])[:-1]
    step = max(16, CELLS // (plan.size + len(nodes) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(asked), k)
        for batch in batches if len(asked) else ():
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part.column(0)
                ends = np.concatenate(([0], np.cumsum(pc.list_value_length(part.column(2)).to_numpy())))
                doc = np.repeat(np.arange(len(ids)), np.diff(ends))
                term, times = (part.column(i).flatten().to_numpy() for i in (2, 3))
                length = np.array([10 + 90 * n * n_docs // n_words for n in part.column(1).to_pylist()], np.int64)
                sums = np.zeros((plan.size, len(ids)), np.int64)
                sums[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                filled = len(weights)
                for level in plan.levels:
                    np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[filled:filled + len(level)])
                    filled += len(level)
                best.add(np.add.reduceat(sums[nodes], cuts, axis=0), ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64),
                         ids.fill_null(0).to_numpy())
        query, score, unnamed, doc = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(doc, mask=unnamed.astype(bool)), pa.array(score)],
                                         ["query", "doc_id", "score"])
    return run


def _query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All distinct terms in order of their hashes, and each text's own as places in that order."""
    terms = Terms(pa.array(texts, pa.string()))
    vocabulary, place = np.unique(terms.values, return_inverse=True)
    return vocabulary, [np.unique(place[a:b]) for a, b in zip(terms.offsets[:-1], terms.offsets[1:])]


def _rank_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    rows = asked.toArrow()
    shape = f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    vocabulary, queries = _query_terms(rows["text"].to_pylist())
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], shape)
    postings = keep(docs.mapInArrow(_postings(vocabulary), "doc_id long, n long, terms array<int>, times array<long>"))
    n_docs, n_words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = _holders(postings, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    plan = share_sums([q[holders[q] > 0] for q in queries], len(vocabulary))
    best = postings.mapInArrow(_score(plan, weights, n_docs, n_words, k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = rows["item_id"].combine_chunks()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([ids.take(batch.column(0)), *batch.columns[1:]], ["item_id", "rank", "doc_id", "score"])

    return ranked.select("query", "rank", "doc_id", "score").mapInArrow(name, shape)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above zero for the text of each item.

    Terms are runs of letters and digits; A-Z count as a-z.  A document's score is
    the sum over the item's distinct terms of a weight, which falls with the number
    of documents that hold the term, times a share that grows with its occurrences
    and shrinks with the document's length.  Scores are whole numbers, so they don't
    depend on the order of adding.  Returns ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``; ties go to the smaller id, null ids last.  Every row with a term is a
    document of its own, repeated rows too.  Items without terms get no rows; repeated
    items are answered once, and different texts under one id are ranked apart.
    Items are answered in blocks of about ``block``, each with its own pass over all documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = keep(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct())
    blocks = -(-asked.count() // block) or 1
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = None
    for i in range(blocks):
        ranked = _rank_block(texts, asked.where(own == i), k)
        out = out.unionByName(ranked) if out else ranked
    return out


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of ``root`` for every ``benchmark`` item."""
    return rank_documents(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))

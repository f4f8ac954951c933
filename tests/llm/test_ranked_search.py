"""Ranked search against scoring every document for every item; the texts of small cases are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from steelyard.llm.ranked_search import benchmark_ranking, rank_documents, share_sums
from tests.conftest import sf_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(CAPITALS) for t in TERM.findall(text or "")]


def brute(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for doc, c in counted:
            m = 100 - 90 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, r + 1, d, -s) for r, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out, key=repr)


def ranked(spark, docs, items, **options):
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id string, text string"), **options)
    return sorted(map(tuple, got.collect()), key=repr)


def test_shared_sums_give_each_query_its_terms_once():
    rng = np.random.default_rng(2)
    queries = [rng.choice(60, rng.integers(0, 30), replace=False) for _ in range(40)] + [np.arange(60)] * 2
    plan = share_sums(queries, 60)
    held = [Counter({t: 1}) for t in range(60)]
    for level in plan.levels:
        held += [held[a] + held[b] for a, b in level]
    assert len(held) == plan.size > 60
    for q, nodes in zip(queries, plan.queries):
        assert sum((held[n] for n in nodes), Counter()) == Counter(q.tolist())
    assert sum(map(len, plan.queries)) + plan.size - 60 < sum(map(len, queries))


def test_random_texts_ties_and_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "b", "cc", "dé", "7", "É", "zz", "ß", "x1"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n"]) for _ in range(n))

    docs = [(i, text(rng.randint(0, 25))) for i in range(120)]
    docs += [(3, "a b"), (3, "a b"), (5, None), (None, "zz zz"), (None, "7"), (200, ""), (201, "..."), (202, "cc " * 9000)]
    items = [(str(i), text(rng.randint(1, 9))) for i in range(20)]
    items += [("x", None), ("y", ""), ("z", "unheard"), ("w", "a a unheard"), ("w", "a a unheard"), (None, "zz")]
    assert ranked(spark, docs, items) == brute(docs, items)
    assert ranked(spark, docs, items, k=3, block=5) == brute(docs, items, 3)


def test_empty_tables(spark):
    assert ranked(spark, [], [("1", "a b")]) == []
    assert ranked(spark, [(1, "a b")], []) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_over_the_tables(spark, folder):
    docs, items = (list(map(tuple, spark.read.parquet(f"{sf_dir(folder)}/{t}.parquet").select(c, "text").collect()))
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_ranking(spark, sf_dir(folder)).collect()), key=repr) == brute(docs, items)

"""Winnowed test passages against comparing every window; the texts of small cases are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from steelyard.llm.decontaminate import contamination_digest, find_test_passages
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def brute(docs, items, width=10):
    known = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            known.setdefault(tuple(w[i:i + width]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in known:
                    hit |= set(range(i, i + size))
                    found |= known[tuple(w[i:i + size])]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=repr)


def found(spark, docs, items, **options):
    got = find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    for r in got:
        assert r.n_hit == sum(s.end - s.start for s in r.spans)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr)


def test_random_texts_odd_rows_and_short_items(spark):
    rng = random.Random(5)

    def text(n, letters="ab"):
        return "".join(rng.choice(letters) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    items = [(i, text(rng.randint(4, 14))) for i in range(30)]
    items += [(40, "Ünï 9 x"), (41, "x"), (42, None), (43, " .!"), (None, "p q r s"), (44, "zz yy"), (44, "yy zz"), (45, "zz yy")]
    docs = [(i, text(rng.randint(0, 60), "abcx")) for i in range(60)]
    docs += [(7, "zz-YY zz"), (7, "zz-YY zz"), (None, "p q r s t"), (70, None), (71, ""), (72, "Ünï 9 X ünï"), (73, "xx" * 5000)]
    assert found(spark, docs, items) == brute(docs, items)
    assert found(spark, docs, items, width=4, gram=2) == brute(docs, items, 4)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digest_over_the_tables(spark, folder):
    docs, items = (spark.read.parquet(f"{sf_dir(folder)}/{t}.parquet").select(c, "text").collect()
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(d, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0) for d, n, hit, ids in brute(docs, items)]
    assert sorted(map(tuple, contamination_digest(spark, sf_dir(folder)).collect())) == sorted(want)
    assert any(w[-1] for w in want)

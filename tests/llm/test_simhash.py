"""SimHash components against all-pairs comparison, and the pigeonhole plan against random pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from steelyard.llm.components import components
from steelyard.llm.simhash import allocate, fingerprint, near_duplicates, near_fingerprints, plan_partitions


def roots_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The quick  brown\tFOX é jumps the quick brown"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint(" \n") == fingerprint(None) == 0
    assert fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("a b"))).first()[0]
    assert fingerprint("a b") == spark_hash % (1 << 64)


@pytest.mark.parametrize("crowd", [4096, 3])
def test_components_match_all_pairs(spark, crowd):
    rnd = random.Random(crowd)
    values = []
    for _ in range(12):
        value = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 12)):  # chains of copies that drift apart bit by bit
            values.append(value)
            for _ in range(rnd.randint(1, 4)):
                value ^= 1 << rnd.randrange(64)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    linked = [(a, b) for a, x in zip(signed, values) for b, y in zip(signed, values) if a < b and (x ^ y).bit_count() <= 3]
    expected = roots_of(signed, linked)
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = {r.node: r.component for r in components(near_fingerprints(fps, 3, crowd)).collect()}
    assert {n: found.get(n, n) for n in signed} == expected


def test_thresholds_cover_every_close_pair(spark):
    fps = spark.range(2000).select(F.xxhash64("id").alias("fp"))
    for tau in (1, 3, 5):
        plan = plan_partitions(fps, tau)
        assert sum(t + 1 for _, t in plan) == tau + 1
        bits = [b for part, _ in plan for b in part]
        assert len(bits) == len(set(bits))
    groups = [list(range(i, i + 8)) for i in range(0, 64, 8)]
    few, many = (allocate(groups, np.full((8, 256), 1 / 256), n, 3) for n in (1e3, 1e11))
    assert max(len(p) for p, _ in many) > 16 >= min(len(p) for p, _ in few)


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(9, text, "a", 1), (4, text.upper(), "b", 2), (7, None, "c", 3), (5, "", None, 4), (2, "alone here", "", 5),
            (9, text, "a", 1), (None, text, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component int")
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(9, 4), (4, 4), (7, 5), (5, 5), (2, 2), (None, 4)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_slices():
    """Slices of any size give the fingerprint of the whole, and their memory stays small (made-up words)."""
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(400_000)) + "\n"
    tracemalloc.start()
    whole = fingerprint(text)
    assert tracemalloc.get_traced_memory()[1] < 150 << 20
    tracemalloc.stop()
    words = text.lower().split()
    votes = sum(np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) >> b & 1 for b in range(64)])
                for i in range(0, 3000))
    short = fingerprint(" ".join(words[:3002]))
    assert short == sum(1 << b for b in range(64) if 2 * votes[b] > 3000) and whole != short

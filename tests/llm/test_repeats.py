"""Repeated passages and bytes against brute-force scans of small corpora."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from steelyard.llm.byte_repeats import radix_groups, remove_repeated_bytes
from steelyard.llm.passages import remove_copied_passages
from steelyard.llm.repeats import CROWDED, TAG_BITS, Windows, _fetch_pieces, remove_repeats

SCHEMA = "doc_id long, text string, row string, tag int, parts string"


def corpus(seed: int, n: int = 60) -> list[tuple]:
    """Made-up documents that copy stretches of each other, with odd rows between."""
    rnd = random.Random(seed)
    vocabulary = ["ab", "b", "ça", "dd,", "e", "ff"]
    texts: list[str | None] = []
    for _ in range(n):
        words = []
        for _ in range(rnd.randint(0, 6)):
            past = [t.split() for t in texts if t]
            if past and rnd.random() < 0.6:
                source = rnd.choice(past)
                at = rnd.randrange(len(source) + 1)
                words += source[at:at + rnd.randint(1, 30)]
            else:
                words += [rnd.choice(vocabulary) for _ in range(rnd.randint(1, 25))]
        texts.append(rnd.choice(["  ", " ", "\n", "\t"]).join(words))
    texts += [None, "", " \n ", "a" * 300, "a " * 200, texts[3], texts[3]]
    ids = rnd.sample(range(1000), len(texts))
    return [(i, t, "x", 1, None) for i, t in zip(ids, texts)]


def brute(rows, width, words, inside):
    seen, expected = {}, {}
    docs = sorted((i, (t or "").encode().split() if words else (t or "").encode()) for i, t, *_ in rows)
    for i, tokens in docs:
        gone = np.zeros(len(tokens), bool)
        mine = set()
        for p in range(len(tokens) - width + 1):
            key = tuple(tokens[p:p + width])
            if key in seen or inside and key in mine:
                gone[p:p + width] = True
            mine.add(key)
        seen.update(dict.fromkeys(mine))
        kept = (b" ".join(w for w, g in zip(tokens, gone) if not g) if words
                else bytes(b for b, g in zip(tokens, gone) if not g))
        runs = int(np.sum(gone & ~np.concatenate(([False], gone[:-1])))) if len(gone) else 0
        expected[i] = (len(tokens), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return expected


def got(df):
    rows = df.select("doc_id", "n_tokens", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_copied_passages_match_brute_force(spark, seed):
    rows = corpus(seed)
    out = got(remove_copied_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), min_words=8))
    assert out == brute(rows, 8, True, False)


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_bytes_match_brute_force(spark, seed):
    rows = corpus(seed)
    out = got(remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), depth=20))
    assert out == brute(rows, 20, False, True)


@pytest.mark.parametrize("words,inside", [(True, False), (False, True)])
def test_crowded_anchors_give_the_same_result(spark, words, inside):
    """A passage that most documents hold between different words, with a limit of two blocks an anchor."""
    rnd = random.Random(9)
    common = " ".join(f"c{i}" for i in range(14))
    rows = [(i, " ".join([f"{rnd.random()}", rnd.choice("xyz"), common, rnd.choice("xyz"), f"{rnd.random()}"]), "", 0, "")
            for i in range(200)]
    width = 12 if words else 30
    from steelyard.llm.passages import factor_ends
    rule = Windows(width=width, gram=4 if words else 10, words=words, inside=inside, crowd=2)
    out = got(remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), rule,
                             factor_ends if words else radix_groups))
    assert out == brute(rows, width, words, inside)


def test_repeated_rows_count_once_and_null_ids_stay_whole(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "", 0, ""), (1, text, "", 0, ""), (None, text, "", 0, ""), (2, text, "", 0, "")]
    out = remove_copied_passages(spark.createDataFrame(rows, SCHEMA), min_words=5)
    removed = sorted((r.doc_id or -1, r.n_removed) for r in out.collect())
    assert removed == [(-1, 0), (1, 0), (1, 0), (2, 10)]
    assert remove_copied_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_groups_order_windows_by_their_bytes():
    data = np.frombuffer(b"abcdefghijkXabcdefghijkYabcdefghijk", np.uint8)
    starts = np.array([0, 12, 24, 1, 13])
    order, new = radix_groups(data, starts, np.zeros(5, int), 11)
    groups, current = [], []
    for i, n in zip(order.tolist(), new.tolist()):
        if n:
            groups.append(current := [])
        current.append(i)
    assert [0, 1, 2] in groups


@pytest.mark.parametrize("inside", [True, False])
def test_copies_of_a_crowded_window_travel_without_text(inside):
    """A thousand documents share five windows: one text each is sent, and one run for every other document."""
    rule = Windows(width=4, gram=2, words=True, inside=inside)
    part = [{"start": 1, "n": 5, "anchor": 7, "kind": CROWDED}]
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "tag": 3, "body": f"w{i} a b c d e f g h", "parts": part}
                                        for i in range(999, -1, -1)])
    (out,) = _fetch_pieces(rule)(iter([batch]))
    rows = out.to_pylist()
    assert [(r["doc_id"], r["at"] >> TAG_BITS, r["body"]) for r in rows if r["body"]] == [
        (0, k + 1, " ".join("abcdefgh"[k:k + 4]).encode()) for k in range(5)]
    assert sorted((r["doc_id"], r["at"], r["n"]) for r in rows if not r["body"]) == [
        (i, 1 << TAG_BITS | 3, 5) for i in range(1, 1000)]

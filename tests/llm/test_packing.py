"""Packed sequences hold every token of every document once, in order, with little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from steelyard.llm import hashing, tokens
from steelyard.llm.packing import END, pack_documents, step_groups


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def made_up(n: int) -> list[tuple]:
    """Made-up texts from empty to several windows long."""
    rnd = random.Random(n)
    syllables = ["th", "ing", "é", "Ou", "an", ".", "!!", "9", "ß"]
    texts = [" ".join("".join(rnd.choices(syllables, k=3)) for _ in range(int(10 ** rnd.uniform(0, 3.3)))) for _ in range(n)]
    return [(i, t, 5) for i, t in enumerate([*texts, None, "", " \n", texts[0]])] + [(0, texts[0], 5), (None, "x", 1)]


def test_every_token_lies_in_one_piece(spark, tokenizer):
    docs = made_up(150)
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, length int").repartition(3)).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_size))
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
    for doc_id in {d[0] for d in docs}:
        texts = [d[1] or "" for d in docs if d[0] == doc_id]
        ids = [*tokenizer.encode(texts[0], add_special_tokens=False).ids, END]
        got = sorted(documents[doc_id])
        assert sum(len(p[1]) for p in got) == len(ids) * len(texts)
        assert all(p[1] == ids[p[0]:p[0] + len(p[1])] and p[2] == len(ids) for p in got)
    total = padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length, size in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size <= 4096
        total += at
        padding += 0 if at & (at - 1) == 0 else 4096 - at
    assert padding <= 3 * 4096


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_step_groups_even_out_cost():
    windows = [(1024, [(0, 0, n)]) for n in (1000, 900, 800, 700, 600, 500, 400, 300)]
    groups = step_groups(windows, 4096)
    assert sorted(np.bincount(groups).tolist()) == [4, 4]
    costs = np.bincount(groups, weights=[w[0][2] ** 2 for _, w in windows])
    assert max(costs) < 1.1 * min(costs)


def test_word_memory_equals_the_tokenizer(tokenizer, monkeypatch):
    """Odd words, in slices far smaller than the text, with a memory of a few stems."""
    monkeypatch.setattr(tokens, "SLICE", 64)
    monkeypatch.setattr(hashing, "STEP", 16)
    texts = ["It's a Test!! don't we'll... <|endoftext|> x123 ΑΣ. É́ a b z\u0085q 'S", "", None, "İstanbul ŠŠ$$$ " * 20,
             *(d[1] for d in made_up(20))]
    words = tokens.WordIds(tokens.definition(), limit=5)
    got = [ids[a:b].tolist() for ids, o in words.encode(pa.array(texts)) for a, b in zip(o[:-1], o[1:])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]

"""The corpus pipeline end to end on a small corpus with planted copies, junk and shared passages."""

from __future__ import annotations

import random

import corpus_pipeline
from steelyard.llm.storage import keep


def prose(rnd: random.Random, sentences: int) -> str:
    """Made-up sentences."""
    return " ".join(" ".join("".join(rnd.choices("abcdefghijklmnop", k=5)) for _ in range(9)).capitalize() + "."
                    for _ in range(sentences))


def test_stages_take_effect(spark):
    rnd = random.Random(4)
    shared, copied = prose(rnd, 8), prose(rnd, 40)
    texts = {i: prose(rnd, 12) for i in range(5)} | {
        5: copied, 6: copied, 7: copied + " End.", 8: prose(rnd, 12) + "\n" + shared, 9: shared + "\n" + prose(rnd, 12),
        10: "buy### now$$$ " * 60, 11: None}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = keep(stage(spark, docs, ""))
        assert out.columns == docs.columns
        docs = out
        seen.append({r.doc_id: r.text for r in out.collect()})
    assert set(seen[0]) == set(range(10))
    assert set(seen[1]) == set(range(10)) - {6, 7}
    assert seen[2][8].split() == texts[8].split()
    assert seen[2][9].split() == texts[9].split("\n")[1].split()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == set(seen[2])


def test_null_ids_and_repeated_rows(spark):
    rnd = random.Random(8)
    a, b, c, d, e = (prose(rnd, 12) for _ in range(5))
    rows = [(None, a), (None, b), (3, c), (3, c), (3, d), (None, e), (9, e), (7, e)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, None), (b, None), (c, 3), (d, 3), (e, 7)])
    cut = corpus_pipeline.cut_copied_passages(spark, keep(kept), "")
    assert sorted(r.text for r in cut.collect()) == sorted([a, b, c, d, e])
    assert {r.doc_id for r in corpus_pipeline.pack(spark, keep(cut), "").collect()} == {None, 3, 7}

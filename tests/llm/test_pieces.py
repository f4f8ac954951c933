"""Piece encoding against the model's own library, and exact round trips."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from steelyard.llm.pieces import SPACE, Pieces, decode_ids, encode_texts, model_file
from tests.conftest import sf_dir


def test_random_texts_get_the_models_own_ids():
    coder, model = Pieces(model_file()), sentencepiece.SentencePieceProcessor(model_proto=model_file())
    rng = random.Random(2)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60)))
             for letters in ("ab ", "the rain in spain ", "aeiou\n\t  ", "\u00e9\u2460\U0001f600x ", " ", "0123 ,.;()", "\u4e00\u4e8c\u4e09") for _ in range(300)]
    assert [list(memoryview(coder.encode(t)).cast("i")) for t in texts] == model.encode(texts)
    long = "".join(rng.choice("abcdeu") for _ in range(200_000))
    assert list(memoryview(coder.encode(long)).cast("i")) == model.encode(long)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_get_the_models_own_ids(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file())
    rows = encode_texts(spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").where("text is not null")).select("row.text", "ids").collect()
    assert [r.ids for r in rows] == model.encode([r.text for r in rows])


def test_round_trip_of_odd_texts(spark):
    texts = ["", " ", "  a  b ", "line\n\ttab", f"a{SPACE}b {SPACE}", "é ①ﬁ 😀", "x" * 5000, None, "<s> </s> <0x41>", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, ids string")
    encoded = encode_texts(docs)
    out = decode_ids(encoded).select("row.row.id", "row.row.text", "row.ids", "decoded").collect()
    assert [(r.text, r.decoded) for r in out] == [(t, t) for t in texts]
    assert out[0].ids == [] and out[7].ids is None
    assert encode_texts(docs.limit(0)).count() == 0

"""Rotated dialogues on made-up turns, and against SQL over the test tables."""

from __future__ import annotations

import pytest

from steelyard.llm.perspectives import CONVERSATION_PERSPECTIVES_SQL, conversation_perspectives, rotate_perspectives
from tests.conftest import sf_dir


def test_every_speaker_takes_the_assistants_place(spark):
    # Turns made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, None, None), (None, 0, "eve", "?")]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert len(out) == 4 * 3 + 1
    ann = sorted((r for r in out if r.perspective == "ann"), key=lambda r: r.turn)
    assert "".join(r.rendered for r in ann) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [r.rendered[r.train_from:r.train_to] for r in ann] == ["", "Hi<|im_end|>", "", ""]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_perspectives_match_sql(spark, folder):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW conversations AS SELECT * FROM read_parquet('{sf_dir(folder)}/conversations.parquet')")
    expected = con.execute(CONVERSATION_PERSPECTIVES_SQL).fetchall()
    got = [tuple(r) for r in conversation_perspectives(spark, sf_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

"""Line rules, document counts and verdicts on small texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from steelyard.llm.line_quality import clean_lines, failed_rule, judge

PROSE = "The mill shipped twelve lots of bar to the yard before the rains came, and the clerk wrote each one down."


@pytest.mark.parametrize("line,rule", [
    (PROSE, None),
    ("Home | About | Contact | Prices", "navigation"),
    ("buy$$$ now### cheap*** bars", "symbols"),
    ("BUY!! NOW!! CHEAP!! BARS!!", "shouting"),
    ("All rights reserved.", "boilerplate"),
    ("This site uses cookies to count its visitors.", "boilerplate"),
    ("Please enable JavaScript to see the prices of all bars.", "boilerplate"),
    ("Sign in to see the prices of all bars.", "boilerplate"),
    ("Copyright ©2024 by the mill and its many owners.", "boilerplate"),
    ("Read our privacy policy and the terms of use before you order.", "boilerplate"),
    ("Visitors of the yard and the mill can click here for the map of all roads", "boilerplate"),
    ("They changed the design in March.", None),
    ("The catalog in the office lists every bar.", None),
    ("The clerks log in before the first truck arrives.", None),
    ("She baked a cookie for each driver, and the cookies were gone by noon.", None),
    ("They changed the design in March and the catalog in April without telling any dealer", None),
    ("Our latest prices", "punctuation"),
    ("“Is it here?”", None),
])
def test_line_rules(line, rule):
    assert failed_rule(line) == rule


def test_counts_match_plain_definitions():
    text = f"{PROSE}\nhome | ab#\n{PROSE}\n \n \nç ü x ç ü x"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    n, chars, symbols, lines, again, base_failed, kept, *_ = judge(text)
    assert (n, chars, symbols, lines, again) == (len(words), sum(map(len, words)), 2, 1, len(covered))
    assert base_failed and not kept


def test_verdicts_and_odd_rows(spark):
    words = iter(range(1000))
    prose = "\n".join(" ".join(f"w{next(words)}" for _ in range(15)) + "." for _ in range(6))
    menu = "\n".join(f"Part{i} | Price{i} | Order{i} | Help{i} | News{i} | Map{i}" for i in range(20))
    rows = [(1, prose + "\nHome | About | Contact", "x"), (2, prose + "\n" + menu, "x"), (3, None, None), (4, "", "x"), (1, prose, "x")]
    out = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert [r.kept for r in out] == [True, False, False, False, True]
    assert out[0].clean_text == prose and out[1].clean_text == prose and out[2].clean_text == ""
    assert out[0].row.kept == "x"
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0

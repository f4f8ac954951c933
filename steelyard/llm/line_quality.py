"""Line-first quality rules: judge every line, drop the bad ones, then reject documents that lost too much.

Web text mixes prose with menus, notices and broken markup, often within one
document.  Judging lines first saves the prose of a mixed document, and the
share of text lost is itself the measure of how bad the document was.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that end a sentence, with closing quotes and brackets that may follow.
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*$")
#: A word with repeated exclamation or question marks.
SHOUT = re.compile(r"[!?]{2,}")
SEPARATORS = frozenset("| / > » · • - – — :: >>".split())
#: Phrases of notices that sites put on every page, in lower case.
NOTICES = ("all rights reserved", "cookie", "javascript", "privacy policy", "terms of use", "terms of service",
           "sign in", "log in", "subscribe to", "licensed under", "copyright ©", "click here", "read more")
#: A notice phrase as whole words, also in the plural.
NOTICE = re.compile(rf"(?<!\w)({'|'.join(NOTICES)})(?:(?<=©)|s?(?!\w))")
#: What notices say besides their phrase: they speak of the site or to its visitor, or open with a request.
ADDRESS = re.compile(r"©|\b(?:(?:this|our) (?:site|website|page)|your (?:browser|account|experience|settings|consent)|you agree|we use|"
                     r"by (?:continuing|using)|please enable)\b|^\W*(?:click here|subscribe to|(?:sign|log) in (?:to|or|with|for))\b")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words.

    long_line: from so many words on a line may end without a sentence mark;
    separators, symbols, shouts: share of words that are separators, hold two or
    more symbols or repeated exclamation marks; notice_words: a line of at most
    so many words can be a notice (see ``is_notice``); lost: share of a
    document's words that may fail; min_words and repeats: documents below the
    first, or with a larger share of words in repeated three-word windows, fail
    before their lines are read.
    """

    long_line: int = 12
    separators: float = 0.15
    symbols: float = 0.2
    shouts: float = 0.2
    notice_words: int = 25
    lost: float = 0.3
    min_words: int = 50
    repeats: float = 0.5


def is_notice(line: str) -> bool:
    """Whether a line holds a notice phrase and, if it is a full sentence, a second sign of a notice.

    Such a sign is another phrase, an address to the site's visitor, or that phrases make up most of the sentence.
    """
    line = line.lower()
    if not any(p in line for p in NOTICES):
        return False
    found = NOTICE.findall(line)
    return bool(found) and (not SENTENCE_END.search(line.rstrip()) or len(set(found)) > 1 or bool(ADDRESS.search(line))
                            or 2 * sum(len(p.split()) for p in found) > len(line.split()))


def failed_rule(line: str, rules: LineRules = LineRules()) -> str | None:
    """The first rule a line breaks: ``navigation``, ``symbols``, ``shouting``, ``boilerplate`` or ``punctuation``."""
    words = line.split()
    n = len(words)
    if sum(w in SEPARATORS for w in words) > rules.separators * n:
        return "navigation"
    if any(s in line for s in SYMBOLS) and sum(sum(map(w.count, SYMBOLS)) > 1 for w in words) > rules.symbols * n:
        return "symbols"
    if n > 1 and ("!!" in line or "??" in line) and len(SHOUT.findall(line)) > rules.shouts * n:
        return "shouting"
    if n <= rules.notice_words and is_notice(line):
        return "boilerplate"
    if n < rules.long_line and not SENTENCE_END.search(line.rstrip()):
        return "punctuation"
    return None


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a ``window``-word stretch that the text holds twice or more."""
    stretches = list(zip(*(words[i:] for i in range(window))))
    if len(set(stretches)) == len(stretches):
        return 0
    found, total, covered = Counter(stretches), 0, 0
    for i, s in enumerate(stretches):
        if found[s] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def judge(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """Counts, verdicts and the cleaned text of one document, in the order of ``MEASURES``."""
    text = text or ""
    words = text.encode().split()
    seen, repeated, kept, good = set(), 0, [], 0
    n = len(words)
    for line in text.split("\n"):
        if not line.strip(SPACE):
            kept.append(line)
            continue
        repeated += line in seen
        seen.add(line)
        if failed_rule(line, rules) is None:
            kept.append(line)
            good += len(line.encode().split())
    again = repeated_words(words)
    base_failed = n < rules.min_words or again > rules.repeats * n
    return (n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), repeated, again, base_failed,
            not base_failed and good >= (1 - rules.lost) * n, n - good, "\n".join(kept))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, n_line_words_removed long, clean_text string")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text") -> DataFrame:
    """``row`` (the input's columns) and ``MEASURES`` of every row of ``docs``.

    ``clean_text`` is the text without the lines that fail a rule, also where the
    document is rejected.  Null text has no words and is rejected, like any text
    under ``min_words``.  Nothing depends on other rows, so repeated rows and
    ties get equal results.
    """
    names, kinds = zip(*(m.split() for m in MEASURES.split(", ")))
    arrow = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t.as_py(), rules) for t in batch.column(1)]
            columns = [pa.array(c, arrow[k]) for c, k in zip(zip(*rows), kinds)] if rows else [
                pa.array([], arrow[k]) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", *names])

    return (docs.select(F.struct("*").alias("row"), F.col(text_col).alias("body"))
            .mapInArrow(run, f"row {docs.schema.simpleString()}, {MEASURES}"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict of the line rules for each document of ``root``."""
    out = clean_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return out.select("row.doc_id", *(m.split()[0] for m in MEASURES.split(", ")[:-1]))

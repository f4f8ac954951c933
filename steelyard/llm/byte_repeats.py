"""Removes byte strings that already start earlier in the corpus, by depth-limited radix sorting.

Text positions are ordered as suffixes, most significant digits first, and only
through ``depth`` bytes: positions still equal then are exactly the repeated
windows.  The first digit of a window is its anchoring gram and deals positions
out over the cluster; within a task the digits are the window's bytes, eight at a
time, and a position leaves as soon as no other one shares its digits so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.repeats import Windows, remove_repeats

DIGIT = 8  # bytes sorted in one pass


def radix_groups(values: np.ndarray, starts: np.ndarray, anchor: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order windows by anchor and then by ``depth`` bytes in passes; ties keep their order.

    Returns the order and whether each ordered window opens a group of equal ones.
    """
    n = len(starts)
    group = np.asarray(anchor, np.int64)
    settled, live = [], np.arange(n)
    padded = np.concatenate((values, np.zeros(DIGIT, np.uint8)))
    digits = np.lib.stride_tricks.sliding_window_view(padded, DIGIT) if n else None
    for at in range(0, depth, DIGIT):
        if not len(live):
            break
        at = min(at, depth - DIGIT) if depth >= DIGIT else at  # the last pass overlaps rather than reads past the depth
        digit = np.ascontiguousarray(digits[starts[live] + at]).view(">u8").ravel().astype(np.uint64)
        if depth < DIGIT:
            digit >>= np.uint64(8 * (DIGIT - depth))
        order = np.lexsort((digit, group))
        live, group, digit = live[order], group[order], digit[order]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])))
        group = np.cumsum(new)
        alone = new & np.concatenate((new[1:], [True]))
        settled.append(live[alone])
        live, group = live[~alone], group[~alone]
    new = np.ones(len(live), bool)
    new[1:] = group[1:] != group[:-1]
    alone = np.concatenate(settled) if settled else live[:0]
    return np.concatenate((alone, live)), np.concatenate((np.ones(len(alone), bool), new))


def remove_repeated_bytes(docs: DataFrame, depth: int = 100, gram: int | None = None) -> DataFrame:
    """Drop every UTF-8 byte that lies in a ``depth``-byte string which also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document at a smaller offset;
    overlapping strings count.  Matches never cross documents and are judged on
    the text as given.  Null text is empty; a row with a null id is left whole;
    rows repeated exactly count as one document.
    Returns ``row`` (the input's columns), ``doc_id``, ``kept`` (binary, as a cut
    may split a character), ``n_tokens`` (bytes), ``n_removed``, ``n_spans``.
    """
    rule = Windows(width=depth, gram=gram or max(1, depth * 8 // 25), words=False, inside=True)
    return remove_repeats(docs, rule, radix_groups)


def byte_repeat_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``root``: bytes, bytes removed as repeats of 100 or more, runs removed, digest of the rest."""
    out = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))

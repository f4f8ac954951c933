"""Removes word passages that an earlier document already holds, by matching hashed blocks and windows.

Every document is cut into content-anchored blocks of word windows.  A block that
an earlier document holds too is a copy as a whole, found by its hash.  Where
blocks under one anchor differ, as at the ends of a copy, their windows are
grouped by a rolling hash of their words, so a removal stops exactly where the
copied text stops.  Copies shorter than the window stay.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.hashing import Rolling
from steelyard.llm.repeats import Windows, remove_repeats


def factor_ends(values: np.ndarray, starts: np.ndarray, anchor: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of differing blocks, grouped by their words and earliest first: they show where copies begin and end."""
    if not len(starts):
        return starts, starts.astype(bool)
    words = Rolling(values).fixed(width)[starts]
    order = np.lexsort((words, anchor))
    a, w = anchor[order], words[order]
    return order, np.concatenate(([True], (a[1:] != a[:-1]) | (w[1:] != w[:-1])))


def remove_copied_passages(docs: DataFrame, min_words: int = 50, gram: int | None = None) -> DataFrame:
    """Drop every word that lies in ``min_words`` consecutive words also starting in a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns pass in ``row``.
    Copies inside one document stay.  Words are judged on the text as given, not
    on what earlier removals leave.  Null text has no words; a null id is left
    whole.  Rows repeated exactly count as one document.
    Returns ``row``, ``doc_id``, ``kept`` (binary, words joined by one space),
    ``n_tokens``, ``n_removed``, ``n_spans``.
    """
    rule = Windows(width=min_words, gram=gram or max(1, min_words * 2 // 5), words=True, inside=False)
    return remove_repeats(docs, rule, factor_ends)


def passage_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``root``: words, words removed as copies of 50 or more, and a digest of the rest."""
    out = remove_copied_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed",
                      F.sha2("kept", 256).alias("kept_sha256"), "n_spans")

"""Finds passages of test items in training documents, by winnowed fingerprints.

Of the word grams in every window of ``width`` words, the one with the least hash
is the window's fingerprint.  It depends on the window's own words only, so a
span of ``width`` or more words that a document shares with an item always gives
both a common fingerprint.  Neighbouring windows mostly share theirs, so few are
kept.  Document windows under a test fingerprint are then joined with the items'
windows on fingerprint and text, which extends every hit over exactly the words
that both hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.llm.repeats import Windows, anchored_blocks
from steelyard.llm.storage import keep
from steelyard.llm.terms import Terms, slices

SLOTS = 1 << 24  # bits of the filter that most fingerprints of clean text don't pass; 2 MB at any number of items
PART = 1 << 16  # windows sent on at a time


def _fingerprints(terms: Terms, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word in the row, number of windows and fingerprint of every run of windows that share one."""
    found = anchored_blocks(terms.values, terms.offsets, Windows(width, min(gram, width), words=True, inside=False))
    return tuple(found[:4]) if found else (np.zeros(0, np.int64),) * 4


def _windows(terms: Terms, width: int, runs: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Row, first word, fingerprint and text of every window in ``runs``, some thousands at a time."""
    row, start, n, mark = runs
    ends = np.cumsum(n)
    for at in range(0, int(ends[-1]) if len(ends) else 0, PART):
        each = np.arange(at, min(at + PART, int(ends[-1])))
        run = np.searchsorted(ends, each, "right")
        first = start[run] + each - (ends - n)[run]
        yield row[run], first, mark[run], terms.passages(terms.offsets[row[run]] + first, width)


def item_windows(items: DataFrame, width: int, gram: int, id_col: str, text_col: str) -> DataFrame:
    """``item``, ``width``, ``fingerprint`` and ``passage`` of every item window; a shorter item is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, terms in (x for batch in batches for x in slices(batch, 1)):
            sizes = np.diff(terms.offsets)
            for size in sorted(set(np.minimum(sizes[sizes > 0], width).tolist())):
                runs = _fingerprints(terms, size, gram)
                fits = (sizes[runs[0]] == size) | (size == width)
                for row, _, mark, text in _windows(terms, size, tuple(x[fits] for x in runs)):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(row)), pa.array(np.full(len(row), size, np.int32)), pa.array(mark),
                         pa.array(text, pa.binary())], ["item", "width", "fingerprint", "passage"])

    return items.select(F.col(id_col).cast("string").alias("item"), text_col).mapInArrow(
        run, "item string, width int, fingerprint long, passage binary")


def _filter(windows: DataFrame) -> np.ndarray:
    """One bit per slot that a test fingerprint falls into; at most SLOTS / 64 small rows reach the driver."""
    slot = F.col("fingerprint").bitwiseAND(SLOTS - 1)
    rows = (windows.select(F.shiftright(slot, 3).alias("byte"), F.expr("shiftleft(1, cast(fingerprint & 7 as int))").alias("bit"))
            .groupBy("byte").agg(F.bit_or("bit").cast("int").alias("bits")).toArrow())
    out = np.zeros(SLOTS // 8, np.uint8)
    out[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _scan(widths: list[int], gram: int, slots: np.ndarray):
    """Per document its number of words, and apart from that every window whose fingerprint passes the filter."""
    names = ["key", "doc_id", "n_words", "start", "width", "fingerprint", "passage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, terms in (x for batch in batches for x in slices(batch, 2)):
            key, ids = part.column(0), part.column(1)
            none = [pa.nulls(len(key), t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([key, ids, pa.array(np.diff(terms.offsets)), *none], names)
            for width in widths:
                runs = _fingerprints(terms, width, gram)
                slot = runs[3] & (SLOTS - 1)
                known = (slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                for row, first, mark, text in _windows(terms, width, tuple(x[known] for x in runs)):
                    n = len(row)
                    yield pa.RecordBatch.from_arrays(
                        [key.take(pa.array(row)), pa.nulls(n, ids.type), pa.nulls(n, pa.int64()), pa.array(first),
                         pa.array(np.full(n, width, np.int32)), pa.array(mark), pa.array(text, pa.binary())], names)
    return run


def find_test_passages(docs: DataFrame, items: DataFrame, width: int = 10, gram: int = 5, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each row of ``docs`` lie in ``width`` consecutive words of an item.

    Words are runs of letters and digits; A-Z count as a-z.  An item of fewer
    words counts as a whole, one without words never.  Returns per input row
    ``doc_id``, ``n_words``, ``n_hit`` (words in a shared window), ``spans`` (array
    of ``start`` and ``end`` of each run of such words) and ``items`` (sorted ids,
    as text, of the items that share one).  Null texts have no words.  Repeated
    documents are judged each; items repeated under one id count once, and an
    item without an id marks words but is not listed.
    """
    windows = keep(item_windows(items, width, gram, item_col, item_text_col))
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    texts = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shape = (f"key long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, start long, width int, "
             "fingerprint long, passage binary")
    found = keep(texts.mapInArrow(_scan(widths, gram, _filter(windows)), shape))

    # One row a passage, so a passage that many documents and many items hold never pairs them one by one.
    passages = windows.groupBy("fingerprint", "passage").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = found.where("passage is not null").join(passages, ["fingerprint", "passage"]).select(
        "key", "start", (F.col("start") + F.col("width")).alias("end"), "items")
    named = (hits.select("key", "items").distinct().select("key", F.explode("items").alias("item"))
             .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    before = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.withColumn("opens", F.when(reach >= F.col("start"), 0).otherwise(1))
             .withColumn("span", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("key").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                 F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    return (found.where("n_words is not null").select("key", "doc_id", "n_words")
            .join(spans, "key", "left").join(named, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")).alias("spans"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))


def contamination_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``root``: words, words in passages of ``benchmark``, and the items concerned."""
    found = find_test_passages(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

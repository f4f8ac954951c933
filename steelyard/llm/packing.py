"""Packs token streams into training sequences of several context sizes, with next to no padding.

Documents are routed to the smallest context size that holds them; what is
longer than the largest fills whole windows first.  Windows of the longest tier
are packed first, and the room left in them is filled from shorter tiers: by the
longest document that fits, at last by a cut one.  Windows that end exactly at
their size need no padding.  Each task packs its own documents as they stream
by, so nothing is shuffled, and deals its sequences to step groups of like cost.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.tokens import definition, word_ids

END = 2  # id that closes every document
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_size int, step_group long, ids binary")
Piece = tuple[int, int, int]  # document, first id, number of ids


class Tiers:
    """Packs pieces into windows of ``sizes`` (powers of two, ascending)."""

    def __init__(self, sizes: list[int]):
        self.sizes = sizes
        self.waiting: list[tuple[int, Piece]] = []  # by length; a tier is a stretch of this list

    def add(self, doc: int, tokens: int) -> Iterator[list[Piece]]:
        """Take a document; yield the windows it fills alone."""
        top = self.sizes[-1]
        for start in range(0, tokens - top + 1, top):
            yield [(doc, start, top)]
        if rest := tokens % top:
            self.waiting.append((rest, (doc, tokens - rest, rest)))

    def pack(self, last: bool) -> Iterator[tuple[int, list[Piece]]]:
        """Windows (size and pieces) of all waiting documents; unless ``last``, what can't fill one waits on."""
        self.waiting.sort()
        total = sum(n for n, _ in self.waiting)
        while total:
            n = self.waiting[-1][0]
            fits = [s for s in self.sizes if s <= total]
            size = next((s for s in fits if s >= n), fits[-1] if fits else self.sizes[-1])
            if not fits and not last:
                return
            room, window = size, []
            while room and self.waiting:
                at = max(0, bisect_right(self.waiting, room, key=lambda w: w[0]) - 1)
                n, (doc, start, _) = self.waiting.pop(at)
                taken = min(n, room)
                window.append((doc, start, taken))
                room -= taken
                if n > taken:
                    rest = (n - taken, (doc, start + taken, n - taken))
                    self.waiting.insert(bisect_right(self.waiting, rest), rest)
            total -= size - room
            yield size, window


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> np.ndarray:
    """Deal windows to groups of about ``step_tokens`` tokens so that attention costs (squared lengths) even out."""
    cost = np.array([sum(n * n for _, _, n in w) for _, w in windows])
    groups = max(1, round(sum(s for s, _ in windows) / step_tokens))
    turn = np.arange(len(windows)) % (2 * groups)
    out = np.empty(len(windows), np.int64)
    out[np.argsort(-cost, kind="stable")] = np.minimum(turn, 2 * groups - 1 - turn)
    return out


def pack_documents(docs: DataFrame, sizes: tuple[int, ...] = (256, 512, 1024, 2048, 4096), step_tokens: int = 1 << 19,
                   tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a packed sequence (columns ``PIECES``).

    A document's ids are its text's by the ``tokenizer`` file (default: the word
    tokenizer in ``TOKENIZER_DIR``) and an end id.  Every id lies in exactly one
    piece; pieces of a sequence follow each other without a gap.  ``sequence_size``
    is the window's length; at most one window a task is not full and needs
    padding to the largest size.  ``ids`` holds little-endian 32-bit ids.  Null and
    empty texts are just their end id; rows that share an id are packed apart.
    """
    content = definition(tokenizer)
    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tiers = word_ids(content), Tiers(sorted(sizes))
        task = TaskContext.get().partitionId() << 33
        made = group = 0
        known: dict[int, tuple] = {}  # id, token ids of documents that still wait
        serial = 0

        def rows(windows):
            nonlocal made, group
            if not windows:
                return
            steps, out = step_groups(windows, step_tokens), []
            for (size, window), step in zip(windows, steps.tolist()):
                at = 0
                for key, start, n in window:
                    doc, ids = known[key]
                    part = ids[4 * start:4 * (start + n)]
                    out.append((doc, start, n, zlib.crc32(part), len(ids) // 4, task + made, at, size,
                                task + group + step, part))
                    at += n
                made += 1
            group += int(steps.max()) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            docs_of, row = batch.column(0).to_pylist(), 0
            for ids, offsets in words.encode(batch.column(1)):
                data, windows = ids.astype("<u4").tobytes(), []
                end = END.to_bytes(4, "little")
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    known[serial] = (docs_of[row], data[4 * a:4 * b] + end)
                    windows += [(tiers.sizes[-1], w) for w in tiers.add(serial, b - a + 1)]
                    row, serial = row + 1, serial + 1
                windows += tiers.pack(last=False)
                yield from rows(windows)
                waiting = {piece[0] for _, piece in tiers.waiting}
                known = {k: v for k, v in known.items() if k in waiting}
        yield from rows(list(tiers.pack(last=True)))

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, PIECES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of each document of ``root`` lies in sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet")).drop("ids")

"""SentencePiece encoding by one automaton pass with a Viterbi search, and exact decoding.

An Aho-Corasick automaton over all pieces reads a text once.  At every position its
output links name all pieces that end there.  The model's scores are the order in
which it merges pieces, so a segmentation is the model's own exactly if its merges
would leave every two neighbours apart.  The search keeps, for each position, the
one piece that can stand there beside the piece before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\u2581"  # stands for a space in pieces
HIDDEN = "\uffff"  # stands for a literal SPACE in a text, which only byte pieces may spell
SPELLED = -1  # stands for a character that no piece covers, which nothing merges with
#: Pieces hold spaces only in front, so a text falls apart before every run of spaces that follows a word.
UNITS = re.compile(" *[^ ]+| +")
ROWS = 500


class Pieces(dict):
    """Ids (32-bit, as bytes) of the text up to the next space after a word; remembered up to ``limit`` entries."""

    def __init__(self, model: bytes, limit: int = 300_000):
        super().__init__()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit, self.automaton, self.spelled, self.byte = limit, ahocorasick.Automaton(), [], {}
        self.scores: dict[str, float] = {}
        self.names = [processor.id_to_piece(i) for i in range(len(processor))]
        self.apart: dict[tuple[int, int], bool] = {}
        for i, piece in enumerate(self.names):
            if processor.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i):
                self.spelled.append(b"")
            else:
                self.scores[piece] = processor.get_score(i)
                self.spelled.append(piece.replace(SPACE, " ").encode())
        #: When a piece is merged (later ones have lower scores), and from which two; characters are there at first.
        self.merged: dict[str, tuple[float, str, str]] = {}
        for i, piece in enumerate(self.names):
            if piece in self.scores and (parts := self.last_parts(piece)):
                self.merged[piece] = (-self.scores[piece], *parts) if len(piece) > 1 else (-np.inf, "", "")
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[unit] = np.array(self.segment(unit.replace(SPACE, HIDDEN).replace(" ", SPACE)), "<i4").tobytes()
        return ids

    def last_parts(self, piece: str) -> list[str] | None:
        """The two pieces that are merged last when ``piece`` is built from characters; None if it never is."""
        parts = list(piece)
        while len(parts) > 2:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                return None
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two pieces as neighbours: looks back through the parts that ever touched."""
        if left == SPELLED:
            return True
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= 4 * self.limit:
                self.apart.clear()
            known = self.apart[left, right] = self._never_merge(self.names[left], self.names[right])
        return known

    def _never_merge(self, a: str, b: str) -> bool:
        scores, merged = self.scores, self.merged
        a_gone = b_gone = np.inf  # when each part was merged into a larger one of its own side
        while True:
            score = scores.get(a + b)
            if score is not None and -score < a_gone and -score <= b_gone:  # of equal merges the left one comes first
                return False
            (a_made, _, a_end), (b_made, b_start, _) = merged[a], merged[b]
            if a_made > b_made:
                a, a_gone = a_end, a_made
            elif b_start:
                b, b_gone = b_start, b_made
            else:
                return True

    def segment(self, text: str) -> list[int]:
        """The model's ids of ``text``, in which SPACE stands for spaces."""
        last = [SPELLED] * (len(text) + 1)  # the piece that ends at each position, and where it starts
        begin = list(range(-1, len(text)))
        done = 0
        for end, (i, length) in self.automaton.iter(text):
            start = end + 1 - length
            if end >= done and self.stay_apart(last[start], i):
                last[end + 1], begin[end + 1], done = i, start, end + 1
        ids, at = [], len(text)
        while at:
            i, start = last[at], begin[at]
            if i == SPELLED:
                ids += [self.byte[b] for b in reversed(text[start].replace(HIDDEN, SPACE).encode())]
            else:
                ids.append(i)
            at = start
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; the model puts one space before it."""
        return b"".join(map(self.__getitem__, UNITS.findall(" " + text))) if text else b""

    def decode(self, ids: list[int]) -> str:
        """The encoded text, exactly: the first piece's leading space was added by encoding."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """One automaton and memory per Python worker, kept between its tasks."""
    return Pieces(model)


def model_file(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file's content (under 1 MB), to send along with tasks; by default from ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of a few hundred rows, so that only those exist as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def encode_texts(docs: DataFrame, model: str | None = None, text_col: str = "text") -> DataFrame:
    """``row`` (the input's columns) and ``ids`` of every row; null text has null ids, empty text none."""
    content = model_file(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pieces(content)
        for batch in _slices(batches):
            ids = [None if t is None else np.frombuffer(coder.encode(t), "<i4") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["row", "ids"])

    return (docs.select(F.struct("*").alias("row"), F.col(text_col).alias("body"))
            .mapInArrow(run, f"row {docs.schema.simpleString()}, ids array<int>"))


def decode_ids(encoded: DataFrame, model: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``row`` (the input's columns) and ``decoded``, the text that the ids stand for; null ids give null."""
    content = model_file(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pieces(content)
        for batch in _slices(batches):
            column = batch.column(1)
            texts = [None if not x.is_valid else coder.decode(x.values.to_numpy(zero_copy_only=False).tolist())
                     for x in column]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "decoded"])

    return (encoded.select(F.struct("*").alias("row"), F.col(ids_col).alias("tokens"))
            .mapInArrow(run, f"row {encoded.schema.simpleString()}, decoded string"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document of ``root``, and whether decoding them gives its text back."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs).select("row.doc_id", "row.text", "ids")
    return decode_ids(encoded).select("row.doc_id", "row.ids", F.size("row.ids").alias("n_ids"),
                                      F.col("row.text").eqNullSafe(F.col("decoded")).alias("round_trip"))

"""Token ids of whole texts by a public tokenizer file, remembered word by word."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from steelyard.llm.hashing import text_bytes, word_spans

SLICE = 8 << 20  # bytes of text tokenized at a time


#: The byte-level alphabet: printable Latin-1 bytes stand for themselves, the others for U+0100 and up in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
MARKS = b".,!?;:#$%&*|"


class WordIds:
    """Token ids of words, as little-endian 32-bit bytes, remembered by stem.

    Right for tokenizers that drop white space and case and never merge across
    words or between letters and marks, so a text's ids are its words' ids in a
    row.  The memory of stems (words without the marks after them) is cleared
    at ``limit`` entries.
    """

    def __init__(self, definition: str, limit: int = 700_000):
        self.tokenizer, self.limit, self.stems = Tokenizer.from_str(definition), limit, {}
        self.model = self.tokenizer.model

    def word(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        ids = self.stems.get(stem) or self._stem(stem)
        if not ids:
            return self._whole(word)
        if len(stem) < len(word):
            mark = word[len(stem):]
            ids += self.stems.get(mark) or self.stems.setdefault(mark, self._whole(mark))
        return ids

    def _stem(self, stem: bytes) -> bytes:
        """The ids of a word of plain European letters, which need no normalizing but lower case; else empty."""
        text = stem.decode().lower()
        if not text.isalpha() or not text.isascii() and max(text) >= "\u0250":
            return b""
        if len(self.stems) >= self.limit:
            self.stems.clear()
        letters = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self.stems[stem] = _packed([t.id for t in self.model.tokenize(letters)])
        return ids

    def _whole(self, text: bytes) -> bytes:
        return _packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of a text column, some megabytes at a time: all ids, and each row's offsets into them.

        Equal words of a slice are found by their hashes first, so each is looked up once.
        """
        data, offsets = text_bytes(column)
        first, word = 0, self.word
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
            part, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            values, starts, stops = word_spans(part, edges)
            codes, distinct = pd.factorize(values)
            place = np.zeros(len(distinct), np.int64)
            place[codes[::-1]] = np.arange(len(codes))[::-1]
            text = part.tobytes()
            ids = [word(text[a:b]) for a, b in zip(starts[place].tolist(), stops[place].tolist())]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            table, begins = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
            counts = sizes[codes]
            ends = np.concatenate(([0], np.cumsum(counts)))
            out = table[np.repeat(begins[codes] - ends[:-1], counts) + np.arange(ends[-1])]
            yield out, ends[np.searchsorted(starts, edges)]
            first = last


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One tokenizer and memory per Python worker, kept between its tasks."""
    return WordIds(definition)


def definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content (under 2 MB), to send along with tasks; by default from ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()

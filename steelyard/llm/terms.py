"""Words of letters and digits, with A-Z lower-cased, read from whole Arrow text columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from steelyard.llm.hashing import text_bytes, word_spans

SLICE = 8 << 20  # bytes of text read at a time; a longer text is read alone
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Digits, ASCII letters and every byte of a longer UTF-8 character make words; all else separates them.
APART = np.ones(256, bool)
APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Terms:
    """The words of all rows of a text column; null has none.

    values: a 64-bit hash of each word; offsets: each row's first word.
    """

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        self._data = LOWER[data]
        self.values, self._starts, self._stops = word_spans(self._data, offsets, APART)
        self.offsets = np.searchsorted(self._starts, offsets)

    def passages(self, first: np.ndarray, width: int) -> list[bytes]:
        """The text of ``width`` words from each of ``first``, joined by one space."""
        if not len(first):
            return []
        inside = ~APART[self._data]
        kept = inside.copy()
        after = self._stops[self._stops < len(kept)]
        kept[after] = True
        text = np.where(inside, self._data, np.uint8(32))[kept].tobytes()
        place = np.cumsum(kept) - 1
        begin, end = place[self._starts[first]], place[self._stops[first + width - 1] - 1] + 1
        return [text[a:b] for a, b in zip(begin.tolist(), end.tolist())]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, Terms]]:
    """The rows of ``batch`` and the words of their text column, some megabytes at a time."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        part = batch.slice(first, last - first)
        yield part, Terms(part.column(column))
        first = last

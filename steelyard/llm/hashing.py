"""Rolling hashes, window minima and word splitting over whole Arrow text columns with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

STEP = 1 << 18  # tokens hashed at a time, so that temporary arrays stay in the CPU's cache
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


class Rolling:
    """Hashes of any stretch of a token array in constant time, from one prefix sum."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if n > len(Rolling.up):
            Rolling.up = _powers(_BASE, 2 * n)
            Rolling.down = _powers(pow(_BASE, -1, 1 << 64), 2 * n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * Rolling.up[:n - 1], out=self.sums[1:])

    def fixed(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` tokens, by its start."""
        raw = self.sums[length:] - self.sums[:-length]
        return mix(raw * Rolling.down[:len(raw)])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each stretch [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * Rolling.down[start])


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by the first one's index."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column's UTF-8 bytes in one array and each row's offsets; null counts as empty."""
    kind = pa.large_binary()
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(kind)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for every white-space separated word of all rows, and each row's word offsets."""
    values, starts, _ = word_spans(data, offsets)
    return values, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's 64-bit value and its first and last byte's place (exclusive) in ``data``.

    ``apart`` says for each of the 256 byte values whether it separates words.
    """
    values, starts, stops = [], [], []
    at, n = 0, len(data)
    row_start = np.zeros(n, bool)
    row_start[offsets[offsets < n]] = True
    while at < n:
        end = min(n, at + STEP)
        while end < n and not (apart[data[end]] or row_start[end]):
            more = np.flatnonzero(apart[data[end:end + STEP]] | row_start[end:end + STEP])
            end = end + int(more[0]) if len(more) else min(n, end + STEP)
        part = data[at:end]
        inside = ~apart[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | row_start[at + 1:end]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | row_start[at + 1:end]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        values.append(Rolling(BYTE_VALUES[part]).between(start, stop))
        starts.append(start + at)
        stops.append(stop + at)
        at = end
    if not values:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(values), np.concatenate(starts), np.concatenate(stops)

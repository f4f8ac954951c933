"""Finds every token window that occurs earlier in a corpus, exactly and without shuffling all windows.

A window is ``width`` consecutive tokens (bytes or words) of one document.
Neighbouring windows mostly share their smallest ``gram`` hash, so each document
falls into *blocks*: runs of windows anchored at the same gram.  The choice of
anchor depends on a window's own tokens only, so equal windows always carry equal
anchors, and one row a block (about one per 35 bytes) is enough to shuffle:

1. blocks equal to an earlier block repeat as a whole;
2. different blocks that share an anchor are compared window by window, on
   their own text, in the task that holds the anchor.

An anchor under which very many different blocks fall is not gathered anywhere:
its windows travel singly, each under its own hash, and copies are folded
within every batch first.

Rows with a null id are left whole and do not count as earlier text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.llm.hashing import BYTE_VALUES, STEP, Rolling, mix, text_bytes, window_minima, word_values
from steelyard.llm.storage import keep

TAG_BITS = 20  # tells apart rows that share an id; sits below a window's start in ``at``
BLOCK, REPEAT, OPEN, CROWDED = 0, 1, 2, 3
MARK = np.iinfo(np.int64).min  # block value of the row that marks a crowded anchor; sorts first

BLOCKS = "anchor long, block long, doc_id long, at long, n int, kind int"
FOUND = "anchor long, doc_id long, at long, n int, kind int"
PIECES = "anchor long, doc_id long, at long, n int, body binary"
RUNS = "doc_id long, at long, n int"

#: Orders windows and returns (order, whether each ordered window opens a group of equal ones).
Grouping = Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    width: tokens of a window; gram: tokens of an anchor, fewer than ``width``;
    words: tokens are white-space separated words, else UTF-8 bytes;
    inside: an earlier start in the same document counts, else only smaller ids;
    crowd: different blocks under one anchor that a batch (and a thousandfold,
    a task) still compares together.
    """

    width: int
    gram: int
    words: bool
    inside: bool
    crowd: int = 64


def remove_repeats(docs: DataFrame, rule: Windows, group: Grouping, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove the tokens of ``docs`` that lie in a window occurring earlier.

    Returns one row per input row: ``row`` (its columns as a struct), ``doc_id``,
    ``kept`` (binary: what is left; words joined by one space), ``n_tokens``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).  Null text is empty.
    """
    texts = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("body"),
                        (F.xxhash64(F.col(text_col)).bitwiseAND((1 << TAG_BITS) - 1)).alias("tag"))
    blocks = (texts.where("doc_id is not null and body is not null").select("doc_id", "tag", "body")
              .mapInArrow(_cut_blocks(rule), BLOCKS))
    found = keep(blocks.repartition("anchor").sortWithinPartitions("anchor", "block", "doc_id", "at")
                 .mapInArrow(_match_blocks(rule), FOUND))

    tag = F.col("at").bitwiseAND((1 << TAG_BITS) - 1)
    start = F.shiftright("at", TAG_BITS)
    opened = (found.where(F.col("kind") >= OPEN)
              .groupBy("doc_id", tag.alias("tag"))
              .agg(F.collect_list(F.struct(start.alias("start"), "n", "anchor", "kind")).alias("parts")))
    judged = (texts.join(opened.hint("shuffle_hash"), ["doc_id", "tag"])
              .mapInArrow(_fetch_pieces(rule), PIECES)
              .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "at")
              .mapInArrow(_judge_windows(rule, group), RUNS))
    runs = (found.where(F.col("kind") == REPEAT).select("doc_id", "at", "n").unionByName(judged)
            .groupBy("doc_id", tag.alias("tag"))
            .agg(F.collect_list(F.struct(start.alias("start"), "n")).alias("parts")))
    shape = f"row {docs.schema.simpleString()}, doc_id long, kept binary, n_tokens long, n_removed long, n_spans long"
    return texts.join(runs.hint("shuffle_hash"), ["doc_id", "tag"], "left").mapInArrow(_cut_text(rule), shape)


def _arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False) for n in names]


def _batch(names: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for (_, k), c in zip(fields, columns, strict=True)],
                                      [n for n, _ in fields])


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def _first(new: np.ndarray) -> np.ndarray:
    """The index of each row's group start."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def anchored_blocks(values: np.ndarray, offsets: np.ndarray, rule: Windows) -> list[np.ndarray]:
    """Row, start, window count, anchor hash and content hash of every block of a batch's token array."""
    out = []
    for at in range(0, len(values) - rule.width + 1, STEP):
        part = values[at:at + STEP + rule.width - 1]
        rolling = Rolling(part if rule.words else BYTE_VALUES[part])
        grams = rolling.fixed(rule.gram)
        low = np.uint64((1 << 20) - 1)
        least = window_minima((grams & ~low) | np.arange(len(grams), dtype=np.uint64), rule.width - rule.gram + 1)
        first, last = np.searchsorted(offsets, [at, at + len(least) - 1], "right") - 1
        edges = np.clip(offsets[first:last + 2] - at, 0, len(least))
        row = np.repeat(np.arange(first, last + 1), np.diff(edges))
        whole = np.flatnonzero(np.arange(at + rule.width, at + rule.width + len(least)) <= offsets[row + 1])
        if not len(whole):
            continue
        gram = (least[whole] & low).astype(np.int64)
        begin = np.flatnonzero(_changes(gram, row[whole]))
        n = np.diff(begin, append=len(whole))
        lo = whole[begin]
        hi = lo + n + rule.width - 1
        content = mix(rolling.between(lo, hi) + (hi - lo).astype(np.uint64))
        out.append((row[lo], lo + at - offsets[row[lo]], n, grams[gram[begin]].view(np.int64), content.view(np.int64)))
    return [np.concatenate(x) for x in zip(*out)] if out else []


def _cut_blocks(rule: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = text_bytes(batch.column(2))
            if rule.words:
                values, offsets = word_values(values, offsets)
            blocks = anchored_blocks(values, offsets, rule)
            if not blocks:
                continue
            ids, tags = _arrays(batch, "doc_id", "tag")
            row, start, n, anchor, block = blocks
            doc, at = ids[row], (start << TAG_BITS) | tags[row]
            kind, crowded = _fold(doc, at, anchor, block, rule)
            # Repeats that follow each other in a document become one run, dealt out evenly.
            repeat = kind == REPEAT
            joined = np.zeros(len(row), bool)
            joined[1:] = repeat[1:] & repeat[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + n[:-1])
            opens = np.flatnonzero(~joined)
            n = np.add.reduceat(n, opens)
            spread = np.where(kind == BLOCK, anchor, mix((doc ^ at).view(np.uint64)).view(np.int64))
            yield _batch(BLOCKS, spread[opens], block[opens], doc[opens], at[opens], n.astype(np.int32),
                         kind[opens].astype(np.int32))
            if len(crowded):
                zero = np.zeros(len(crowded), np.int64)
                yield _batch(BLOCKS, crowded, zero + MARK, zero, zero, zero.astype(np.int32), zero.astype(np.int32))
    return run


def _fold(doc, at, anchor, block, rule: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Each block's kind as far as this batch can tell, and the anchors that are crowded in it."""
    order = np.lexsort((at, doc, block, anchor))
    a, b, d, p = anchor[order], block[order], doc[order], at[order]
    new = _changes(a, b)
    first = _first(new)
    repeat = (d > d[first]) | ((p > p[first]) & rule.inside)
    top = _changes(a)
    under = np.cumsum(top) - 1
    many = (np.bincount(under, weights=new) > rule.crowd)[under]
    kind = np.empty(len(doc), np.int64)
    kind[order] = np.where(repeat, REPEAT, np.where(many, CROWDED, BLOCK))
    return kind, a[top & many]


def _match_blocks(rule: Windows):
    """Over blocks sorted by anchor, content, id and start: which repeat, and which need a closer look."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # anchor, block, doc and start of the newest group's first block
        crowded = None
        held = [np.zeros(0, np.int64)] * 5
        for batch in batches:
            anchor, block, doc, at, n, kind = _arrays(batch, *(x.split()[0] for x in BLOCKS.split(", ")))
            done = kind != BLOCK
            if done.any():
                yield _batch(FOUND, anchor[done], doc[done], at[done], n[done], kind[done])
                anchor, block, doc, at, n = (x[~done] for x in (anchor, block, doc, at, n))
            if not len(anchor):
                continue
            if last:
                anchor, block, doc, at, n = (np.concatenate(([v], x)) for v, x in zip((*last, 0), (anchor, block, doc, at, n)))
            first = _first(_changes(anchor, block))
            repeat = ((doc > doc[first]) | ((at > at[first]) & rule.inside)) & (block != MARK)
            if repeat.any():
                yield _batch(FOUND, anchor[repeat], doc[repeat], at[repeat], n[repeat], np.full(repeat.sum(), REPEAT))
            rest = ~repeat
            if last:
                rest[0] = False
            last = tuple(int(x[first[-1]]) for x in (anchor, block, doc, at))
            held = [np.concatenate(x) for x in zip(held, (x[rest] for x in (anchor, block, doc, at, n)))]
            ended = held[0] != anchor[-1]
            if ended.any():
                yield from _opened(*(x[ended] for x in held), crowded)
            held = [x[~ended] for x in held]
            if len(held[0]) > 1000 * rule.crowd or len(held[0]) and crowded == held[0][0]:
                crowded = held[0][0]
                yield from _opened(*held, crowded)
                held = [x[:0] for x in held]
        if len(held[0]):
            yield from _opened(*held, crowded)
    return run


def _opened(anchor, block, doc, at, n, crowded) -> Iterator[pa.RecordBatch]:
    """The blocks whose anchor holds different contents."""
    top = _changes(anchor)
    under = np.cumsum(top) - 1
    marked = ((block == MARK) & top)[_first(top)] | (anchor == crowded if crowded is not None else False)
    several = np.bincount(under, weights=_changes(anchor, block))[under] > 1
    out = (marked | several) & (block != MARK)
    if out.any():
        yield _batch(FOUND, anchor[out], doc[out], at[out], n[out], np.where(marked, CROWDED, OPEN)[out])


def _parts(column: pa.Array, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets and fields of a list-of-structs column; null lists are empty."""
    sizes = np.nan_to_num(np.asarray(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False), float))
    flat = column.flatten()
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64), [
        flat.field(flat.type.get_field_index(n)).to_numpy(zero_copy_only=False) for n in names]


def _fetch_pieces(rule: Windows):
    """The text of every open block; a crowded anchor's windows go singly, each under its own hash.

    Of a batch's copies of such a window only the earliest needs its text.  The
    others repeat it whatever else there is, so they go as runs without text,
    dealt out evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = _arrays(batch, "doc_id", "tag")
            offsets, (start, n, anchor, kind) = _parts(batch.column("parts"), "start", "n", "anchor", "kind")
            out, single, earliest = [], [], {}
            for i, body in enumerate(batch.column("body").to_pylist()):
                tokens = body.encode() if isinstance(body, str) else body
                tokens = tokens.split() if rule.words else tokens
                doc, tag = int(ids[i]), int(tags[i])
                for j in range(offsets[i], offsets[i + 1]):
                    s, m = int(start[j]), int(n[j])
                    if kind[j] == OPEN:
                        part = tokens[s:s + m + rule.width - 1]
                        out.append((anchor[j], doc, s << TAG_BITS | tag, m, b" ".join(part) if rule.words else part))
                        continue
                    for k in range(s, s + m):
                        part = tokens[k:k + rule.width]
                        part = b" ".join(part) if rule.words else part
                        place = doc, k << TAG_BITS | tag
                        first = earliest.setdefault(part, [place, part])
                        first[0] = min(first[0], place)
                        single.append((first, *place))
            copies = []
            for (first, part), doc, at in single:
                if doc == first[0] and (at == first[1] or not rule.inside):
                    out.append((xxhash.xxh64_intdigest(part) - (1 << 63), doc, at, 1, part))
                elif copies and copies[-1][0] == doc and copies[-1][1] + (copies[-1][2] << TAG_BITS) == at:
                    copies[-1][2] += 1
                else:
                    copies.append([doc, at, 1])
            out += [(xxhash.xxh64_intdigest(f"{doc} {at}") - (1 << 63), doc, at, m, None) for doc, at, m in copies]
            if out:
                yield _batch(PIECES, *zip(*out))
    return run


def _judge_windows(rule: Windows, group: Grouping):
    """Over pieces sorted by anchor, id and start: the windows that an earlier piece of the anchor holds too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            copies = batch.filter(batch.column("body").is_null())
            if copies.num_rows:
                yield _batch(RUNS, *_arrays(copies, "doc_id", "at", "n"))
                batch = batch.filter(batch.column("body").is_valid())
                if not batch.num_rows:
                    continue
            old = 0
            if held is not None:
                old = held.num_rows
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            anchor, doc, at = _arrays(batch, "anchor", "doc_id", "at")
            values, offsets = text_bytes(batch.column("body"))
            if rule.words:
                values, offsets = word_values(values, offsets)
            count = np.diff(offsets) - rule.width + 1
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            order, new = group(values, offsets[row] + place, np.cumsum(_changes(anchor))[row], rule.width)
            first = order[_first(new)]
            spot = at[row] + (place << TAG_BITS)
            repeat = np.zeros(len(row), bool)
            repeat[order] = (doc[row[order]] > doc[row[first]]) | ((spot[order] != spot[first]) & rule.inside)
            run_starts = np.flatnonzero(repeat & (_changes(row) | ~np.concatenate(([False], repeat[:-1]))))
            if len(run_starts):
                ends = np.flatnonzero(repeat & np.concatenate((_changes(row)[1:] | ~repeat[1:], [True])))
                fresh = row[run_starts] >= old
                yield _batch(RUNS, doc[row[run_starts]][fresh], spot[run_starts][fresh],
                             (ends - run_starts + 1)[fresh].astype(np.int32))
            useful = np.bincount(row[~repeat], minlength=len(anchor)) > 0
            held = batch.filter(pa.array(useful & (anchor == anchor[-1])))
    return run


def _cut_text(rule: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, (start, n) = _parts(batch.column("parts"), "start", "n")
            kept, totals, removed, spans = [], [], [], []
            for i, body in enumerate(batch.column("body").to_pylist()):
                tokens = (body or "").encode() if body is None or isinstance(body, str) else body
                tokens = tokens.split() if rule.words else tokens
                lo, hi = offsets[i], offsets[i + 1]
                left, at, gone, runs = [], 0, 0, 0
                if hi > lo:
                    order = np.argsort(start[lo:hi])
                    for s, m in zip(start[lo:hi][order].tolist(), n[lo:hi][order].tolist()):
                        if s > at or not runs:
                            left.append(tokens[at:s])
                            at = s
                            runs += 1
                        end = s + m + rule.width - 1
                        gone += max(0, end - at)
                        at = max(at, end)
                left.append(tokens[at:])
                kept.append(b" ".join(w for x in left for w in x) if rule.words else b"".join(left))
                totals.append(len(tokens))
                removed.append(gone)
                spans.append(runs)
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(kept, pa.binary()),
                       *(pa.array(x, pa.int64()) for x in (totals, removed, spans))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "kept", "n_tokens", "n_removed", "n_spans"])
    return run

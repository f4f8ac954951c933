"""Near-duplicate documents by SimHash fingerprints, matched with a generalised pigeonhole filter.

Two fingerprints that differ in at most ``tau`` bits must, in at least one of
``m`` bit partitions, differ in at most that partition's threshold, as long as
the thresholds add up to ``tau - m + 1`` (a threshold of -1 skips a partition).
Bits that move together share a partition, so the others stay selective, and
dynamic programming picks the partitions' number and thresholds that cost the
fewest probes and candidates, by estimates from all fingerprints.  Candidates
are verified on all 64 bits, and a task returns links that connect its groups
rather than all their pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.components import components
from steelyard.llm.storage import keep

BITS, GROUP = 64, 8  # partitions are unions of eight groups of eight correlated bits
SEED = 42
SPACE, SLICE = re.compile(rb"[\t-\r ]"), 1 << 20  # bytes of a text that are hashed at a time
CROWD = 4096  # fingerprints that one task compares with each other; larger buckets are split into pairs of chunks

Partition = tuple[tuple[int, ...], int]  # bits and threshold


def fingerprint(text: str | None, words: int = 3) -> int:
    """The majority bits of the hashes of all ``words``-word shingles; zero without a word."""
    data = (text or "").encode().lower()
    votes, n, carried, at = np.zeros(BITS, np.int64), 0, [], 0
    while at < len(data):
        # Some words at a time; the last ones of a slice begin the next slice's first shingles.
        cut = SPACE.search(data, at + SLICE)
        end = cut.start() if cut else len(data)
        tokens = carried + data[at:end].split()
        at = end
        if len(tokens) >= words:
            hashes = _shingle_hashes(tokens, words)
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(0, dtype=np.int64)
            n += len(hashes)
            tokens = tokens[len(tokens) - words + 1:]
        carried = tokens
    if not n and carried:
        return int(_shingle_hashes(carried, len(carried))[0])
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _shingle_hashes(tokens: list[bytes], words: int) -> np.ndarray:
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[s:e], SEED) for s, e in zip(starts, (ends[words - 1:] - 1).tolist())], np.uint64)


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (64 bits as a long) of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _totals(fps: DataFrame, count, size: int) -> np.ndarray:
    """Sums of ``count``, an array of ``size`` numbers for each batch of fingerprints."""

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            total += count(batch.column(0).to_numpy()).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["total"])

    rows = fps.mapInArrow(run, "total array<double>").select(F.posexplode("total")).groupBy("pos").sum("col").collect()
    out = np.zeros(size)
    for pos, value in rows:
        out[pos] = value
    return out


def correlated_groups(joint: np.ndarray, n: float) -> list[list[int]]:
    """Greedily gather bits that vary together; ``joint`` counts how often two bits are both set."""
    share = np.diag(joint) / n
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs(joint / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    while free:
        left = sorted(free)
        group = [max(left, key=lambda b: related[b, left].sum())]
        free.discard(group[0])
        while len(group) < GROUP:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.discard(group[-1])
        groups.append(group)
    return groups


def allocate(groups: list[list[int]], shares: np.ndarray, n: float, tau: int) -> list[Partition]:
    """The partitions and thresholds with the fewest expected probes and candidates.

    ``shares`` holds how often each value of each bit group occurs; groups are taken as independent.
    """
    distance = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    apart = [np.array([(np.outer(p, p) * (distance == d)).sum() for d in range(GROUP + 1)]) for p in shares]
    best = (np.inf, [])
    for m in range(1, len(groups) + 1):
        cuts = np.array_split(np.arange(len(groups)), m)
        plans = {0: (0.0, [])}  # thresholds raised by one, added up: cost and thresholds
        for cut in cuts:
            near = np.ones(1)
            for g in cut:
                near = np.convolve(near, apart[g])
            near, width = np.cumsum(near), GROUP * len(cut)
            cost = [0.0]
            for t in range(tau + 1):
                probes = sum(comb(width, d) for d in range(t + 1))
                cost.append(cost[-1] * 0 + 50 * n * probes + n * n / 2 * near[min(t, width)])
            following: dict = {}
            for used, (spent, chosen) in plans.items():
                for t in range(-1, tau - used + 1):
                    option = (spent + cost[t + 1], [*chosen, t])
                    if used + t + 1 not in following or option < following[used + t + 1]:
                        following[used + t + 1] = option
            plans = following
        if tau + 1 in plans and plans[tau + 1][0] < best[0]:
            best = (plans[tau + 1][0], [(tuple(b for g in cut for b in groups[g]), t)
                                        for cut, t in zip(cuts, plans[tau + 1][1]) if t >= 0])
    return best[1]


def plan_partitions(fps: DataFrame, tau: int) -> list[Partition]:
    """Partitions for all fingerprints in column ``fp``, from their bit statistics (64 x 64 and 8 x 256 sums)."""
    joint = _totals(fps, lambda x: _bits(x).astype(np.float32).T @ _bits(x).astype(np.float32), BITS * BITS)
    joint = joint.reshape(BITS, BITS)
    n = max(1.0, fps.count())
    groups = correlated_groups(joint, n)

    def histogram(x):
        bits = _bits(x).astype(np.int64)
        return np.stack([np.bincount(bits[:, g] @ (1 << np.arange(GROUP)), minlength=256) for g in groups])

    return allocate(groups, _totals(fps, histogram, GROUP * 256).reshape(GROUP, 256) / n, n, tau)


def _probe(partitions: list[Partition], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under its own value in every partition, and under the values within the threshold."""
    for batch in batches:
        fps = batch.column(0).to_numpy()
        for part, (bits, threshold) in enumerate(partitions):
            mask = np.int64(np.uint64(sum(1 << b for b in bits)).view(np.int64))
            for flips in range(threshold + 1):
                for chosen in combinations(bits, flips):
                    flip = np.uint64(sum(1 << b for b in chosen)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(fps), part, np.int32)), pa.array((fps & mask) ^ flip),
                         pa.array(np.full(len(fps), flips > 0)), pa.array(fps)], ["part", "value", "probe", "fp"])


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of ``n`` nodes reaches over edges a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(tau: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over probes sorted by bucket, own values first: links that connect what is within ``tau`` bits."""

    def links(keys, probe, fp):
        new = np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0)))
        start = np.maximum.accumulate(np.where(new, np.arange(len(fp)), 0))
        owned = np.bincount(start, weights=~probe, minlength=len(fp)).astype(int)[start]
        place = np.arange(len(fp)) - start
        live, left, right, held = np.flatnonzero(owned > 0), [], [], 0
        label = np.arange(len(fp))
        j = 0
        while len(live := live[(owned[live] > j)]):
            rows = live[place[live] > j]
            near = rows[np.bitwise_count(fp[rows] ^ fp[start[rows] + j]) <= tau]
            left.append(near)
            right.append(start[near] + j)
            held += len(near)
            j += 1
            if held > 1 << 20:
                left, right = [np.concatenate([*left, np.arange(len(fp))])], [np.concatenate([*right, label])]
                label, left, right, held = spanning(left[0], right[0], len(fp)), [], [], 0
        label = spanning(np.concatenate([*left, np.arange(len(fp))]).astype(int),
                         np.concatenate([*right, label]).astype(int), len(fp))
        out = (fp != fp[label])
        return pa.RecordBatch.from_arrays([pa.array(fp[out]), pa.array(fp[label][out])], ["u", "v"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks().to_batches()[0]
        *keys, probe, fp = (table.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        open_rows = np.all([k == k[-1] for k in keys], axis=0)
        held = table.slice(int(len(fp) - open_rows.sum()))
        if not open_rows.all():
            done = ~open_rows
            yield links([k[done] for k in keys], probe[done], fp[done])
    if held is not None:
        *keys, probe, fp = (held.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        yield links(keys, probe, fp)


def near_fingerprints(fps: DataFrame, tau: int = 3, crowd: int = CROWD,
                      partitions: list[Partition] | None = None) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints (distinct, in ``fp``) within ``tau`` bits of each other."""
    partitions = partitions or plan_partitions(fps, tau)
    probes = fps.select("fp").mapInArrow(partial(_probe, partitions), "part int, value long, probe boolean, fp long")
    large = (probes.groupBy("part", "value").count().where(F.col("count") > crowd)
             .select("part", "value", F.ceil(F.col("count") / crowd).alias("chunks")))
    chunk = F.pmod(F.xxhash64("fp"), F.col("chunks"))
    dealt = (probes.join(large, ["part", "value"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("part", "value", F.least(chunk, "other").alias("low"), F.greatest(chunk, "other").alias("high"),
                     "probe", "fp"))
    return (dealt.repartition("part", "value", "low", "high")
            .sortWithinPartitions("part", "value", "low", "high", "probe")
            .mapInArrow(partial(_verify, tau), "u long, v long"))


def near_duplicates(docs: DataFrame, words: int = 3, tau: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs``.

    ASCII letters are lower-cased; shingles are ``words`` words joined by a space,
    counted as often as they occur.  Documents whose fingerprints differ in at
    most ``tau`` bits are linked, and ``component_id`` is the least id reachable.
    Null and empty texts have fingerprint zero and link like any other; rows
    with a null id get the id of their component, null if nothing else is in it.
    """
    marked = keep(fingerprints(docs, words, id_col, text_col))
    nodes = keep(marked.groupBy("fp").agg(F.min("doc_id").alias("least_doc")))
    roots = components(near_fingerprints(nodes.select("fp"), tau))
    placed = (nodes.join(roots, nodes.fp == roots.node, "left")
              .select("fp", "least_doc", F.coalesce("component", "fp").alias("component")))
    named = placed.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    return marked.join(placed.join(named, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``root``: its fingerprint in hex and the smallest id among its near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

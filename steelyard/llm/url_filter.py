"""Judges web addresses by rules, and where none applies by the words in their host and path.

Host names run words together (``cheappills``).  A Viterbi search over the
frequencies of common words splits them, and multinomial naive Bayes scores the words
of host and path.  Every word counts, however rare: counts, weights and scores are
joins and sums over all addresses.  Those whose host holds one of a few seed
words stand for what to block, the others for what to allow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.storage import keep

#: Host, path and verdict; a rule holds for its host and all subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words that mark advertising, gambling, adult and drug sellers' hosts.
SEEDS = frozenset("""ad ads advert adverts adserver banner banners track tracker tracking click clicks popup adult sex sexy porn
    xxx nude escort casino casinos poker slots bet bets betting gamble gambling jackpot lottery pills pill pharma viagra cialis
    payday loans replica torrent warez crack keygen spam""".split())
#: Frequent words that join seeds in host names; they help to split, not to judge.
HELPERS = frozenset("free cheap best buy online shop my the top new web site news blog mail info home now pro hot live".split())
APART = r"[^\p{L}\p{M}]+"  # all but letters and their marks, of any script
LONGEST = 24  # letters of a dictionary word
SMOOTHING = 0.1  # added to every token count
UNIT = 1e9  # weights are added up as whole numbers of this fraction, so that their order doesn't matter


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


class Words:
    """Splits run-together letters by unigram frequencies."""

    def __init__(self, counts: Mapping[str, float]):
        self.counts, self.total = counts, sum(counts.values()) or 1.0
        self.logs = {w: math.log(n / self.total) for w, n in counts.items()}
        self.split = lru_cache(maxsize=100_000)(self._split)

    def __reduce__(self):
        return Words, (self.counts,)  # each task starts with an empty cache

    def _split(self, letters: str) -> tuple[str, ...]:
        # Letters that no word explains stay together: such a run costs as much as a rare word, and ten times more a letter.
        rare, letter = -math.log(self.total), -2.3
        best: list[tuple[float, int]] = [(0.0, 0)]
        run, begin = -math.inf, 0
        for end in range(1, len(letters) + 1):
            run, begin = max((run, begin), (best[-1][0] + rare, end - 1))
            run += letter
            known = [(best[start][0] + self.logs[letters[start:end]], start) for start in range(max(0, end - LONGEST), end)
                     if letters[start:end] in self.logs]
            best.append(max([(run, begin), *known]))
        out, end = [], len(letters)
        while end:
            out.append(letters[best[end][1]:end])
            end = best[end][1]
        return tuple(reversed(out))

    def tokens(self, host: str, path: str) -> tuple[list[str], list[str]]:
        """The words of a host without its last label, split where they run together, and those of a path."""
        labels, parts = (regex.split(APART, x.lower()) for x in (host.rpartition(".")[0], path))
        return [w for label in labels for w in self.split(label)], [w for w in parts if w]


def word_counts(urls: DataFrame, size: int) -> dict[str, float]:
    """The ``size`` most frequent words that URLs set apart themselves: in hyphenated host labels and in paths.

    Hosts count once, so a site with most pages doesn't make its name a word.
    """
    split = urls.select("host", F.explode(F.split(F.lower("host"), r"\.")).alias("label")).distinct().where("label like '%-%'")
    apart = split.select(F.explode(F.split("label", APART)).alias("word")).unionAll(
        urls.select(F.explode(F.split(F.lower("path"), APART)).alias("word")))
    rows = (apart.where(F.length("word").between(2, LONGEST)).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(size).collect())
    counts = {r["word"]: float(r["count"]) for r in rows}
    floor = max(1.0, sum(counts.values()) / 1e4)  # seeds and helpers are as good as frequent
    return counts | {w: max(counts.get(w, 0.0), floor) for w in SEEDS | HELPERS}


def token_weights(tokens: DataFrame) -> DataFrame:
    """``token`` and ``weight`` (log odds of blocking, in units of 1 / UNIT) of every word in ``tokens`` (token, blocked)."""
    seeds = tokens.sparkSession.createDataFrame([(w,) for w in sorted(SEEDS)], "token string")
    counts = keep(tokens.groupBy("token").agg(F.count_if("blocked").alias("block"), F.count_if(~F.col("blocked")).alias("allow"))
                  .join(seeds.withColumn("seed", F.lit(True)), "token", "full").fillna({"block": 0, "allow": 0, "seed": False}))
    words, block, allow = counts.agg(F.count("*"), F.sum("block"), F.sum("allow")).first()
    block, allow = (n + SMOOTHING * words for n in (block, allow))
    weight = F.log((F.col("block") + SMOOTHING) / block) - F.log((F.col("allow") + SMOOTHING) / allow)
    # A seed the data never shows would say nothing; it weighs as much as one seen once a thousand tokens.
    least = math.log(max(allow, 1000) / 1000)
    return counts.select("token", F.round(F.when(F.col("seed"), F.greatest(weight, F.lit(least))).otherwise(weight) * UNIT)
                         .cast("long").alias("weight"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, vocabulary: int = 50_000,
               url_col: str = "url") -> DataFrame:
    """``row`` (the input's columns), ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    The longest fitting rule decides; else the address is blocked if its words'
    log odds (``score``) are positive.  ``vocabulary`` bounds the dictionary that splits host
    names in tasks; a rarer word still splits off as what no other word explains, and counts like any other.
    A null URL, or one without ``://``, has an empty host and path, and is allowed.
    Rows travel with their scores, so pass on only the columns that are needed.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    words = Words(word_counts(urls, vocabulary))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words.tokens(h, p) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([a + b for a, b in found], pa.list_(pa.string())),
                 pa.array([not SEEDS.isdisjoint(a) for a, _ in found], pa.bool_())], [*batch.schema.names, "tokens", "blocked"])

    shape = f"key long, row {pages.schema.simpleString()}, host string, path string, tokens array<string>, blocked boolean"
    known = keep(urls.select(F.monotonically_increasing_id().alias("key"), "*").mapInArrow(split, shape))
    tokens = known.select("key", "blocked", F.explode("tokens").alias("token"))
    blocked, allowed = known.agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    sums = tokens.join(token_weights(tokens), "token").groupBy("key").agg(F.sum("weight").alias("sum"))
    score = F.lit(math.log((blocked + 1) / (allowed + 1))) + F.coalesce("sum", F.lit(0)) / UNIT
    guess = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return (known.join(sums, "key", "left").withColumns({"score": score, "found": matching_rule(F.col("host"), F.col("path"), rules)})
            .select("row", "host", "path", "found.rule", F.coalesce("found.verdict", guess).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page of ``root``."""
    found = judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
    return found.select("row.page_id", "host", "path", "rule", "verdict", "score")

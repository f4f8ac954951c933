"""URL parts, rules and word scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from steelyard.llm.url_filter import HELPERS, RULES, SEEDS, SMOOTHING, Words, judge_urls


def test_words_are_split_by_frequency():
    words = Words({w: 10.0 for w in SEEDS | HELPERS} | {"in": 50.0, "i": 1.0})
    assert words.split("cheappills") == ("cheap", "pills")
    assert words.split("bestonlinecasino") == ("best", "online", "casino")
    assert words.split("") == ()
    assert words.split("qzx" * 20 + "casino") == ("qzx" * 20, "casino")
    assert words.tokens("www.freebets.Example.com", "/en/Poker/f\u00fcr-1") == (["www", "free", "bets", "example"], ["en", "poker", "f\u00fcr"])


def test_parts_rules_and_scores(spark):
    urls = ["http://A.b.NET/x?y", "https://m.example.net/en/1#t", "http://example.com/de/", "http://xexample.com/de/",
            "http://w.org/fr/a", "http://w.org/fr", "http://cheappills.example.com/en/2", "http://ads-track.example.com?q=/",
            None, "no scheme/x", "x://Ünet://a/b", "http://net"]
    urls += [f"http://site{i}.example.com/en/{i}" for i in range(40)]
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    out = {r.row.id: r for r in judge_urls(spark.createDataFrame(rows, "id int, url string, host string")).collect()}
    got = [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(12)]
    assert got == [
        ("a.b.net", "/x", "net/", "block"), ("m.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("xexample.com", "/de/", None, "allow"),
        ("w.org", "/fr/a", "org/fr/", "allow"), ("w.org", "/fr", None, "allow"),
        ("cheappills.example.com", "/en/2", None, "block"), ("ads-track.example.com", "", None, "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("Ünet:", "//a/b", None, "allow"), ("net", "", None, "allow")]
    assert all(out[i].verdict == "allow" for i in range(12, len(urls)))
    assert judge_urls(spark.createDataFrame([], "id int, url string")).count() == 0


def bayes(urls):
    """A plain naive Bayes over addresses whose words are set apart by hyphens; rare words count like frequent ones."""
    words = [(h.replace(".", "-").split("-")[:-1], [w for w in p.replace("-", "/").split("/") if w]) for h, p in urls]
    blocked = [not SEEDS.isdisjoint(h) for h, _ in words]
    seen = {side: Counter(w for (h, p), b in zip(words, blocked) if b == side for w in h + p) for side in (True, False)}
    known = SEEDS | set(seen[True]) | set(seen[False])
    total = {side: seen[side].total() + SMOOTHING * len(known) for side in seen}
    weight = {w: math.log((seen[True][w] + SMOOTHING) / total[True]) - math.log((seen[False][w] + SMOOTHING) / total[False]) for w in known}
    weight |= {w: max(weight[w], math.log(max(total[False], 1000) / 1000)) for w in SEEDS}
    prior = math.log((sum(blocked) + 1) / (len(urls) - sum(blocked) + 1))
    return [prior + sum(weight[w] for w in h + p) for h, p in words]


@pytest.mark.parametrize("vocabulary", [4, 5000])
def test_rare_words_count_whatever_the_dictionary_holds(spark, vocabulary):
    """Made-up words without common parts: consonants only, so none splits into others."""
    rng = random.Random(1)

    def word():
        return "".join(rng.choice("bcdfghjklmnpqrstvwxz\u00df") for _ in range(9))

    common, telling = [word() for _ in range(300)], [word() for _ in range(6)]
    urls = []
    for i in range(600):
        bad = i % 3 == 0
        host = "-".join([rng.choice(["casino", "pills"]) if bad and i % 2 else word(), rng.choice(common)])
        urls.append((f"{host}.test", "/" + "/".join(rng.choice(telling if bad else common) for _ in range(2))))
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(urls)], "id int, url string")
    got = {r.row.id: r for r in judge_urls(pages, RULES, vocabulary).collect()}
    want = bayes(urls)
    assert all(abs(got[i].score - s) < 1e-6 and got[i].verdict == ("block" if s > 0 else "allow") for i, s in enumerate(want))
    assert sum(s > 0 for s in want) > 100  # telling words in paths block hosts without a seed, too

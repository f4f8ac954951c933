"""Main text of web pages: content elements first, and per-host repeats where a page doesn't mark its content.

A page is cut into blocks of text.  Elements that name their purpose decide:
``article`` and ``main`` hold content; menus, forms, adverts and notices never do.
Pages without text in such an element are compared with others of their host: a
suffix array over the pages' token streams finds long runs that distinct pages
share, and what these runs cover is boilerplate.  Hosts too large for one task deal
the windows of their pages out by hash instead, with the same result.  Repetition
alone would be wrong on marked pages, where articles quote each other and menus differ.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm.storage import keep

CONTENT = frozenset(("article", "main"))
#: Elements whose text is never part of an article.
DROPPED = frozenset("nav footer aside form button select textarea dialog menu noscript iframe object template svg".split())
#: Elements that stay inside a line of text; all others end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr br""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag ends, besides a paragraph, which every block ends.
ENDED = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"td", "th", "tr"}} | dict.fromkeys(("tbody", "thead", "tfoot"), {"td", "th", "tr", "tbody", "thead", "tfoot"})
TABLE = frozenset("table tbody thead tfoot tr td th caption".split())
#: Words in classes, ids and roles for what isn't content, and words that may follow them to say where or how it is shown.
#: They come first: ``sidebar-left`` names a sidebar, while ``has-sidebar`` tells what lies in a wrapper.
KINDS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent
    footer menu modal nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social
    sponsored subscribe widget""".split())
PLACES = frozenset("""area banner bar block body bottom box button buttons consent container form header icons inner item items left
    links list menu middle notice outer panel posts right section share slot small top unit widget wide wrap wrapper""".split())
LEADS = frozenset("site main page top".split())  # site-footer, main-menu
#: Kinds and elements whose articles are remarks or teasers; a form may wrap a whole page.
REMARKS = frozenset("comment comments related".split())
SEALED = DROPPED - {"form"} | {"header"}
NAME = re.compile(r"/?([a-zA-Z][\w:-]*)")
UNREAD = {n: re.compile(rf"</{n}\s*>", re.I) for n in ("script", "style", "title")}
QUOTE = re.compile(r"=\s*([\"'])")
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HOST_PAGES = 500  # pages of a host that one task may compare


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments and scripts count as tags without a name.

    Reads the page once: a tag ends at the first ``>`` outside quotes, and none begins after the last ``>``.
    """
    last = page.rfind(">")
    quotes = {q: page.rfind(q, 0, last + 1) for q in "\"'"}  # later ones can't end a value
    at = page.find("<")
    while 0 <= at < last:
        name = NAME.match(page, at + 1)
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
            yield at, end, False, "", ""
        elif name:
            end, done = name.end(), -1
            while True:
                done = page.find(">", end) if done < end else done
                value = QUOTE.search(page, end, done)
                if not value or quotes[value[1]] < value.end():
                    break
                end = page.find(value[1], value.end()) + 1
            end, kind = done + 1, name[1].lower()
            if kind in UNREAD and page[at + 1] != "/":
                closed = UNREAD[kind].search(page, end)
                end = closed.end() if closed else len(page)
                yield at, end, False, "", ""
            else:
                yield at, end, page[at + 1] == "/", kind, page[name.end():done]
        elif page[at + 1] in "!?":
            end = page.find(">", at) + 1
            yield at, end, False, "", ""
        else:
            end = at + 1  # a lone <
        at = page.find("<", end)


def _kinds(attributes: str) -> set[str]:
    """What an element's class, id and role say it is, among KINDS."""
    out = set()
    for label in " ".join("".join(m) for m in LABELS.findall(attributes)).lower().split() if "=" in attributes else ():
        first, *places = (w for w in re.split("[-_]+", label) if w) if label.strip("-_") else ("",)
        if first in LEADS and places:
            first, *places = places
        if first in KINDS and all(w in PLACES or w.isdigit() for w in places):
            out.add(first)
    return out


class _Open(NamedTuple):
    """An open element, and how text right in it is read."""

    name: str
    dropped: bool = False
    sealed: bool = False  # content elements in a dropped one stay out, too
    content: bool = False
    article: bool = False  # an article that is read is open
    header: bool = False


def _opened(name: str, attributes: str, around: _Open) -> _Open:
    kinds = _kinds(attributes)
    remark = not REMARKS.isdisjoint(kinds)
    if name in CONTENT and not remark and not (around.dropped and (around.sealed or name != "main" and around.article)):
        return _Open(name, content=True, article=around.article or name == "article")
    unwanted = (name in DROPPED or name == "header" and not around.content or kinds or remark
                or around.header and name in ("ul", "ol")) and name not in ("html", "body")  # a list in a header is a menu
    if not unwanted and not around.dropped:
        return around._replace(name=name, header=around.header or name == "header")
    return around._replace(name=name, dropped=True, sealed=around.dropped and around.sealed or name in SEALED or remark)


def blocks(page: str, marked: bool) -> list[str]:
    """A page's blocks of text in order: of its content elements if ``marked``, else of all but unwanted ones.

    A content element inside an unwanted wrapper is read all the same, unless the
    wrapper holds remarks or teasers, or an article is open around it.  Elements
    left open end where HTML ends them.
    """
    out, text, at = [], [], 0
    stack = [_Open("")]
    places: dict[str, list[int]] = defaultdict(list)  # where each name is open, and the outer ends of blocks, cells and content

    def groups(name: str) -> Iterator[list[int]]:
        yield places[name]
        if name not in INLINE:
            yield places["#block"]
        if name in ("td", "th", "caption"):
            yield places["#cell"]
        if name in CONTENT:
            yield places["#content"]

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            for group in groups(stack.pop().name):
                group.pop()

    def end_block() -> None:
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                out.append(line)
            text.clear()

    def last(name: str) -> int:
        return places[name][-1] if places[name] else 0

    for start, end, closing, name, attributes in tags(page):
        if start > at and not stack[-1].dropped and (stack[-1].content or not marked):
            text.append(page[at:start])
        at = end
        if not name:
            continue
        if name == "br":
            text.append(" ")
        elif name not in INLINE:
            end_block()
        if closing:
            # A stray end tag reaches no further than the cell or content element around it.
            bound = 0 if name in CONTENT else max(last("#content"), last("#block") if name in INLINE else 0 if name in TABLE else last("#cell"))
            if last(name) > bound:
                close(last(name))
        elif name not in VOID:
            if name not in INLINE:
                while stack[last("#block")].name in ("p", *ENDED.get(name, ())):
                    close(last("#block"))
            if not attributes.endswith("/"):
                stack.append(_opened(name, attributes, stack[-1]))
                for group in groups(name):
                    group.append(len(stack) - 1)
    if not stack[-1].dropped and (stack[-1].content or not marked):
        text.append(page[at:])
    end_block()
    return out


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the number of tokens compared."""
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    n, span = len(values), 1
    while True:
        following = np.full(n, -1, np.int64)
        following[:max(0, n - span)] = rank[span:]
        order = np.lexsort((following, rank))
        new = np.ones(n, bool)
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (following[order][1:] != following[order][:-1])
        rank[order] = np.cumsum(new) - 1
        if new.all() or span >= n:
            return order
        span *= 2


def shared_runs(tokens: np.ndarray, page: np.ndarray, least: int) -> np.ndarray:
    """Which tokens lie in a run of ``least`` or more that another page holds too; ``page`` numbers each token's page."""
    covered = np.zeros(len(tokens) + 1, np.int64)
    if len(tokens) < least:
        return covered[:-1].astype(bool)
    order = suffix_array(tokens)
    windows = np.lib.stride_tricks.sliding_window_view(tokens, least)
    whole = order[order <= len(tokens) - least]
    whole = whole[page[whole] == page[whole + least - 1]]  # a run never crosses pages
    if not len(whole):
        return covered[:-1].astype(bool)
    new = np.concatenate(([True], (windows[whole[1:]] != windows[whole[:-1]]).any(1)))
    group = np.cumsum(new) - 1  # neighbours in the suffix array that share ``least`` tokens
    first = page[whole[new]]
    several = np.bincount(group, weights=page[whole] != first[group]) > 0
    starts = whole[several[group]]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + least, -1)
    return np.cumsum(covered[:-1]) > 0


def own_text(lines: list[str], shared: np.ndarray) -> str:
    """A page's text without the blocks that ``shared`` words cover for the most part."""
    kept, at = [], 0
    for line in lines:
        n = len(line.split())
        if 2 * shared[at:at + n].sum() < n:
            kept.append(line)
        at += n
    return "\n".join(kept)


def unique_blocks(pages: list[list[str]], least: int) -> list[str]:
    """Each page's text without blocks that runs shared between the pages cover for the most part."""
    words = [" ".join(page).split() for page in pages]
    flat = [w for page in words for w in page]
    tokens = pd.factorize(np.array(flat, object))[0] if flat else np.zeros(0, np.int64)
    sizes = [len(page) for page in words]
    shared = shared_runs(tokens, np.repeat(np.arange(len(pages)), sizes), least)
    return [own_text(page, part) for page, part in zip(pages, np.split(shared, np.cumsum(sizes)[:-1]))]


def compare_spread(pages: DataFrame, least: int, shape: str) -> DataFrame:
    """What ``unique_blocks`` gives for each host of ``pages``, with every host spread over all tasks."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, page, lines in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = " ".join(lines).split()
                hashes = [xxhash.xxh3_128_digest(" ".join([host, *words[i:i + least]])) for i in range(len(words) - least + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array([page] * len(hashes), pa.binary()),
                                                  pa.array(range(len(hashes)), pa.int32())], ["window", "page", "at"])

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lines, starts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                shared = np.zeros(len(" ".join(lines).split()), bool)
                for i in starts or ():
                    shared[i:i + least] = True
                texts.append(own_text(lines, shared))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    dealt = pages.select("host", "page", "lines").mapInArrow(windows, "window binary, page binary, at int")
    # Stored, so that the join can split a window that most pages of a host hold.
    repeated = keep(dealt.groupBy("window").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a <> b").select("window"))
    starts = dealt.join(repeated, "window").groupBy("page").agg(F.collect_set("at").alias("starts"))
    return pages.join(starts, "page", "left").select("page_id", "url", "lines", "starts").mapInArrow(trim, shape)


def extract_main_text(pages: DataFrame, least: int = 8, host_pages: int = HOST_PAGES, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    Blocks are joined by a line break; white space inside one is a single space,
    and character references are decoded.  Null HTML gives an empty text.  Pages
    of a null URL form a host of their own.  On unmarked pages, a run of ``least``
    words that two pages of a host share is boilerplate; equal rows are one page.
    Hosts with more than ``host_pages`` unmarked rows are compared by many tasks.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                        host.alias("host"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines = [], []
            for page in batch.column(2).to_pylist():
                texts.append("\n".join(blocks(page, True)))
                lines.append(None if texts[-1] else blocks(page, False))  # no content element with text: the host decides
            keys = [None if own is None else xxhash.xxh3_128_digest(repr(row)) for own, row in zip(
                lines, zip(*(c.to_pylist() for c in batch.columns[:3])))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), pa.array(texts, pa.string()), pa.array(keys, pa.binary()),
                                              pa.array(lines, pa.list_(pa.string()))], ["page_id", "url", "host", "text", "page", "lines"])

    ids = f"page_id {dict(rows.dtypes)['page_id']}, url string"
    shape = f"{ids}, text string"
    parsed = keep(rows.mapInArrow(parse, f"{ids}, host string, text string, page binary, lines array<string>"))
    content = parsed.where("page is null").select("page_id", "url", "text")
    rest = parsed.where("page is not null").select("page_id", "url", "host", "page", "lines")
    large = keep(rest.groupBy("host").count().where(F.col("count") > host_pages).select("host"))

    def compare(group: pa.Table) -> pa.Table:
        lines = dict(zip(group["page"].to_pylist(), group["lines"].to_pylist()))
        texts = dict(zip(lines, unique_blocks(list(lines.values()), least)))
        return pa.table({"page_id": group["page_id"], "url": group["url"],
                         "text": pa.array([texts[p] for p in group["page"].to_pylist()], pa.string())})

    small = rest.join(large, "host", "left_anti").groupBy("host").applyInArrow(compare, shape)
    return content.unionByName(small).unionByName(compare_spread(rest.join(large, "host", "left_semi"), least, shape))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page of ``root``."""
    out = extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

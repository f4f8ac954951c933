"""Block extraction, shared runs against brute force, and whole pages; all markup is made up for these tests."""

from __future__ import annotations

import random
import time

import numpy as np

from steelyard.llm.main_text import blocks, extract_main_text, shared_runs, suffix_array


def test_content_elements_decide():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><ul><li>Home</li></ul></nav>
      <div class="ad">Buy <b>now</b></div><article><h1>Bars &amp; rods</h1><script>var t = "</p>";</script>
      <p><b>First<br>line &lt;b&gt; <i>of</i> a<p>Second&nbsp; one<!-- <p>no</p> --></p><div id="comments"><div>Me too</div> x</div>
      <section class="news"><p>Third</p></section></article><footer>&copy; us</footer></body></html>"""
    assert blocks(page, True) == ["Bars & rods", "First line <b> of a", "Second one", "Third"]
    assert blocks("", True) == [] and blocks("<article>cut off <b", True) == ["cut off <b"]
    assert blocks("<p>a<aside>b</aside>c", False) == ["a", "c"]


def test_content_in_unwanted_wrappers():
    assert blocks('<div class="layout has-sidebar"><article>Bars</article></div>', True) == ["Bars"]
    page = """<form id="page"><div class="sidebar menu"><p>Home</p><{0}><p>Bars</p><div class="share">Send</div>rods</{0}><p>Map</p>
      </div>Login</form><p>Us</p>"""
    assert blocks(page.format("article"), True) == blocks(page.format("main"), True) == ["Bars", "rods"]
    assert blocks(page.format("main"), False) == ["Bars", "rods", "Us"]
    assert blocks('<main>Top<div class="notice"><article>Bars</article>x</div>end</main>', True) == ["Top", "Bars", "end"]
    remarks = '<div class="widget"><div id="comments"><article>Me too</article></div></div><aside><article>More</article></aside>'
    assert blocks(f"<main><article>Bars</article>{remarks}</main>", True) == ["Bars"]
    assert blocks('<article>Bars<div class="promo"><article>More</article></div></article>', True) == ["Bars"]


def test_elements_left_open_end_where_html_ends_them():
    assert blocks('<article><p class="ad">Buy<p>Bars<ul><li class="share">Send<li>rods</ul>end</article>', True) == ["Bars", "rods", "end"]
    assert blocks('<article><div><p class="ad">Buy</div>Bars<table><tr><td class="ad">Buy<td>rods<tr><td>coils</table>x', True) == [
        "Bars", "rods", "coils", "x"]
    assert blocks('<article><dl><dt class="promo">Buy<dd>Bars</dl><b>o<i>n</b>e</i></div> two</article>three', True) == ["Bars", "one", "two"]
    assert blocks("<article>a < b <p title='>' class=\"x>y\">c</p><p it's>d</p><p title='e>f</p></article>", True) == ["a < b", "c", "d", "f"]


def test_labels_name_what_an_element_is():
    page = "<article>{}</article>"
    for label in ("sidebar-left", "comment-section", "advertisement-top", "ad-slot-2", "site_footer", "main-menu", "x related-posts"):
        assert blocks(page.format(f'Bars<div class="{label}">Out</div>'), True) == ["Bars"], label
    for label in ("has-sidebar", "share-price", "menu-of-the-day", "social-science", "-", "adverse", "main-text"):
        assert blocks(page.format(f'Bars<div class="{label}">In</div>'), True) == ["Bars", "In"], label
    assert blocks("<main><header><h1>Bars</h1><ul><li>Home</ul></header>rods</main>", True) == ["Bars", "rods"]


def test_broken_pages_take_linear_time():
    began = time.monotonic()
    for part in ("<a ", "<a x=\"", "<a x='>", "<b>", "<p><b>", "<!-- ", "<div><p class=ad>", "</i>", "<a x=\"'\" ", "< ", "<script>", "<td></div>"):
        blocks(part * 100_000, False)
        blocks("<article>" + part * 100_000 + ">'\">", True)
    assert time.monotonic() - began < 60


def test_suffix_array_and_shared_runs():
    rnd = random.Random(5)
    tokens = np.array([rnd.randrange(3) for _ in range(300)])
    page = np.sort([rnd.randrange(6) for _ in range(300)])
    assert suffix_array(tokens).tolist() == sorted(range(300), key=lambda i: tokens[i:].tolist())
    expected = np.zeros(300, bool)
    for i in range(296):
        for j in range(296):
            if page[i] == page[i + 4] != page[j] == page[j + 4] and (tokens[i:i + 5] == tokens[j:j + 5]).all():
                expected[i:i + 5] = True
    assert (shared_runs(tokens, page, 5) == expected).all()


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    menu, note = "<div>Home Prices Orders Contact Help Map</div>", "<p>We sell bars to everybody who asks for them.</p>"
    rows = [(i, f"http://a.example/{i}", f"{menu}<p>{' '.join(f'w{i}x{k}' for k in range(9))}.</p>{note}", "x") for i in range(6)]
    rows += [(10, "http://b.example/", f"{menu}<p>Only one.</p>", "x"), (11, None, None, "x"), (12, "u", "", "x"),
             (13, "http://a.example/13", f"<main>{note}</main>", "x"), (13, "http://a.example/13", f"<main>{note}</main>", "x")]
    story = "<div>The story of 9 bars.</div>"
    rows += [(14, "http://c.example/", f'{story}<div id="comments"><article>Me too</article></div>', "x"),
             (15, "http://d.example/", f"<!-- <main> -->{story}", "x")]
    out = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string"), least=5).collect()
    assert len(out) == len(rows)
    texts = {r.page_id: r.text for r in out}
    assert texts[3] == " ".join(f"w3x{k}" for k in range(9)) + "."
    assert texts[10].endswith("Map\nOnly one.") and texts[11] == texts[12] == ""
    assert texts[13] == "We sell bars to everybody who asks for them."
    assert texts[14] == texts[15] == "The story of 9 bars."
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_large_hosts_are_compared_whole(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>{' '.join(f'w{i}x{k}' for k in range(9))}.</p><p>Pair {i % 20} is one of a kind here.</p>")
            for i in range(40)]
    rows += [rows[0], (50, "http://b.example/", "<p>Pair 1 is one of a kind here.</p>"), (51, "http://b.example/1", "<p>Short</p>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    whole, spread = (sorted(map(tuple, extract_main_text(pages, 8, n).collect())) for n in (500, 1))
    assert whole == spread and len(spread) == len(rows)
    assert [text for i, _, text in spread if i < 40] == [" ".join(f"w{i}x{k}" for k in range(9)) + "." for i in [0, *range(40)]]
    assert spread[-2][2] == "Pair 1 is one of a kind here."

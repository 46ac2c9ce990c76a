"""Main text of pages that the tests build, and of pages whose mark was taken away."""

from __future__ import annotations

import itertools
import os

from tillguard.llm.main_text import best_stretch, main_text, page_weights, with_main_text

PAGE = """<html><head><title>Name</title><style>p{}</style></head><body><nav><ul><li><a href="/x">Some shop links here</a></li></ul></nav>
<div class="ad">Buy these shoes now, they are cheap and good.</div>%s<h1>A &amp; B</h1><p>First <b>b</b>old\n\tline of the text&nbsp;here.
<p>Second part<script>var x = "</p>";</script> goes on.<aside>Not this aside.</aside><ul><li>a point of the list</li></ul>
<p>And the last words of the story.</p>%s<div id="comments"><p>I like this very much, thank you all for it.</p></div><footer>&copy; shop 2020</footer></body></html>"""
TEXT = "A & B First bold line of the text\xa0here. Second part goes on. a point of the list And the last words of the story."


def test_pages_without_labels():
    assert main_text(PAGE % ("<article>", "</article>"), {}) == TEXT
    assert main_text(PAGE % ("", ""), {}) == TEXT
    assert main_text("<p>open <b>tags", {}) == "open tags"
    assert main_text("", {}) == main_text("<nav>a b c</nav>", {}) == main_text("<br><br>", {}) == ""
    assert main_text("words only &lt;here", {}) == "words only <here"


def test_best_stretch_equals_all_stretches():
    for scores in itertools.product((-2.0, -1.0, 1.0, 3.0), repeat=5):
        first, end = best_stretch(list(scores))
        assert sum(scores[first:end]) == max(0, max(sum(scores[i:j]) for i in range(5) for j in range(i + 1, 6)))


def test_unmarked_pages_keep_their_article(spark, sf001):
    """Weights from two thirds of the pages find the article of the others after its mark is gone."""
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    weights = page_weights(pages.where("page_id % 3 > 0"))
    held = pages.where("page_id % 3 = 0")
    bare = held.selectExpr("page_id", "url", "regexp_replace(html, '</?article>', '') as html")
    of = lambda rows: {r.page_id: r.text for r in with_main_text(rows, weights).collect()}
    marked, found = of(held), of(bare)
    assert marked == found and all(found.values()) and len(found) > 10


def test_learned_names(spark):
    """A name that labelled pages have only outside their text keeps its text out of others."""
    page = '<body>%s<p>one two three four</p><div class="teaser"><p>read on at our new site about it</p></div>%s<div class="teaser">x</div></body>'
    pages = [(i, page % ("<article>", "</article>") if i else page % ("", "")) for i in range(9)]
    pages = [(i, html.replace("</p><div", "</p></article><div", 1) if i else html) for i, html in pages]
    frame = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string")
    assert {r.text for r in with_main_text(frame).collect()} == {"one two three four"}


def test_odd_pages(spark):
    long = "<article>" + "<p>many words here</p>" * 30_000 + "</article>"
    rows = [(1, None, None, "t"), (1, "u", "", "t"), (2, "v", long, "t"), (3, "w", "<" * 5000, "t"), (None, "x", "<p>plain</p>", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.url: r for r in with_main_text(pages).collect()}
    assert len(got) == 5 and got[None].text == got["u"].text == "" and got["x"].text == "plain"
    assert got["v"].n_chars == 16 * 30_000 - 1
    assert not with_main_text(pages.limit(0)).collect()

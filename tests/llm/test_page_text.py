"""Main texts of small made-up pages: markup that names its purpose, sites that repeat themselves, and broken HTML."""

from __future__ import annotations

import random

import pytest

from cinelake.llm import page_text
from cinelake.llm.page_blocks import Page

SCHEMA = "page_id long, url string, html string, text long"  # the last one is a column of its own


def _article(html):
    return page_text.Article.of(html).text("", set())


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text &lt; 5", "just text < 5"),
        ("<article><h1>A &amp; B</h1><p>one<br>two <b>bo</b>ld</p>\n<p> </p>tail</article><footer>x</footer>", "A & B\none two bold\ntail"),
        ("<nav><li>Home</nav><p>first<p>sec\n ond", "first\nsec ond"),
        ('<article><p><b>open<br><p>next</b> on</p><script>var t="</p>";</script></article', "open\nnext on"),
        ("<body class='has-sidebar'><form><main><h1>T</h1><ul><li>a<li>b</ul></main></form>", "T\na\nb"),
        ("<article><header><h1>T</h1></header><p>x</p><footer>by me</footer></article><section class=comments><article>nice</article></section>", "T\nx"),
        ("<article><h1>T</h1>x</article><section><article><h3>Read more</h3></article></section>", "T\nx"),
        ("<div id='cookieConsent'>We use cookies</div><div class='content comments-open'><h1>T</h1>x</div><div class='ad-300'>buy</div>", "T\nx"),
        ("<!-- c --><article>a<table><tr><td>1<td>2<tr><td>3</table>b</article>", "a\n1\n2\n3\nb"),
        ("<title>t</title><p>unclosed &copy &middot; &#x41;<", "unclosed © · A<"),
    ],
)
def test_markup(html, text):
    assert _article(html) == text


def test_a_site_shows_its_own_furniture(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["red", "oak", "sea", "sun", "elm", "owl", "ink", "fog"]) for _ in range(n))
    pages, want = [], {}
    for k in range(40):  # no element or class says what is what
        lines = [words(30), words(12)]
        html = (
            f"<div class=x1><span>Start</span><span>Map {k}</span></div><div class=x2><h2>{lines[0]}</h2><p>{lines[1]}</p></div>"
            f"<div class=x3>All rights reserved {1990 + k}</div>"
        )
        pages.append((k, f"https://www.one.example/{k}", html, k))
        want[k] = "\n".join(lines)
    copy = "<article><div class=body><p>The same long text.</p></div><p>And more of it, as it is.</p></article>"
    for k in range(100, 130):  # a text that a site has many times, with other menus around it
        pages.append((k, "http://two.example/a", f"<nav>{words(3)}</nav>{copy}", None))
        want[k] = "The same long text.\nAnd more of it, as it is."
    pages += [(200, None, pages[0][2], 1), (201, "http://[bad", None, 1), (202, "http://one.example/", "", 1), (203, "http://three.example/", "<nav>x</nav>", 1)]
    want |= {200: "Start" + "Map 0\n" + want[0] + "\nAll rights reserved 1990", 201: "", 202: "", 203: ""}
    pages += pages[:2]  # repeated rows
    got = page_text.extracted_texts(spark.createDataFrame(pages, SCHEMA).repartition(6)).collect()
    assert len(got) == len(pages)
    assert {r.page_id: r.text for r in got} == want
    assert all(r.n_chars == len(r.text) for r in got)
    assert page_text.extracted_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_and_deep_pages():
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    assert _article(deep) == "x"
    assert len(Page("<p>" + "word " * 400_000).blocks[0][0]) == 5 * 400_000 - 1

"""Main texts of pages. All pages are made up for the tests."""

import random

import pytest

from arbor.llm.main_text import extract_main_text, main_text

LONG = "A sentence of the article that goes on for a while, as sentences in articles do."
AROUND = ('<header><a href="/">Site name</a></header><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>', '<div class="ad">Buy two, get one free today, only while our stocks last, so hurry up!</div>')
BELOW = ('<section id="comments"><article class="comment"><p>A reader disagrees at some length with everything said above.</p></article></section>'
         '<aside><p>Also on this site: a long description of another article.</p></aside><form><label>Your name</label><input></form>'
         '<footer>All rights reserved, and a long line on who holds them.</footer>')


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("just text", "just text"), ("<script>var t = '<p>no</p>';</script>", ""),
    (f"<article><h1>Title</h1><p><b>{LONG}<br><p>Short.</article>", f"Title {LONG} Short."),
    (f"<main><h1>T&eacute;l&amp;</h1><div class=\"has-sidebar\"><p>a<b>b</b>&nbsp; c\n d</p></div><div class='cookie-notice'>{LONG}</div></main>", "Tél& ab c d"),
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><div class=shareTools>Share this</div><p>End", f"Title {LONG} End"),
    (f"<div id=top><a>Start</a> <a>Shop</a></div><h1>Title</h1><div><p>{LONG}</p><h2>Part</h2><p>{LONG}</p></div><div><a>More</a></div>", f"Title {LONG} Part {LONG}"),
    ("<article>x <![if !IE]> y <!x> z <!-- gone --> <![CDATA[ c ]]> end", "x y z end"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_page_around_the_article_is_left_out(container):
    body = f"<h1>Title</h1><p>{LONG}</p><ul><li>One</li><li>Two</li></ul><p>{LONG}</p>"
    page = f"<html><head><title>Title</title></head><body>{''.join(AROUND)}<{container}>{body}</{container}>{BELOW}</body></html>"
    assert main_text(page) == f"Title {LONG} One Two {LONG}"


def test_broken_pages_do_not_fail():
    rng = random.Random(4)
    bits = ["<", ">", "<p", "</", "<!", "<!-", "-->", "<![", "]]>", "<a href='", '"', "&#", "&amp", ";", "<script>", "</div>", "<article>", "<title>", "<?", "text ", "=", "\x00"]
    for _ in range(3000):
        assert isinstance(main_text("".join(rng.choice(bits) for _ in range(rng.randint(1, 25)))), str)


def test_pages_table(spark):
    rows = [(1, "u", f"<article>{LONG}</article>", "x"), (2, None, None, "x"), (2, None, None, "x"), (3, "v", "<article>" + f"<p>{LONG}" * 5000, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted((r.page_id, r.url, r.text) for r in extract_main_text(pages).collect())
    assert got == [(1, "u", LONG), (2, None, ""), (2, None, ""), (3, "v", " ".join([LONG] * 5000))]
    assert extract_main_text(pages.where("page_id < 0")).collect() == []

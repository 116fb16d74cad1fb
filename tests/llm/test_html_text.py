"""Main texts of hand-written pages, and of stored ones whose article is known by its tags."""

from __future__ import annotations

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from channelsync.llm.html_text import extracted, main_text

LONG = "This sentence of the story has enough words to be told from a menu or a button on the page."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<p>", ""),
        (f"<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>two</b>&nbsp;x<p>y</article>", "A & B\nOne two x\ny"),
        (f"<article><p>a<br>b</p><script>if (1 < 2) '<p>no'</script><!-- <p>no --><p title='>'>c</p></article>", "a b\nc"),
        (f"<article><p>kept</p><div class='comments'><p>{LONG}</p></div><p>end</p></article><footer>{LONG}</footer>", "kept\nend"),
        (f"<article><p>kept</p><aside>{LONG}</aside><form><input><p>{LONG}</form></article>", "kept"),
        (f"<header><h1>Site</h1></header><div id=sidebar><p>{LONG}</div><main><header>Head</header>Text</main>", "Head\nText"),
        (f"<div><a>Home</a></div><div><a>News</a></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
        ("<article><p>1 < 2 and &lt;b&gt; &am", "1 < 2 and <b> &am"),
        ("<article><p class='shadow'>kept</p><a href='x", "kept"),
        ("<article><p>See <a class='related'>this</a> page.</p><p>Second</p></article>", "See this page.\nSecond"),
        ("<article><p><i class='fa fa-share'></i>One</p><p><a class='share'><b>Share</b></a></p><p>Two</p></article>", "One\nTwo"),
        ("<article><p>One <i class='share'>x<p>Two</p><span class='ad'><span>a</span> b</span><p>Three</article>", "One x\nTwo\nThree"),
        ("<body class='sidebar'><div class='content with-sidebar'><article><p>One</article>", "One"),
        ("<div id='nav'><main>One</main></div><div class='comments'><article>Two</article></div>", "One"),
        (f"<body class='no-sidebar'><div class='content with-sidebar'><p>{LONG}</p></div><div class='site-footer'>{LONG}</div>", LONG),
        (f"<div class='x related-posts'>{LONG}</div><p data-id='menu'>{LONG}</p>", LONG),
        (f"<article><p>One</p><div class='advert-container'>{LONG}</div><ul class='comment-thread'><li>{LONG}</ul><div id='disqus_thread'>{LONG}</div>", "One"),
        ("<article><p>So <math><semantics><mrow><mi>a</mi><mo>=</mo><mn>1</mn></mrow><annotation>a=1</annotation></semantics></math> holds.", "So a=1 holds."),
        ("<article><a class='related'><div>Other</div></a><p>One</p></article>", "One"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_short_blocks_of_a_page_without_article():
    """List items, dialogue and a title stay; a menu and its heading go."""
    links = "".join(f"<div><a href='/{k}'>Part {k}</a></div>" for k in range(4))
    menu = f"<div>Menu</div>{links}"
    text = ["A short title", LONG * 3, "Two eggs", "Some flour and milk", "Salt", "Who is there?", "Me.", "Come in, then!", LONG, "The end"]
    body = "".join(f"<div>{line}</div>" for line in text)
    assert main_text(f"<body>{menu}{body}<nav>{links}</nav>{links}<div>Imprint</div>") == "\n".join(text)
    assert main_text(f"<body>{menu}<div>Two eggs</div><div>Salt</div><div>Milk</div>") == "Two eggs\nSalt\nMilk"


def test_very_long_and_broken_pages():
    assert main_text("<article>" + "<p>x" * 50000) == "\n".join("x" * 50000)
    for page in ("<" * 50000, "<a '" * 20000, '<p "' * 20001, "<!--" * 20000, "&" * 50000):
        main_text(page)


def test_stored_pages(spark):
    """Their articles hold nothing but headings and paragraphs."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "pages.parquet"))
    rows = pages.select("html", extracted(F.col("html")).alias("text")).collect()
    assert len(rows) == pages.count()
    for r in rows:
        article = re.search("<article>(.*?)(?:</article>|$)", r.html or "", re.DOTALL)
        parts = re.split("</?(?:p|h1)>", re.sub("</?b>|<br>", " ", article[1])) if article else []
        lines = (" ".join(html.unescape(p).split()) for p in parts)
        assert r.text == "\n".join(x for x in lines if x)
    assert pages.limit(0).select(extracted(F.col("html"))).count() == 0

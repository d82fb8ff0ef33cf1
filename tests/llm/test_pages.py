"""Main text of web pages. All pages here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from orderlens.llm import pages

TREE = pages.grow(*pages.labelled_blocks())
LONG = "This paragraph says enough about the matter to be read as a part of the article itself, and then goes on a little."

ARTICLE = f"""<!DOCTYPE html><html><head><title>News</title><style>p {{margin: 0}}</style><script>var a = "<p>no</p>";</script></head>
<body class="with-sidebar"><header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you.</div><article><header><h1>A   title
&amp; more</h1></header><p><b>{LONG}<br>After the break.<p>Short.</p><!-- <p>hidden</p> --><p>With a <a href="/c">link to
another page</a> in it.</p><aside>Also on this site</aside><form><label>Mail</label><button>Subscribe</button></form><p>The end &#8212;
caf&eacute;.</p><section id="comments"><p>{LONG}</p></section></article><footer>&copy; Someone</footer></body></html>"""


def test_article_without_its_surroundings():
    assert pages.main_text(ARTICLE, TREE).split("\n") == [
        "A title & more", f"{LONG} After the break.", "Short.", "With a link to another page in it.", "The end — café.",
    ]


def test_page_without_named_parts_is_told_by_words_and_links():
    menu = "".join(f'<div><a href="/{i}">Topic {i}</a></div>' for i in range(5))
    page = f"<body>{menu}<div>Buy one now and save</div><h2>A title of its own</h2><div>{LONG}</div><div>{LONG}</div>{menu}<div>All rights reserved</div>"
    assert pages.main_text(page, TREE) == f"A title of its own\n{LONG}\n{LONG}"


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "</p></div>", "<!--", "<script>x", "<a href='", "&#xD800;&#0;", "<nav>" * 5000])
def test_odd_pages_give_no_text_or_their_own(html):
    assert len(pages.main_text(html, TREE)) <= 2


def test_unclosed_elements_and_quotes():
    assert pages.main_text(f"<article><p title=it's>{LONG}<p title='x>y' class=lead>More <i>words", TREE) == f"{LONG}\nMore words"
    assert pages.main_text(f"<nav><a href=/>Home<article><p>{LONG}", TREE) == LONG


def test_columns_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, ARTICLE), (1, ARTICLE), (2, None)], "page_id long, html string").withColumn("text", F.lit("own"))
    got = rows.select("page_id", "text", pages.extracted("html").alias("main")).orderBy("page_id").collect()
    assert [(r["page_id"], r["text"], bool(r["main"])) for r in got] == [(1, "own", True), (1, "own", True), (2, "own", False)]
    assert rows.limit(0).select(pages.extracted("html")).collect() == []


def test_every_article_of_the_given_pages_is_found_whole(spark, sf0001, tmp_path):
    for row in spark.read.parquet(f"{sf0001}/pages.parquet").select("html", pages.extracted("html").alias("text")).collect():
        inside = row["html"].split("<article>")[1].split("</article>")[0]
        assert row["text"].split() == pages.unescape(pages.re.sub("<[^>]*>", " ", inside)).split()

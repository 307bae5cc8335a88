"""Main text of pages made up for the test."""

from __future__ import annotations

import pytest

from tidemark.llm import main_text
from tidemark.llm.page_examples import example_pages

PAGE = """<!DOCTYPE html><html><head><title>River | News</title><style>p{}</style></head><body class="has-sidebar">
<header class="site-header"><a href="/">Daily News</a><p>Since 1900</p></header><nav><ul><li><a href="a">Home</a><li><a href="b">World</a></ul></nav>
<div class="cookie-banner">We use cookies to make this site better for everyone who visits it.</div>
<main><article><h1>River rises</h1><p title="a > b">The river rose <a href=x>by two metres</a> on&nbsp;Monday
   night.</p><p>No one was <b>hu</b>rt.<p>Rain.<div class="ad">Buy our umbrellas now, the best in town.</div><!-- <p>old</p> -->
<p>1 &lt; 2 and x < y &amp; so on<br>end</p><script>document.write("</p><p>not text</p>")</script></article>
<section id="comments"><p>Anna</p><p>I saw it myself and it was much higher than in the last year or the year before.</p></section></main>
<aside><p>More about rivers</p></aside><form><label>Your mail</label><textarea>write here</textarea></form><footer>Copyright</footer></body></html>"""


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train(spark, example_pages())


def test_article_without_the_rest(spark, tree):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (1, "u", PAGE), (5, "u", PAGE.replace("Rain.", "Rain. " * 50_000))]
    pages = spark.createDataFrame([(*r, "t", "k") for r in rows], "page_id long, url string, html string, text string, key string")
    got = sorted(map(tuple, main_text.extract_text(pages, tree).select("page_id", "text").collect()))
    want = "River rises The river rose by two metres on Monday night. No one was hurt. Rain. 1 < 2 and x < y & so on end"
    assert got[:5] == [(1, want), (1, want), (2, ""), (3, ""), (4, "")]
    assert got[5] == (5, want.replace("Rain.", " ".join(["Rain."] * 50_000)))
    assert main_text.extract_text(pages.limit(0), tree).count() == 0


def test_unseen_pages(tree):
    examples = example_pages(300, seed=99)
    right = {True: [], False: []}
    for html, kept in examples:
        blocks = main_text.blocks_of(html)
        told = any(b.article or b.other for b in blocks)
        for block, keep in zip(blocks, tree(main_text.features_of([blocks])).tolist()):
            right[told].append(keep == (block.text in kept))
    assert sum(right[True]) > 0.99 * len(right[True])
    assert sum(right[False]) > 0.9 * len(right[False])  # pages whose markup tells nothing

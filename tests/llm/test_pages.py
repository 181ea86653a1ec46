"""Page text extraction and site boilerplate on pages made up for these tests."""

from __future__ import annotations

import random

import pytest

from geoenrich.llm import page_text, site_lines
from geoenrich.llm.page_blocks import leaf_blocks


@pytest.fixture(scope="module")
def tagger():
    return page_text.trained_tagger()


def test_held_out_pages(tagger):
    rng = random.Random(99)
    right = total = 0
    for _ in range(150):
        blocks, labels = page_text.labelled_page(rng)
        right += sum(a == b for a, b in zip(tagger.decode(blocks), labels, strict=True))
        total += len(labels)
    assert right / total > 0.97


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you.</div><!-- ad --><div class="ad">Buy this now.</div>
<article><h1>A   title &amp; more</h1><p><b>First paragraph,<br>with a break.<p>Of.</p><p>Caf&eacute; &lt;tag&gt;
 and the rest of a longer sentence.</p></article><aside>Read also this other story.</aside>
<section class="comments"><p>I do not agree with the author at all.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; site &middot; all rights.</footer></body></html>"""


def test_extracts_the_article(spark, tagger):
    rows = [(PAGE, 1), (None, 2), ("", 3), ("<p", 4), ("<article><p>" + "long text " * 40_000 + "</p></article>", 5)]
    pages = spark.createDataFrame(rows, "html string, text int")
    got = {r.text: r.t for r in pages.select("text", page_text.main_text(pages, tagger=tagger).alias("t")).collect()}
    assert got[1] == "A title & more\n\nFirst paragraph, with a break.\n\nOf.\n\nCafé <tag> and the rest of a longer sentence."
    assert got[2] == got[3] == got[4] == ""
    assert len(got[5]) == 399_999
    assert pages.limit(0).select(page_text.main_text(pages, tagger=tagger)).count() == 0


def test_blocks_of_broken_markup():
    texts = [b.text for b in leaf_blocks("<ul><li>a<li>b</ul></div>c<script>x<p>y</script><p>d &am")]
    assert texts == ["a", "b", "c", "d &am"]


def test_drops_lines_by_share_of_their_host(spark):
    rows = [(i, "a", [f"text {i}", "menu", "menu", "rare" if i < 5 else f"own {i}"]) for i in range(60)]
    rows += [(100 + i, "b", ["menu", f"b {i}"]) for i in range(3)] + [(150, "lone", ["menu", "text"])]
    rows += [(200 + i, None, ["none", None, f"n {i}"]) for i in range(6)] + [(300, "c", None), (301, "c", []), (0, "a", rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    got = {r.page_id: r.lines for r in site_lines.drop_site_lines(pages, "host", "lines").collect()}
    assert got[0] == ["text 0", "rare"]  # on 6 of 61 pages, under the limit
    assert got[7] == ["text 7", "own 7"]
    assert got[100] == ["b 0"] and got[150] == ["menu", "text"]  # small sites repeat lines too; one page repeats none
    assert got[203] == ["n 3"]
    assert (got[300], got[301]) == (None, [])
    assert site_lines.drop_site_lines(pages.limit(0), "host", "lines").count() == 0

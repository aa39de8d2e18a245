"""Page text and vector search on small built tables."""

import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapshot_history.llm import html_text, queries, topk

PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies on this site, and you can say yes or no to them.</div>
<nav><a href="/">Home</a> <a href="/x">More</a></nav><article><header><h1>A &amp; B</h1></header><p>First <b>par</b>agraph
of the text, long enough.<p>Short.<aside>Read this other article as well, it is good!</aside><p>Last&nbsp;one.</article>
<section id="comments"><p>Great article, thank you for writing all of this down for us.</p></section>
<footer>All rights reserved</footer></body></html>"""

LONG = "This is the text of the article, and it goes on for so many words that no menu or button would hold them."


def test_article_is_told_from_boilerplate(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (None, "w", "<p>unclosed <a href='"), (1, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = "A & B First paragraph of the text, long enough. Short. Last one."
    found = [tuple(r) for r in html_text.extract_pages(pages).collect()]
    assert found[0] == found[4] == (1, "u", text, len(text))
    assert found[1:3] == [(2, None, "", 0), (3, "v", "", 0)] and len(found) == 5
    assert html_text.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    # The page's own class speaks of a sidebar, but the text is no sidebar.
    ('<body class="sidebar-left"><div class="wrap has-sidebar"><p>The text of the page is here.</p></div></body>',
     "The text of the page is here."),
    # What a list item, a cell or a paragraph is holds for all blocks in it, also without end tags.
    ('<article><p>One.<ul><li>Two.<li class="ad">Buy<p>this now, it is good.</p><li>Three.</ul></article>', "One. Two. Three."),
    ('<table><tr><td class="menu"><p>Home of all the links we have.</p><td><p>A cell with the text of the page.</table>',
     "A cell with the text of the page."),
    ('<article><p class="notice">Mind the step.<br>Mind the gap.</p>Text.</article>', "Text."),
    # Elements that are closed at once or never hide nothing behind them.
    ('<article><svg class="x"/>Before <button>the end.</article>', "Before the end."),
    ('<article><p title="a hidden gem">Seen.</p><p hidden>Not seen.</p><div style="display: none">Nor this.</div></article>',
     "Seen."),
    # Page builders call every part of a page a widget, also the one with the article.
    ('<div class="elementor-widget elementor-widget-text-editor"><div class="elementor-widget-container"><p>The text of the'
     ' article stands in here, and it goes on for a while.</p><p>Short.</p><p>Then it goes on with one more sentence that is'
     ' long enough.</p></div></div>',
     "The text of the article stands in here, and it goes on for a while. Short. Then it goes on with one more sentence that"
     " is long enough."),
    ('<article><p>The text of the article.</p><div class="share"><p>Share this</p></div></article>', "The text of the article."),
    # Names that describe the article's element, beside names of what is no article.
    *[(f'<div class="{name}"><p>{LONG}</p></div><div class="{other}"><p>{LONG}</p></div>', LONG) for name, other in [
        ("entry ad-free", "entry-comments"), ("post banner-image", "ad-container"), ("article__reply-enabled", "post sidebar"),
    ]],
    # A quote opens a value only after an equals sign.
    ('<article><p class="a"">One.</p><p title=it\'s>Two.</p><p title="a > b">Three.</p></article>', "One. Two. Three."),
    # Anchors that lead nowhere are no links, and a link left open ends with its paragraph.
    (f'<a name="top"><p>{LONG}</p>', LONG),
    (f'<div><p><a href="/">Home</p><p>{LONG}</p><p>{LONG}</p></div>', f"{LONG} {LONG}"),
])
def test_elements_speak_for_what_they_hold(html, text):
    assert html_text.main_text(html) == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([-2.0, -0.6, 0.3, 0.7, 2.0]), min_size=1, max_size=7), st.data())
def test_cut_is_the_cheapest_labelling(scores, data):
    pairs = [(i, j) for j in range(len(scores)) for i in range(j)]
    edges = {pair: data.draw(st.sampled_from([0.0, 0.25, 1.0])) for pair in pairs}

    def cost(labels):
        return sum(abs(s) for s, label in zip(scores, labels) if (s > 0) != label) + sum(
            w for (i, j), w in edges.items() if labels[i] != labels[j])

    best = min(map(cost, product([False, True], repeat=len(scores))))
    assert cost(html_text.minimum_cut(scores, edges)) <= best + 1e-6


def test_long_pages_take_time_in_proportion():
    page = "<div>" + "<p>Seven words make a rather short line<p>Go on" * 5_000 + "</div>"
    started = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - started < 10


def test_top_k_matches_a_full_sort(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-9, 9, 6).astype(float).tolist()) for i in range(300)]
    vectors += [(i, [3.0] * 6) for i in range(300, 400)]  # many equal vectors, so ties at the k-th score
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (None, [1.0] * 6), (903, [1.0] * 2), (904, [1e30] * 6)]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    found = topk.top_k(table.where("id % 10 = 0"), table, 5).where("query_id < 900").collect()
    got = {}
    for r in sorted(found, key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    usable = [*vectors, (904, [1e30] * 6)]
    limit = topk.LARGEST_SCORE
    for i, a in vectors[::10]:
        scores = [(-max(-limit, min(limit, int(np.dot(a, b)))), j) for j, b in usable if j != i]
        assert got[i] == sorted(scores)[:5]
    assert len(got) == 40
    few = topk.top_k(table.where("id = 903"), spark.createDataFrame([(1, [2.0] * 2)], table.schema), 5)
    assert [tuple(r) for r in few.collect()] == [(903, 1, 1, 4)]
    assert topk.top_k(table.limit(0), table, 5).count() == topk.top_k(table, table.limit(0), 5).count() == 0


def test_vectors_with_unusable_components_take_no_part(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 1.0]), (1, [0.5, 0.5]), (2, [0.25, 0.5]), (3, [inf, 1.0]), (4, [1.0, nan]), (5, [1.0, None]),
            (6, None), (7, [-inf, 1.0]), (50, [inf, 1.0]), (100, [nan, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.most_similar_vectors(spark, str(tmp_path)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2)]

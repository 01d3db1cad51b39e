"""Articles that survive odd names, and templates that only recurrence gives away; all pages are made up."""

from __future__ import annotations

import time

import pytest

from tally.llm import html_templates

ARTICLE = "<article><p>Text</p></article>"


@pytest.mark.parametrize("source", [
    f'<div class="content-sidebar-wrap">{ARTICLE}</div>',
    '<article class="post hentry comments-open"><p>Text</p></article>',
    '<div class="site has-sidebar"><p>Text</p></div>',
    '<article class="category-social"><p>Text</p></article>',
    '<article class="social"><p>Text</p></article>',
    f'<form id="whole"><div class="sidebar">{ARTICLE}</div></form>',
    f'<div id="comments"><article>No</article></div>{ARTICLE}<div class="site-footer">No</div>',
    '<main><p>Text</p><div id="comments"><article class="comment">No</article></div><p class="cookie-notice">No</p></main>',
])
def test_names_never_cost_the_article(source):
    assert html_templates.main_text(html_templates.parse(source), set()) == "Text"


def _pages(spark, pages):
    rows = [(i, f"http://h.example/{i}", source, "x", 1) for i, source in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string, source int")


def test_unnamed_template_is_deleted_by_recurrence(spark):
    body = "<html><body><div><ul><li>Home<li>About</ul></div><div><h1>Title {0}</h1><p>Own {0}</p></div><div>Call <b>us</b></div>"
    pages = [body.format(i) for i in range(7)]
    found = html_templates.extract_main_text(_pages(spark, pages + pages[:2]).unionAll(_pages(spark, pages[:1]))).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted(
        [(i, f"Title {i % 7}\nOwn {i % 7}") for i in range(9)] + [(0, "Title 0\nOwn 0")])
    rows = _pages(spark, pages).selectExpr("'h' as host", "page_id as source", "html")
    assert html_templates.site_templates(rows).selectExpr("min(size(recurring)) as n").first().n >= 3


def test_subtrees_are_told_apart_by_their_text_and_tag():
    page = html_templates.parse("<div>a <b>b</b></div><div>a b</div><p>a b</p><div>a<script>1</script> b</div><div>b a</div>")
    found = list(html_templates.subtrees(page).values())
    assert found[0] == found[3] and len({found[0], *found[2:]}) == 3


def test_time_is_linear_in_nesting():
    def seconds(n):
        start = time.process_time()
        html_templates.subtrees(html_templates.parse("<div>x" * n))
        return time.process_time() - start
    seconds(1000)
    assert seconds(40_000) < 20 * seconds(4000) + 0.5


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_templates.extract_main_text(empty).collect() == []

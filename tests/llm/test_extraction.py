"""Main text of pages in layouts that differ from the labelled ones; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from orderlake.llm import extraction

BLOCKS = ["The title of it", "First long sentence of the article, with words.", "Second paragraph, as long as the first one is."]
TEXT = f"<h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</p><p>{BLOCKS[2]}</p>"
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a>News</a></li></ul></nav>"
LAYOUTS = {
    "names on body": f'<body class="header-fixed footer-dark">{MENU}<article>{TEXT}</article><footer>c 2020</footer>',
    "comments named on body": f'<body class="comments-open single">{MENU}<div class="content">{TEXT}</div><footer>c 2020</footer>',
    "form around the page": f'<form id="form1" method=post><div id="header">My site</div><div id="content">{TEXT}</div><div id=footer>c 2020 Firm</div></form>',
    "list of comments": f'{MENU}<article>{TEXT}</article><ol class="comment-list"><li>I like it, thank you.</li><li><p>Me too, really.</p></li></ol>',
    "articles as comments": f'<main><article>{TEXT}</article><div id="comments"><h2>1 comment</h2><ol class="commentlist"><li class="comment">'
                            "<article><p>I disagree with most of what is said here, sorry.</p></article></li></ol></div></main>",
    "cookie bar": f'<div class="cookiebar">We use cookies to make this site better.</div>{MENU}<article>{TEXT}</article>',
    "header in the article": f'<div id="page" class="site"><header id="masthead"><p>My blog</p>{MENU}</header><article class="post hentry"><header class="entry-header">'
                             f'<h1>{BLOCKS[0]}</h1></header><div class="entry-content">{TEXT[24:]}</div></article><aside><h2>Recent</h2></aside></div>',
    "unclosed table cells": f"<table><tr><td class=menu><a>Home</a><td class=content>{TEXT}</table><div class=copyright>c 2020 Firm</div>",
    "roles": f'<div role="banner">Site name</div><div role="navigation"><a>Home</a></div><div role="main">{TEXT}</div><div role="contentinfo">Some info of the firm.</div>',
    "nothing but text": TEXT,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_alone_is_kept(layout):
    assert extraction.default_model().extract(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize("part", ["<tr><td>x", "<li>x", "<ul><li>x", "<dt>x<dd>y", "<div>x", "<p>x"])
def test_unclosed_elements_take_time_in_proportion(part):
    start = time.process_time()
    blocks = extraction.leaf_blocks(part * 100_000)
    assert len(blocks) >= 100_000 and time.process_time() - start < 20


def test_elements_close_as_browsers_close_them():
    def tags(page):
        found = []
        for block in extraction.leaf_blocks(page):
            holder, path = block.holder, []
            while holder:
                path.append(holder.tag)
                holder = holder.parent
            found.append((block.text, " ".join(reversed(path))))
        return found

    assert tags("<table><tr><th>a<td>b<tr><td>c<tbody><tr><td>d</table>e") == [
        ("a", "table tr th"), ("b", "table tr td"), ("c", "table tr td"), ("d", "table tbody tr td"), ("e", "")]
    assert tags("<ul><li>a<ul><li>b</ul><li>c</ul>") == [("a", "ul li"), ("b", "ul li ul li"), ("c", "ul li")]
    assert tags("<dl><dt>a<dd>b<dt>c</dl><p>d<div>e</div>") == [("a", "dl dt"), ("b", "dl dd"), ("c", "dl dt"), ("d", "p"), ("e", "div")]
    assert tags("<div><table><tr><td>a</div>b</table>c") == [("a", "div table tr td"), ("b", "div table tr td"), ("c", "div")]


def test_repeated_and_very_long_pages(spark):
    long = f"<article>{TEXT}" + "<p>One more sentence of it.</p>" * 50_000 + "</article>"
    rows = spark.createDataFrame([(1, TEXT, "a"), (1, TEXT, "a"), (None, None, "b"), (2, long, None)], "page_id long, html string, text string")
    found = sorted(((r.page_id or 0, r.n_chars, r.text) for r in extraction.extract_main_text(rows).collect()))
    body = "\n\n".join(BLOCKS)
    assert found == [(0, 0, ""), (1, len(body), body), (1, len(body), body), (2, len(body) + 50_000 * 26, body + "\n\nOne more sentence of it." * 50_000)]

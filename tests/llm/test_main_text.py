"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import random

import pytest

from ringdesk.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.llm.pages import (
    MARKUP_STYLES,
    PageWithComments,
    SplitArticlePage,
    RandomPage,
)

FIRST = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers blame the old weir, which was due for repair. Work starts in May, they say."
COMMENT_TEXT = (
    "Well, I said so years ago, and nobody listened. Really, what do we pay them for? "
    * 4
)
BODY_HTML = f"<h1>Flood</h1><p>{FIRST}</p><h2>Why</h2><p>Rain.</p><ul><li>One<li>Two</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood {FIRST} Why Rain. One Two {SECOND_PARAGRAPH}"
MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">News, views and more.</a></ul>'
)
PARAGRAPHS_HTML = BODY_HTML.removeprefix("<h1>Flood</h1>")
COMMENTS_HTML = f"<div class=k><b>A reader</b><p>{COMMENT_TEXT}</p></div>" * 6
TEASERS_HTML = f"<article><h3>Elsewhere</h3><p>{COMMENT_TEXT}</p></article>" * 5
NOTICE_HTML = "<p>We count our visitors, to be sure.</p>"

LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}
        <aside>{COMMENT_TEXT}</aside><footer>Filed under: weather.</footer>
        <article><p>{COMMENT_TEXT}</p></article></article><form>Write to us, now.</form></main>
        <footer>{COMMENT_TEXT}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="siteHeader">The Daily</div>
        <div class="cookie-notice"><p>{COMMENT_TEXT}</p></div><div class="text">{BODY_HTML}
        <div class="ad">Buy now, pay later.</div><div id="comments"><p>{COMMENT_TEXT}</p></div></div>""",
    "meaningless names": f"""<div class="xa">{MENU_HTML}</div><div class="xb">Buy now, pay later.</div>
        <div class="xc">{BODY_HTML}</div><div class="xd"><h3>Readers</h3>
        <div class="xe"><p>{COMMENT_TEXT}</p></div></div><div class="xf">The Daily, 2025.</div>""",
    "flat": f"<div>{MENU_HTML}</div>{BODY_HTML}<div class=z>Imprint</div>",
    "headline apart": f"""<div class=a>{MENU_HTML}</div><div class=b><h1>Flood</h1>
        <div class=c>{PARAGRAPHS_HTML}</div></div>""",
    "table": f"<table><tr><td class=l>{MENU_HTML}<td class=m>{BODY_HTML}<td class=r>Weather: wet</table>",
    "within a form": f'<form action="/"><div class=a>{MENU_HTML}</div><div class=b>{BODY_HTML}</div></form>',
    "misleading wrapper": f'<div class="sidebar-layout"><main>{BODY_HTML}</main></div>',
    "misleading wrapper, no landmark": f"""<div class=sidebar-right><div class=m>{BODY_HTML}</div>
        <div class=sidebar><p>{COMMENT_TEXT}</p></div></div>""",
    "links in the article": f"<article>{BODY_HTML}<div class=q><h3>More</h3>{MENU_HTML}</div>{MENU_HTML}",
    "announced thread": f"<article>{BODY_HTML}<section><h2>6 replies</h2>{COMMENTS_HTML}</section></article>",
    "unannounced thread": f"<main><div class=m>{BODY_HTML}</div><section>{COMMENTS_HTML}</section></main>",
    "other articles": f"<main><article>{BODY_HTML}</article>{TEASERS_HTML}</main>",
    "only the others are articles": f"<div class=m>{BODY_HTML}</div><section>{TEASERS_HTML}</section>",
    "no names": f"<div><div>{MENU_HTML}</div><div>{BODY_HTML}</div><div>{NOTICE_HTML}</div></div>",
    "no names in a table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{NOTICE_HTML}</table>",
    "numbered names": f"<div class=c1>{BODY_HTML}</div><div class=c2>{NOTICE_HTML}</div>",
    "chapters": f"""<div class=m><h1>Flood</h1><section><p>{FIRST}</section><section class=b>
        <h2>Why</h2><p>Rain.<ul><li>One<li>Two</ul></section><section><p>{SECOND_PARAGRAPH}</div>""",
    "divisions as paragraphs": f"""<div class=m>{BODY_HTML.replace("p>", "div>")}</div>
        <div class=z>Imprint</div>""",
    "own header": f"<div class=content><header><h1>Flood</h1></header>{PARAGRAPHS_HTML}</div>",
    "roles": f"""<div class=x><p>{COMMENT_TEXT}</p></div><div role=main>{BODY_HTML}
        <p aria-hidden="true">Loading, please wait.</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    head = '<head><title>Flood</title><style>p{}</style><script>x = "</p>a, b."</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}") == ARTICLE_TEXT
    )


@pytest.mark.parametrize("style", MARKUP_STYLES)
@pytest.mark.parametrize("kind", [RandomPage, SplitArticlePage, PageWithComments])
def test_extracts_article_from_random_layouts(kind, style):
    for seed in range(100):
        page = kind(style, seed)
        assert main_text(page.html) == page.article, page.html


def test_falls_back_to_ratios_without_semantic_markup():
    teasers = "<div class=t>Also read this one</div>" * 20
    page = f"<div class=s>{teasers}</div><div class=b><p>{FIRST}<p>Ok<p>{SECOND_PARAGRAPH}</div>"
    assert main_text(page) == f"{FIRST} Ok {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#233;&#x1F600; &bogus;",
            "a &amp; b <p> é😀 &bogus;",
        ),
        ("<p> one\n\t two<br>three</p><p>un<b>bro</b>ken", "one two three unbroken"),
        ("<P><B>open<br><p>next</b></i></p>", "open next"),
        (
            '<p title="a > b">1 < 2<!-- <p>no</p> --> <span hidden>no</span>yes',
            "1 < 2 yes",
        ),
        (
            '<article><p>See:</p><p><a href="/x">this link</a></p></article>',
            "See: this link",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<p>cut <a href="off', "cut"),
        ("<p>&#" + "9" * 5000 + ";<![odd", "�"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU_HTML}</nav><footer>{FIRST}</footer>", ""),
    ],
    ids=range(10),
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert main_text(html) == text


def test_handles_malformed_and_deeply_nested_html():
    rng = random.Random(0)
    fragments = '<p> </p> <li> <td> </table> <a </a> <b> <div> </div> <!-- --> < > " = a. &#'.split()
    for _ in range(500):
        assert isinstance(main_text("".join(rng.choices(fragments, k=40))), str)
    assert (
        main_text("<div><b>" * 20_000 + "Deep." + "</i>" * 20_000 + "<a " * 20_000)
        == "Deep."
    )


def test_extract_main_text_handles_edge_cases(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 20_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>Twice."),
        (None, "<p>Twice."),
        (3, long_page),
    ]
    pages_df = documents(spark, rows)
    extracted = extract_main_text(pages_df, html="text").collect()
    long_text = " ".join([FIRST] * 20_000)
    assert [row.text for row in extracted] == ["", "", "Twice.", "Twice.", long_text]
    assert_extra_columns_preserved(extracted)
    assert extract_main_text(pages_df.limit(0), html="text").collect() == []

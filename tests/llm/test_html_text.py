"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random

import pytest

from pairloom.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import prose, add_conflicting_columns
from tests.markets import create_df, collect_sorted_rows

FIRST, SECOND = (prose(random.Random(seed), 60) for seed in (1, 2))
MEDIUM_PARAGRAPH = (
    "It was the best of the reports that the office had seen in a year, or so it said."
)
KEYWORD_TEXT = "cheap shoes discount boots sneakers sandals slippers loafers clogs pumps wedges brogues"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"{NAV_LINKS_HTML}<p>{FIRST}<p>Short.<p>{SECOND}{NAV_LINKS_HTML}",
            [FIRST, "Short.", SECOND],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Sign in<h2>Title</h2><p>{FIRST}<p>Back to top{NAV_LINKS_HTML}",
            ["Title", FIRST],
        ),
        (f"<p>{FIRST}<p>{KEYWORD_TEXT}<p>Short.<p>{SECOND}", [FIRST, SECOND]),
        (
            f"<p>{FIRST}<p>Short.<p>{MEDIUM_PARAGRAPH}{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}{NAV_LINKS_HTML}",
            [FIRST, "Short.", MEDIUM_PARAGRAPH],
        ),
        (f"{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}{NAV_LINKS_HTML}", [MEDIUM_PARAGRAPH]),
        (f"<p>{FIRST}<p><a href=x>{SECOND}</a>", [FIRST]),
        (f"{NAV_LINKS_HTML}<p>Short.{NAV_LINKS_HTML}", []),
    ],
)
def test_blocks_are_classified_by_content_and_adjacent_blocks(html, blocks):
    assert extract_page_text(html).splitlines() == blocks


def test_removes_boilerplate_elements_even_if_they_contain_prose():
    boilerplate_elements = [
        f"<{tag}>{SECOND}</{tag}>"
        for tag in "nav aside footer form script style noscript button".split()
    ]
    boilerplate_attrs = ["class='x ad-slot'", "id=comments", "role=dialog", "hidden"]
    boilerplate_html = "".join(
        boilerplate_elements
        + [f"<div {attr}><p>{SECOND}</div>" for attr in boilerplate_attrs]
    )
    html = f"""<html><head><title>{SECOND}</title></head><body class="sidebar"><header>{SECOND}</header>{boilerplate_html}
        <p>{SECOND}</p><div class="has-sidebar"><article><header><h1>Title</h1></header><p>{FIRST}{boilerplate_html}<p>Short.
        <p>{KEYWORD_TEXT}{NAV_LINKS_HTML}<p>More:{NAV_LINKS_HTML}<section class="comments"><article>{SECOND}</article></section></article>"""
    assert extract_page_text(html).splitlines() == [
        "Title",
        FIRST,
        "Short.",
        KEYWORD_TEXT,
    ]


@pytest.mark.parametrize(
    "opening",
    [
        "<form id=page><article>",
        "<div class=content-sidebar-wrap><article>",
        "<div class='layout ads-enabled'><section><div class=post-content>",
        "<article class='post comments-open'>",
    ],
)
def test_extracts_single_article_inside_boilerplate_like_wrapper(opening):
    article = f"<h1>Title</h1><p>{FIRST}<div class=comments><p>{SECOND}</div><form>{SECOND}</form>"
    assert extract_page_text(
        f"{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}</p>{opening}{article}"
    ).splitlines() == ["Title", FIRST]


def test_teaser_in_boilerplate_does_not_replace_main_text():
    short_teaser, long_teaser = (
        f"<article><h1>Teaser</h1><p>{text}</article>"
        for text in (MEDIUM_PARAGRAPH, SECOND * 3)
    )
    assert (
        extract_page_text(f"<p>{FIRST}<div class=related>{short_teaser}</div>") == FIRST
    )
    assert extract_page_text(f"<p>{FIRST}<aside>{long_teaser}</aside>") == FIRST
    assert (
        extract_page_text(
            f"<div class=related>{long_teaser}</div><article>{FIRST}</article>"
        )
        == FIRST
    )


@pytest.mark.parametrize(
    "inside, text",
    [
        (
            "a&amp;b &lt;p&gt; &#233;&#x1F600; &amp c &unknown; &amp;lt;",
            "a&b <p> é\U0001f600 & c &unknown; &lt;",
        ),
        (" a\n\t b&nbsp;c<br>d<b>e</b>f ", "a b c def"),
        ("<P><B>a<br><p>b</I></p></div>c", "a\nb\nc"),
        (
            "a<script>x = '</p><p>no'</script>b<!-- <p>no -->c<svg><text>no</text></svg>d",
            "abcd",
        ),
        ("""<p title="a > b" lang=it's>1 < 2""", "1 < 2"),
        ("<p class=ad>no<p>yes<ul><li class=ad>no<li>too</ul>", "yes\ntoo"),
        ("a<p class='cut off", "a"),
        ("a<!-- cut off", "a"),
        ("a<script>cut off", "a"),
    ],
)
def test_parses_entities_and_malformed_or_truncated_markup(inside, text):
    assert extract_page_text(f"<form><main>{inside}") == text


@pytest.mark.parametrize(
    "part",
    [
        "<div>",
        "<b>x",
        "</i>",
        "<",
        "<a ",
        "<!--",
        "<script ",
        "<a b='",
        "<article><h1>",
    ],
)
def test_parses_pathological_pages_in_linear_time(part):
    assert extract_page_text(f"<p>{FIRST}</p><nav>{part * 100_000}") == FIRST


def test_preserves_all_input_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    long_text = "\n".join([FIRST] * 5000)
    rows = [
        (None, None, "<main>\U0001f600"),
        (1, "u", None),
        (1, "u", None),
        (2, "v", ""),
        (3, "w", long_page),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df.withColumn("text", pages_df.url))
    ) == [
        (None, None, "\U0001f600", 1),
        (1, "u", "", 0),
        (1, "u", "", 0),
        (2, "v", "", 0),
        (3, "w", long_text, len(long_text)),
    ]

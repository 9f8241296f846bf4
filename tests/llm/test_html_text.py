"""Tests for HTML text extraction. All pages, including their comments, are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starflow.llm.html_text import extract_main_text, main_text
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import row_multiset, make_df


def paragraph(seed: object, num_sentences: int = 4) -> str:
    return " ".join(
        f"{random_text((seed, i), 7)}, {random_text((i, seed), 6)}."
        for i in range(num_sentences)
    )


ARTICLE_PARTS = [
    "A title",
    paragraph(1),
    "Part two",
    paragraph(2),
    "one",
    "two",
    "Short.",
    "a quote",
    "x",
    "y",
    paragraph(3),
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><h2>{}</h2><p class='lead'>{}<ul><li>{}<li>{}</ul><p><a href='/'>{}</a></p>"
    "<blockquote><p>{}</blockquote><table><tr><td>{}<td>{}</table><p>{}</p>"
).format(*ARTICLE_PARTS)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{random_text(i, 3)}</a>" for i in range(30))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{paragraph(('comment', i))}</p></div>" for i in range(12)
)

FRAGMENTS = "< > </ <! <![ & ; x <p> </p> <li> <td> <tr> </table> <a> <b> <svg> <h1> <nav> \x00".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{paragraph(4)}</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'>{COMMENTS_HTML}</section></main><aside><p>{paragraph(5, 20)}</aside>"
    f"<footer>{paragraph(6)}</footer>",
    "classes": f"<div class='cookieNotice'><p>{paragraph(4)}</div><div class='page has-sidebar'><div>{ARTICLE_HTML}</div>"
    f"<div class='sidebar-2'>{paragraph(5, 20)}</div><div class='comment-list'>{COMMENTS_HTML}</div></div>",
    "unmarked": f"<div class='k'>{LINKS_HTML}</div><div class='q'><p>{paragraph(4, 1)}</div><div class='z'>{ARTICLE_HTML}</div>"
    f"<div class='w'><h3>More</h3>{LINKS_HTML}<p>{paragraph(5, 1)}</div>",
    "table": f"<table><tr><td id='l'>{LINKS_HTML}<td id='m'>{ARTICLE_HTML}<td id='r'>{random_text(1, 12)}</table>",
    "wrapped in a form": f"<form><div class='menu'>{LINKS_HTML}</div><div class='post'>{ARTICLE_HTML}</div></form>",
    "interrupted": f"<article>{ARTICLE_HTML}<div class='ad'>{paragraph(4)}</div><form><p>{paragraph(5)}</form>"
    f"<div>{LINKS_HTML}</div><p hidden>{paragraph(6)}<script>if (a < b) write('</p>x')</script><!-- <p>note --></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><body>{LAYOUTS[layout]}"
    assert main_text(page) == " ".join(ARTICLE_PARTS)


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_article_content_with_boilerplate_like_ids(tag):
    page = (
        f"<{tag}>{ARTICLE_HTML}<section id='related-work'><h2>Related work</h2><p>{paragraph(4, 3)}</section>"
        f"<h2 id='market-share'>Market share</h2><p>{paragraph(5)}</p><div class='share-buttons'>Share this!</div>"
        f"<div class='related-posts'><h3>More</h3>{LINKS_HTML}</div><h2 id='replies'>Replies</h2>"
        f"<section id='comments'>{COMMENTS_HTML}</section></{tag}>"
    )
    assert main_text(page) == " ".join(
        [*ARTICLE_PARTS, "Related work", paragraph(4, 3), "Market share", paragraph(5)]
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; <b>bo</b>ld<br>next&nbsp;one </p>",
            "a&b <i> é😀 bold next one",
        ),
        (
            "<article><p><b>open<br><p>next</i></div> one</article><footer>long, long, long.",
            "open next one",
        ),
        (
            f"<div class='x'>{paragraph(1, 2)}</div><article><h1>Hi</h1><p>A few words.</article>",
            "Hi A few words.",
        ),
        (
            "<article><header><h1><a href='/'>Title</a></h1></header><p>Text.</article>",
            "Title Text.",
        ),
        ("<p>a<![if x]>b<![bogus[ c ]]></p>", "ab"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS_HTML}</nav><footer>Nothing else.</footer>", ""),
    ],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert main_text(html) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_every_row_without_truncation(spark):
    paragraphs = [paragraph(i) for i in range(5000)]
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>😀"),
        (2, "<p>😀"),
        (3, "<div>" * 20_000 + "<p>".join(["", *paragraphs])),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows)
    ).selectExpr("*", "1 AS text")
    full_text = " ".join(paragraphs)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "😀", 1),
        (2, "😀", 1),
        (3, full_text, len(full_text)),
    ]
    assert row_multiset(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == Counter(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []

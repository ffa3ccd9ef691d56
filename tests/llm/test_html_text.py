"""All pages in this file are synthetic test data, some with deliberately malformed markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import (
    cluster_threshold,
    extract_text,
    gaussian_smooth,
    extract_main_text,
)
from tests.llm.support import random_sentence
from tests.support import as_multiset

FIRST = random_sentence(1, 90)
SECOND = random_sentence(2, 70)
NOISE = random_sentence(3, 25)
PARAGRAPHS = f"<p>{FIRST}</p><h2>Short</h2><p>{SECOND}<p>End."
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
EXPECTED_TEXT = f"Title {FIRST} Short {SECOND} End."
LINKS = "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(8))
FRAGMENTS = "<p> </p> <b> </b> <td> </div> <div> <li> <![x < & a <nav>".split()
FRAGMENTS += [
    "<article>",
    "</article>",
    "<h1>",
    "</h1>",
    "<a href=x>",
    "<i role=article>",
]
FRAGMENTS += ["<title>a a</title>", "<h2>a a</h2>", "<section>", NOISE]

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside>{NOISE * 20}</aside><footer>{NOISE}</footer>",
    "named": f'<div id="cookieNotice">{NOISE}</div><div class="post has-sidebar">{BODY}</div>'
    f'<div class="sidebar">{NOISE * 20}</div><div id="comments"><p>{NOISE * 20}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul></div>"
    f"<div><div><b>Reader</b><p>{NOISE}</p></div></div><div>All rights reserved</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{NOISE}</table>",
    "interrupted": f"<main><article><header><h1>Title</h1>By someone</header><p>{FIRST}"
    f'<div class="ad">{NOISE}</div><form>{NOISE}<input></form><h2>Short</h2>'
    f'<p>{SECOND}<script>x="</p>"</script><p hidden>{NOISE}<p>End.</article>{NOISE}</main>',
    "split": f'<h1>Title</h1><div class="t"><p>{FIRST}</div><div class="promo">{NOISE}</div>'
    f'<div class="t"><h2>Short</h2><p>{SECOND}<p>End.</div>',
    "wrapped": f'<form><div class="layout-sidebar"><article>{BODY}</article></div></form>',
    "div paragraphs": f"<div>{NOISE}</div><div><h1>Title</h1><div>{FIRST}</div><div>Short</div>"
    f"<div><div>{SECOND}</div></div><div>End.</div></div><div><p>{NOISE * 3}<p>{NOISE}</div>",
    "sections": f"<main><h1>Title</h1><section><p>{FIRST}<h2>Short</h2><p>{SECOND}</section>"
    f"<section><p>End.</section><div><ul>{LINKS}</ul></div></main>",
    "comments by heading": f"<div>{BODY}</div><div><h3>2 Comments</h3><p>{NOISE * 20}</div>",
    "teasers": f"<article>{BODY}</article><ul>{LINKS}</ul><article><p>Read this too</article>",
    "only teasers marked": f"<div>{BODY}</div><article><h3><a href=x>Other</a></h3>"
    "<p>Read this too</article>",
    "states in names": f'<div class="ad-supported"><div class="post comments-open">{BODY}</div>'
    f'<ol class="commentlist"><li>{NOISE * 20}</ol></div>',
    "nested comments": f"<article>{BODY}<section><article>{NOISE * 20}</article></section>",
    "nested body": f"<article><h1>Title</h1><article>{PARAGRAPHS}</article></article>",
    "microdata": f'<div>{BODY}</div><div itemprop="comment"><p>{NOISE * 20}</div>',
    "labelled": f'<article aria-label="How to share"><h1>Title</h1><p aria-hidden="true">{NOISE}'
    f'<div aria-label="Advertisement">{NOISE}</div>{PARAGRAPHS}</article>',
    "headline in a header": '<header><h1>Site</h1></header><div class="post"><header><h1>Title'
    f'</h1>By someone</header><div class="entry-content">{PARAGRAPHS}</div></div>',
    "one long comment": f"<div>{BODY}</div><div><div><b>Reader</b><p>{NOISE * 20}</div></div>",
    "a thread": f"<div>{BODY}</div><div>{f'<div class=c><div>Ann</div><p>{NOISE * 9}</div>' * 3}",
    "a thread inside": f"<div>{BODY}{f'<div><b>Ann</b> wrote:<p>{NOISE * 9}</div>' * 2}</div>",
    "links inside": f"<article><h1>Title</h1><ul>{LINKS}</ul>{PARAGRAPHS}<ol>{LINKS}</article>",
    "bare parts": f"<div><h1>Title</h1><div><p>{FIRST}<h2>Short</h2></div>"
    f"<div><a href=x>{NOISE}</a></div><div><p>{SECOND}<p>End.</div></div>"
    f"<div><p>{NOISE}<p>{NOISE}</div>",
    "linked headline": f"<ul>{LINKS}</ul><article><h1><a href=x>Title</a></h1>{PARAGRAPHS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(
            f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_keeps_lead_paragraph_and_drops_byline():
    page = f"<div><h1>Title</h1><p>{NOISE}</p><div>By someone</div><div>{PARAGRAPHS}</div></div>"
    assert extract_main_text(page) == f"Title {NOISE} {FIRST} Short {SECOND} End."


def test_detects_non_h1_headline_from_title_tag():
    head = "<title>A plain headline | Site</title><div><div>A plain headline</div>"
    page = f"{head}<div>{PARAGRAPHS}</div></div><div><b>Reader</b><p>{NOISE * 20}</div>"
    assert extract_main_text(page) == f"A plain headline {FIRST} Short {SECOND} End."


def test_drops_unattributed_text_around_titled_article_but_keeps_body_after_intro():
    head = f"<title>Some news</title><div><p>{NOISE * 20}</div>"
    article = f"<div><h1>Some news</h1>{PARAGRAPHS}</div>"
    replies = f"<div>{f'<div><p>{NOISE * 9}</div>' * 3}</div>"
    assert (
        extract_main_text(head + article + replies)
        == f"Some news {FIRST} Short {SECOND} End."
    )
    intro = "<div><h1>Some news</h1><p>One.<p>Two.</div>"
    text = extract_main_text(f"{head}<div>{intro}<div>{PARAGRAPHS}</div></div>")
    assert text == f"Some news One. Two. {FIRST} Short {SECOND} End."


def test_site_name_as_title_does_not_truncate_article():
    about = "<div><h3>Our site</h3><p>All about us.<p>All rights reserved.</div>"
    for page in (
        f"<div>{BODY}</div>{about}",
        f"{about}<div>{NOISE}</div><div>{BODY}</div>",
    ):
        assert extract_main_text(f"<title>Our site</title>{page}") == EXPECTED_TEXT


def test_keeps_link_only_paragraph_and_drops_link_only_div():
    page = f"<article><p>{FIRST}<p><a href=x>Source</a><div><a href=y>Buy now</a></div></article>"
    assert extract_main_text(page) == f"{FIRST} Source"


def test_blocks_with_byline_or_plain_subheading_are_not_treated_as_comments():
    lead = f"<div><h1>Title</h1><p>{NOISE}</div>"
    byline_page = f"<div>{lead}<div><p>By someone<p>{FIRST}<p>{SECOND}</div></div>"
    assert (
        extract_main_text(byline_page) == f"Title {NOISE} By someone {FIRST} {SECOND}"
    )
    subheading_page = (
        f"<div><h1>Title</h1><p>{FIRST}{f'<div><b>Part</b><p>{SECOND}</div>' * 2}</div>"
    )
    assert (
        extract_main_text(subheading_page)
        == f"Title {FIRST} Part {SECOND} Part {SECOND}"
    )


def test_handles_inline_markup_entities_and_whitespace():
    page = "<p> un<b>broken</b>\n\t&amp;lt; caf&eacute;<br>&#x1F600; <a href=x>link</a>"
    assert extract_main_text(page + "<!-- no --> </p>") == "unbroken &lt; café 😀 link"


def test_smoothing_keeps_short_line_between_dense_lines():
    smoothed = gaussian_smooth(np.array([1, 1, 1, 1, 90, 2, 90, 1, 1, 1.0]), 1.0)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_markup(fragments):
    text = extract_main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages_and_replaces_existing_text_column(spark):
    long_text = random_sentence(4, 300_000)
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "plain é": "plain é",
        "<div>" * 20_000 + long_text: long_text,
        "<p><b>x" * 20_000: " ".join("x" * 20_000),
        "<article>one</article><article>two</article>": "one",
    }
    rows = [(None, page, 1.5) for page in expected] * 2
    pages_df = spark.createDataFrame(rows, "url string, html string, TEXT double")
    assert as_multiset(extract_text(pages_df)) == as_multiset(
        [(None, page, expected[page], len(expected[page])) for _, page, _ in rows]
    )
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_report_extracts_article_from_every_sample_page(spark, sample):
    report = {
        row.page_id: row.text for row in queries.page_texts(spark, sample).collect()
    }
    for page in queries.read_table(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        assert report[page.page_id] == " ".join(words)

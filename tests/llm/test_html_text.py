"""Tests for HTML main text extraction. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.html_text import extract_main_text, extract_page_text
from tallyloom.llm.queries import page_texts
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.running import values

PARAGRAPHS = [" ".join(generate_text(seed, 60).split()) for seed in range(4)]
BODY = "<h1>Title</h1><p>{}<p>{}<ul><li>One<li>Two</ul><h2>More</h2><p>{}<p>{}".format(
    *PARAGRAPHS
)
ARTICLE = "\n".join(["Title", *PARAGRAPHS[:2], "One", "Two", "More", *PARAGRAPHS[2:]])
MENU = "<ul>" + "<li><a href='/x'>Another page, with a long name.</a>" * 30 + "</ul>"
FILLER_HTML = f"<p>{generate_text(9, 2000)}</p>"


def test_density_ratios_find_article_without_semantic_markup():
    page = f"""<div id=a>Site name</div><div id=b>{MENU}</div>
        <div id=c><div id=d>{BODY}</div><div id=e><p>Buy now, while it lasts!<p>Hurry.</div></div>
        <div id=f>Copyright 2020, Somebody.</div>"""
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside>{FILLER_HTML}</aside>",
        f"<section id='readerComments'><article>{FILLER_HTML}</article></section>",
        f"<div class='cookie-notice'>{FILLER_HTML}</div>",
        f"<form>{FILLER_HTML}<select><option>A</select></form>",
        f"<div style='display: none'>{FILLER_HTML}</div>",
        f"<script>var s = '</div>{FILLER_HTML}'</SCRIPT><style>p {{}}</style><!-- {FILLER_HTML} -->",
        MENU,
        f"<ol class=commentlist><li>{FILLER_HTML}</ol><div id=sitefooter>{FILLER_HTML}</div>",
        f"<div role=dialog>{FILLER_HTML}</div>",
        f"<cookie-banner>{FILLER_HTML}</cookie-banner>",
        f"<div aria-hidden=true>{FILLER_HTML}</div><div style='visibility:hidden'>{FILLER_HTML}</div>",
        f"<template><template></template>{FILLER_HTML}</template><video>{FILLER_HTML}</video>",
    ],
    ids="aside comments notice form hidden script links compound role custom unseen nested".split(),
)
def test_removes_boilerplate_regardless_of_length(furniture):
    page = (
        f"<header><h1>Site</h1></header><article>{BODY}{furniture}</article>{furniture}"
    )
    assert extract_page_text(page) == ARTICLE
    assert extract_page_text(furniture) == ""


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{body}</div><div>{posts}</div>",
        "<div><p>We use a few cookies, as all do.</div><div>{body}</div><div><p>By us.</div>",
        "<main><article>{body}</article><section><h2>Your views</h2>{posts}</section></main>",
        "<article>{body}</article><article>{posts}</article>",
        "<table><tr><td><p>Also new, and good.<td>{body}<tr><td>{posts}</table>",
    ],
)
def test_removes_unmarked_siblings_of_headline_container(layout):
    posts = "".join(
        f"<div><p>{generate_text(seed, 40)}</p></div>" for seed in range(10, 22)
    )
    assert extract_page_text(layout.format(body=BODY, posts=posts)) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{top}</div><div>{rest}</div>",
        "<div class=post><header>{top}</header><div>{rest}</div></div>",
        "<div><div class=entry-header>{top}</div>{rest}</div>",
        "<article><div>{top}</div><section>{rest}</section></article>",
    ],
)
@pytest.mark.parametrize("leads", [0, 1])
def test_keeps_headline_and_lead_from_separate_container(layout, leads):
    split_index = BODY.index(f"<p>{PARAGRAPHS[leads]}")
    assert (
        extract_page_text(
            layout.format(top=BODY[:split_index], rest=BODY[split_index:])
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "names",
    [
        "post tag-cookies category-social",
        "layout--no-sidebar",
        "hasAds",
        "overflow-hidden",
    ],
)
def test_modifier_and_topic_classes_are_not_treated_as_boilerplate(names):
    article_html = BODY.replace("h1>", "h2>")
    page = (
        f"<div class='{names}'>{article_html}</div><div id=comments>{FILLER_HTML}</div>"
    )
    assert extract_page_text(page) == ARTICLE


def test_nested_articles_are_treated_as_comments_unless_main_content():
    split_index = BODY.index(f"<p>{PARAGRAPHS[1]}")
    assert (
        extract_page_text(f"<article>{BODY}<article>{FILLER_HTML}</article></article>")
        == ARTICLE
    )
    assert (
        extract_page_text(
            f"<article>{BODY[:split_index]}<article>{BODY[split_index:]}</article></article>"
        )
        == ARTICLE
    )
    assert (
        extract_page_text(f"<article><article>{BODY}<article>{FILLER_HTML}") == ARTICLE
    )


def test_keeps_article_inside_wrappers_with_boilerplate_names():
    page = f"<form><div class='with-sidebar'><div>{BODY}</div><div class=sidebar>Hi.</div></div>"
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;lt; &#x41;&#66;&nbsp;&copy 1 < 2</p>", "a&lt; AB © 1 < 2"),
        (
            "<p> un<b>bro</b>ken\n\tline<br>end </p><p> </p><p>next",
            "unbroken line end\nnext",
        ),
        ("<P TITLE='a > b'>shown</P></div></p><p>too<!-- open", "shown\ntoo"),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<img hidden>f<i hidden>g<p>h",
            "aef\nh",
        ),
        ("<p>a <span class=advert>Buy!</span><x-term class=lead>b</x-term> c", "a b c"),
        ("<p>a<script src=/x/>code</script><svg/>b<svg><svg/>no</svg>c", "abc"),
        ("<title>no</title>plain text", "plain text"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        pytest.param("<p>x &#" + "9" * 5000 + ";", "x \ufffd", id="endless reference"),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep"),
        pytest.param("kept" + "<a b='" * 50_000, "kept", id="open tags"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from([*"<>/='\"&#;! -\n1", "p", "div", "li", "script", "a", "h1"])
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in values(spark.read.parquet(f"{sample_dir}/pages.parquet")):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert values(page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark, empty_dir):
    rows = [
        (None, "u", "<p>a"),
        (1, None, None),
        (2, "u", ""),
        *[(3, "u", BODY * 500)] * 2,
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    result_df = extract_main_text(
        with_conflicting_columns(pages).selectExpr("*", "'other' AS text")
    )
    long_row = (3, "u", "\n".join([ARTICLE] * 500))
    assert values(result_df) == [
        (None, "u", "a"),
        (1, None, ""),
        (2, "u", ""),
        long_row,
        long_row,
    ]
    assert page_texts(spark, empty_dir).collect() == []

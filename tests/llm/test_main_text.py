"""Test main-text extraction on synthetic HTML layouts and the sample pages."""

from __future__ import annotations

import html
import random
import re

import pytest

from hirestrata.llm import queries
from hirestrata.llm.main_text import extract_main_text, with_main_text
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, table

RNG = random.Random(8)
ARTICLE_PARAGRAPHS = [generate_text(RNG, num_words) for num_words in (60, 1, 45, 80)]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{i}">{generate_text(RNG, 4)}</a></li>' for i in range(12)
)
ASIDE = generate_text(RNG, 25)
COMMENTS = [generate_text(RNG, 50) for _ in range(9)]


def render_comments(template):
    return "".join(
        template.format(number=i, text=text) for i, text in enumerate(COMMENTS)
    )


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{ASIDE}</header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1>Title</h1></header>{ARTICLE_HTML}<footer>{ASIDE}</footer></article><section id="comments">
        {render_comments('<article><p>{text}</p></article>')}</section></main><aside><p>{ASIDE}</p></aside>""",
    "named boxes": f"""<div id="masthead">{ASIDE}</div><div class="page has-sidebar"><div class="post"><h1>Title</h1>
        <div class="entry-content">{ARTICLE_HTML}<div class="adSlot">{ASIDE}</div></div></div>
        <div class="sidebar"><p>{ASIDE}</p></div></div><div class="cookie-bar">{ASIDE}</div>""",
    "meaningless names": f"""<div class="qa"><ul>{LINKS}</ul></div><div class="qb">{ASIDE}</div><div class="qc">
        <div class="qd"><h1>Title</h1>{ARTICLE_HTML}<div class="qe">{ASIDE}</div><ul>{LINKS}</ul></div>
        <div class="qf">{render_comments('<div class="qg{number}"><p>{text}</p></div>')}</div></div>
        <div class="qh"><p>{ASIDE}</p></div>""",
    "numbered names": f"""<div class="c1"><ul>{LINKS}</ul></div><div class="c2"><p>{ASIDE}</p></div>
        <div class="c3"><h1>Title</h1>{ARTICLE_HTML}</div><div class="c4"><p>{ASIDE}</p></div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><p>{ASIDE}</p></div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div>{render_comments('<div><p>{text}</p></div>')}</div><div>{ASIDE}</div>""",
    "no names and no h1": f"""<div><p>{ASIDE}</p></div><div><h2>Title</h2>{ARTICLE_HTML}</div>
        <div><h3>More</h3><p>{ASIDE}</p></div>""",
    "table": f"""<table><tr><td>{ASIDE}<tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{ARTICLE_HTML}<td>{ASIDE}</table>""",
    "line breaks in a form": f"""<form><div class="menu">{ASIDE}</div><div class="x"><h1>Title</h1>
        {"<br><br>".join(ARTICLE_PARAGRAPHS)}</div><div class="y">{ASIDE}</div></form>""",
    "sections": f"""<article><h1>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}<section><p>{ARTICLE_PARAGRAPHS[2]}</section>
        <form><p>{ASIDE}</p></form><section><div><p>{ARTICLE_PARAGRAPHS[3]}</div></section></article><p>{ASIDE}</p>""",
    "a box per paragraph": f"""<div class="k">{ASIDE}</div><div class="m"><h1>Title</h1>
        {"".join(f'<div class="n"><p>{paragraph}</p></div>' for paragraph in ARTICLE_PARAGRAPHS)}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b&#233;&nbsp;&lt;i&gt; \n\t c </p>", "a &amp; bé <i> c"),
        (
            "<P>un<b>bro</b>ken <a href=x>link</a> in a sentence<p>1 < 2",
            "unbroken link in a sentence\n1 < 2",
        ),
        (
            '<p title="a>b">x<script>var t="</p>";</script><!-- <p>no</p> -->y<style>p{}</style>',
            "xy",
        ),
        (
            "<article><h2>A</h2><ul><li>b<li>c</ul><pre>d\n e</pre><p hidden>f</p></article>",
            "A\nb\nc\nd e",
        ),
        (
            "<nav>Menu</nav><div class=ad>Buy now.</div><article></article><footer>Legal.</footer>",
            "",
        ),
        ("<nav><button>Menu</nav><p>kept<script>cut(", "kept"),
        ("no markup at all", "no markup at all"),
        ('<p>cut off</p><div class="unfinished', "cut off"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text("<div>" * 50_000 + "deep" + "</span>" * 50_000) == "deep"
    assert extract_main_text("<article>" + "<div>line." * 20_000) == "\n".join(
        ["line."] * 20_000
    )
    assert len(extract_main_text("<p>" + "word " * 1_000_000)) == 4_999_999


def test_preserves_all_rows(spark):
    schema = "page_id long, html string, text string"
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>x", "old"),
        (None, "<p>x", "old"),
    ]
    result_df = with_main_text(table(spark, rows, schema)).select("page_id", "text")
    assert_same_rows(result_df, [(1, ""), (2, ""), (None, "x"), (None, "x")])
    assert with_main_text(table(spark, [], schema)).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page_id, url, page in queries.read_table(
        spark, str(data_root / "sf0.1"), "pages"
    ).collect():
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(data_root / "sf0.1")), expected)

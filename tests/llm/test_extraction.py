"""Tests for main text extraction across HTML layouts. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.extraction import extract_main_text, extract_page_text
from holdfast.llm.queries import page_texts
from tests.llm import samples


def _generate_sentences(seed: int, num_words: int) -> str:
    return samples.generate_text(random.Random(seed), num_words).replace("\n", " ")


FIRST, SECOND, THIRD = (_generate_sentences(seed, 70) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}</p><p>So.</p><p>{THIRD}</p>"
ARTICLE_TEXT = "\n\n".join(["Title", FIRST, "More", "one", "two", SECOND, "So.", THIRD])
LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>Another story, with a long title.</a></li>" * 9 + "</ul>"
)
BLURB = _generate_sentences(5, 14)
ESSAY = _generate_sentences(6, 400)
COMMENTS_HTML = "".join(
    f"<div class=k7><b>reader{n}</b><p>{_generate_sentences(n, 35)}</p></div>"
    for n in range(10, 18)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{BLURB}</p></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside><p>{ESSAY}</p></aside><form><p>{BLURB}</p><button>Go</button></form></article></main>
        <footer><p>{ESSAY}</p></footer>""",
    "named": f"""<div id=cookieNotice>{BLURB}</div><div class='page has-sidebar'><div class=post-body>{ARTICLE_HTML}
        <div class='ad-slot'>{BLURB}</div></div><div class=sidebar><p>{ESSAY}</p></div>
        <div id=comments><article><p>{ESSAY}</p></article></div></div>""",
    "unnamed": f"""<div class=k1>{LINKS_HTML}</div><div class=k2><p>{BLURB}</p></div><div class=k3><div class=k4>{ARTICLE_HTML}
        {LINKS_HTML}</div><div class=k5><h3>About</h3><p>{BLURB}</p></div><div class=k6>{COMMENTS_HTML}</div></div>""",
    "bare": f"""<div>{LINKS_HTML}</div><div><p>{BLURB}</p></div><div>{ARTICLE_HTML}</div><div><h3>Remarks</h3>{COMMENTS_HTML}</div>
        <div><p>Copyright, all rights.</p></div>""",
    "table": f"""<table><tr><td colspan=2>Site</td></tr><tr><td>{LINKS_HTML}<p>{BLURB}</p></td><td>{ARTICLE_HTML}</td></tr>
        <tr><td>Copyright, all rights.</td></tr></table>""",
    "wrapped in a form": f"<form><div class=k1>{LINKS_HTML}</div><div class=k4>{ARTICLE_HTML}</div></form><div>Copyright</div>",
    "misleading wrapper": f"""<div class='layout sidebar-right'><main>{ARTICLE_HTML}</main>
        <div class=sidebar>{ESSAY}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><script>x = '</p><p>no'</script><style>p{}</style></head>"
    assert (
        extract_page_text(
            f"{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x263A;\n\t <b>c</b>d<br>e &copy 1 < 2</p>",
            ["a &lt; b ☺ cd e © 1 < 2"],
        ),
        (
            "<article><P title='a > b'><b>one<br><p>two</span><p>three",
            ["one", "two", "three"],
        ),
        (f"<div class=ad>{ESSAY}</div><article><h1>Of</h1></article>", ["Of"]),
        (
            "<p>seen<span hidden>not</span> <i style='display: none'>not</i></p>",
            ["seen"],
        ),
        (
            f"<article><header><h1>Top</h1></header><div><p>{FIRST}</p></div><section><p>End.</p></section></article>",
            ["Top", FIRST, "End."],
        ),
        (
            f"<div><div>{FIRST}</div><div>So.</div><div>{SECOND}</div></div>",
            [FIRST, "So.", SECOND],
        ),
        (
            f"<div><p>{FIRST}</p><table><tr><td>a<td>b<tr><td>c</table></div>",
            [FIRST, "a", "b", "c"],
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>", ["A�"]),
        ("plain text", ["plain text"]),
        (f"<nav>{LINKS_HTML}</nav><footer>{BLURB}</footer>", []),
    ],
    ids=range(10),
)
def test_extracts_text_blocks(page, blocks):
    assert extract_page_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "damage",
    ["<div>", "<b>", "<a ", "<!--", "</x>", "<li><ul>", "<a x='", "<td><table>"],
)
def test_deeply_nested_or_malformed_markup_parses_in_linear_time(damage):
    assert extract_page_text(f"<p>{FIRST}</p>{damage * 20_000}") == FIRST


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", " ".join(LAYOUTS.values()))
            + ["one, two", " \n", "<", "&"]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_job_returns_exact_article_text(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, medium_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (None, ARTICLE_HTML * 1000),
    ]
    pages_df = samples.with_conflicting_columns(
        samples.table(spark, rows, "page_id bigint, html string, text string")
    )
    result_df = extract_main_text(pages_df)

    assert result_df.columns == pages_df.columns
    assert sorted(row.text for row in result_df.collect()) == [
        "",
        "",
        *[ARTICLE_TEXT] * 2,
        "\n\n".join([ARTICLE_TEXT] * 1000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []

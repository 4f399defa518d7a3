"""Tests for extracting visible text from HTML pages."""

import time
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import queries
from matchcast.llm.html_text import PaddingLimits, extract_text, render_html
from matchcast.operators.frames import create_local_dataframe
from tests.support import collect_sorted_rows

EXPECTED_TEXT_BY_HTML = {
    "<h1>Title</h1><p>one\n  two<p>th<b>re</b>e <i>four</i>": "Title\n\none two\n\nthree four",
    "<div>a</div><div><div>b</div></div>c<br>d<br><br>e": "a\nb\nc\nd\n\ne",
    "<p><b>bold<br><p>next</p>a</p>b": "bold\n\nnext\n\na\n\nb",
    "<head><title>t</title><style>p{}</style><script>x='</p>'</script>shown": "shown",
    "a<!-- <p>no --> &lt;b&gt; &copy;&#233;&nbsp;1 < 2 <a title='>'>c</a><p": "a <b> ©é 1 < 2 c",
    "<p hidden>x<p>a <span style='DISPLAY: none'>y<b>z</b></span>b<template>t</template>": "a b",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>": "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>": "a\nb",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li hidden>x<li>f</ul>": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f"
    ),
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>meaning<dt>next</dl>": (
        "2. a\n1. b\n\nterm\n  meaning\nnext"
    ),
    "a<pre>\nif x:\n    <b>y</b>\n\nz</pre><blockquote>q</blockquote>": (
        "a\n\nif x:\n    y\n\nz\n\n  q"
    ),
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>漢字<td>10<tr><td><td>7</table>end": (
        "Cap\nName  N\n漢字  10\n      7\n\nend"
    ),
    "<table><td rowspan=2>a<td>bbb<td>c<tr><td>d<br>e<td>f<tr><td colspan=2>g<td>h</table>": (
        "a  bbb  c\n   d    f\n   e\ng       h"
    ),
    "<table><tr><td><table><tr><td>a<td>b</table><td>c</table>": "a  b  c",
    "<table><tr><td>menu<td><p>one<p>two</table>": "menu\none\n\ntwo",
    "<svg><title>x</title><path/><text>a</text></svg> <textarea><b>&amp;</textarea>": "a\n<b>&",
    "<b><div hidden>x</b>y</div>a": "a",
    "<b><ol><li>a</b><li>b": "1. a\n2. b",
    "<b hidden><div>x</b>a</div><b><i hidden>y</b>z</i>b": "a\nb",
    "<table><td rowspan=0>a<td>b<tr><td>c<tr><td colspan=70>d<td>e</table>": "a  b\n   c\n   d  e",
}


@pytest.mark.parametrize("page, text", EXPECTED_TEXT_BY_HTML.items())
def test_renders_expected_text(page, text):
    assert render_html(page)[1] == text


def test_long_rowspan_keeps_adjacent_cells_aligned():
    rows = "".join(f"<tr><td>{number}" for number in range(1, 61))
    lines = render_html(f"<table><td rowspan=60>head<td>0{rows}")[1].split("\n")
    assert lines == ["head  0", *(f"      {number}" for number in range(1, 60)), "60"]


def test_respects_column_padding_limit():
    page = "<table><td>wide cell<td>a<tr><td>b<td>c</table>"
    assert render_html(page)[1] == "wide cell  a\nb          c"
    assert render_html(page, PaddingLimits(column=3))[1] == "wide cell  a\nb    c"


STYLED_HTML = "<p class='a md:b' id=c>one <b>two</b></p><p class=a>three</p>four"
STYLE_SHEETS = {
    ".a { DISPLAY: none }": "four",
    "b, #c { visibility: hidden } b { visibility: visible }": "two three four",
    "#c { display: block } p.a { display: none }": "one two four",
    "p { display: none !important; display: block } #c { display: block }": "four",
    "@import 'x;{'; /* .a { display: none } */ b { content: '}'; display: none }": "one three four",
    "div .a, .a::after, .A, .a.x { display: none } body { display: none }": "one two three four",
    "@media (max-width: 9px) { .a { display: none } }": "one two three four",
    "@media screen { .a { display: none } } @media print { .a { display: block } }": "four",
    r".a { display: none } @media (min-width: 9px) { .md\:b { display: block } }": "one two four",
    ".a { display: none } body > #c { display: block } .a:hover { display: block }": "one two four",
    ".a { display: none !important } body p { display: block }": "four",
    "} .a { display: none": "one two three four",
}


@pytest.mark.parametrize("sheet, words", STYLE_SHEETS.items())
def test_style_sheet_removes_only_unambiguously_hidden_text(sheet, words):
    assert (
        render_html(f"{STYLED_HTML}<style>{sheet}</style>")[1].split() == words.split()
    )


def test_style_sheets_control_layout_and_inline_styles_take_precedence():
    sheets = "<style>i { display: block } .off { display: none }</style>"
    sheets += "<style media=print>i { display: none }</style>"
    sheets += "<noscript><style>u { display: none }</style></noscript>"
    page = f"{sheets}a<i>b</i><u class=off style='display:inline'>c</u><u>d</u>"
    assert render_html(page)[1] == "a\nb\ncd"


TAGS = """
    p div b a span ul ol li table tr td th tbody caption h1 pre dd br body select option
""".split()


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TAGS, *(f"/{tag}" for tag in TAGS), "td rowspan=2"]),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(tags):
    page = "".join(f"<{tag}> w{number} " for number, tag in enumerate(tags))
    words = [word for word in render_html(page)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{number}" for number in range(len(tags)))


def render_markup(node) -> str:
    if isinstance(node, str):
        return f" {node} "
    tag, children = node
    inner = (
        f"<li>item {render_markup(c)}" if tag in ("ul", "ol") else render_markup(c)
        for c in children
    )
    return f"<{tag}>{''.join(inner)}</{tag.split()[0]}>"


def extract_text_segments(node) -> list[str | list[str]]:
    """Return a node's segments: a string per inline word and a list of rendered lines per block."""
    if isinstance(node, str):
        return [node]
    tag, children = node
    if tag not in ("ul", "ol"):
        inner = (
            []
            if "hidden" in tag
            else [segment for c in children for segment in extract_text_segments(c)]
        )
        indent = {"div": "", "blockquote": "  "}.get(tag)
        return (
            inner
            if indent is None
            else [[indent + line for line in segments_to_lines(inner)]]
        )
    lines = []
    for number, child in enumerate(children, start=1):
        marker = f"{number}. " if tag == "ol" else "- "
        for i, line in enumerate(
            segments_to_lines(["item", *extract_text_segments(child)])
        ):
            lines.append((" " * len(marker) if i else marker) + line)
    return [lines]


def segments_to_lines(segments) -> list[str]:
    groups = groupby(segments, type)
    return sum(
        (
            [" ".join(group)] if kind is str else sum(group, [])
            for kind, group in groups
        ),
        [],
    )


ELEMENTS = ["div", "b", "span", "ul", "ol", "blockquote", "div hidden", "b hidden"]
HTML_TREES = st.recursive(
    st.sampled_from(["one", "two", "three"]),
    lambda nodes: st.tuples(st.sampled_from(ELEMENTS), st.lists(nodes, max_size=4)),
)


@settings(max_examples=500, deadline=None)
@given(HTML_TREES)
def test_generated_pages_match_recursive_reference_renderer(tree):
    lines = render_html(render_markup(tree))[1].split("\n")
    assert list(filter(None, lines)) == segments_to_lines(extract_text_segments(tree))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td>x",
        "<b>x</p>",
        "x<",
        "<tr><td rowspan=99>x",
        "<tr><td rowspan=0>x",
        "<td colspan=999>x",
        "<b><div><i>x</b>",
        "x&#9",
        "<style>.a,p b{display:block;.b{</style><b class=a>x",
    ],
)
def test_large_and_deeply_nested_pages_use_linear_time_and_space(piece):
    start_time = time.process_time()
    text = render_html("<table>" + piece * 20_000)[1]
    assert text.count("x") + text.count("\t") >= 1 and len(text) < 500 * 20_000
    assert time.process_time() - start_time < 10


def test_handles_duplicate_null_and_empty_rows(spark):
    page = "<title> A &amp;\n B </title><p>text"
    pages_df = create_local_dataframe(
        spark,
        [(1, page), (1, page), (2, None), (None, "")],
        "page_id long, html string",
    )
    assert collect_sorted_rows(extract_text(pages_df).drop("html")) == [
        (1, "A & B", "text"),
        (1, "A & B", "text"),
        (2, None, ""),
        (None, None, ""),
    ]


def test_query_strips_all_markup(spark, sample_tables):
    rows = queries.html_extraction(spark, sample_tables).collect()
    assert len(rows) == queries.read_corpus_table(spark, sample_tables, "pages").count()
    for row in rows:
        assert row.title in row.text and not any(
            markup in row.text for markup in ("</", "&copy;", "{")
        )

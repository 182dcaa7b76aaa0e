"""Test main text extraction on synthetic HTML pages."""

from __future__ import annotations

import time

import pytest

from branchbook.llm.main_text import LineBlockConfig, extract_main_text
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (" ".join([word] * 40) for word in ("first", "second", "other"))
MENU_HTML = (
    "<ul>" + "<li><a href='/x'>A rather long entry of the menu</a></li>" * 9 + "</ul>"
)


def test_spans_extend_from_start_of_density_rise_to_drop():
    weights = [9, 0, 0, 0, 20, 0, 300, 5, 0, 0, 7, 0, 0, 0, 30, 0, 0, 0, 70, 70]
    assert list(LineBlockConfig().spans(weights)) == [slice(4, 11), slice(18, 20)]
    assert list(LineBlockConfig().spans([0, 3, 0, 0, 0, 8])) == [slice(5, 6)]
    assert (
        list(LineBlockConfig().spans([0, 0])) == list(LineBlockConfig().spans([])) == []
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        pytest.param(
            f"<div><div>Site name</div>{MENU_HTML}</div><div><div><h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
            f"</div></div><div><div>All rights reserved</div></div>",
            f"Title\n{FIRST}\nShort.\n{SECOND}",
            id="found by its density alone",
        ),
        pytest.param(
            f"<body class='left-sidebar'><header>{OTHER}</header><div class='cookie-notice'>{OTHER}</div>"
            f"<div><p>{FIRST}<div class=ad>{OTHER}</div><p>{SECOND}</div><aside>{OTHER}</aside>"
            f"<section id=comments><div><p>{OTHER}</div></section><form><label>{OTHER}</label></form><footer>{OTHER}",
            f"{FIRST}\n{SECOND}",
            id="long furniture",
        ),
        pytest.param(
            f"<div>{OTHER}</div><article><header><h1>Hi</h1></header><p><b>One<br><p>Two<div class='share'>Share</div>"
            f"<p><a href=/x>Three</a><p hidden>No<p style='display: none'>No</article>",
            "Hi\nOne\nTwo\nThree",
            id="short article with open tags",
        ),
        pytest.param(
            "<title>No</title><style>p{}</style><script>s='</p><p>No'</script><!-- <p>No --><P TITLE='a>b'>"
            "  1 < 2 &amp;amp; &lt;b&gt;\n\tcaf&eacute;&#33; un<i>split</i>&#x1F600;</P>",
            "1 < 2 &amp; <b> café! unsplit😀",
            id="markup and references",
        ),
        pytest.param(
            f"<form><p>{OTHER}<main><p>Body</main></form>",
            "Body",
            id="page inside a form",
        ),
        pytest.param(
            f"<form><div class='layout sidebar-right'><article class='post tag-social'><h1>Title</h1><p>{FIRST}</p>"
            f"<div class=share>Share</div></article><div class=sidebar>{OTHER}</div></div></form><div>Imprint</div>",
            f"Title\n{FIRST}",
            id="article in wrappers that are named like furniture",
        ),
        pytest.param(
            f"<div><h1>Title</h1><p>{FIRST}</div><div class=sidebar><article><h1>Teaser</h1><p>{OTHER}</article></div>",
            f"Title\n{FIRST}",
            id="teaser with a headline in the sidebar",
        ),
        pytest.param(
            f"<main><article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>{MENU_HTML}<div>{OTHER}</div></main>",
            f"Title\n{FIRST}\n{SECOND}",
            id="unnamed furniture beside the article",
        ),
        pytest.param(
            f"<article><h1>Title</h1><p>{FIRST}<p>{SECOND}</p>{f'<article><p>{OTHER}</article>' * 3}</article>",
            f"Title\n{FIRST}\n{SECOND}",
            id="comments as nested articles",
        ),
        pytest.param(
            f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>{f'<article><h2>Teaser</h2><p>{OTHER}</article>' * 3}",
            f"Title\n{FIRST}\n{SECOND}",
            id="only the teasers are articles",
        ),
        pytest.param(
            f"<main><h1>Title</h1><article>{FIRST}</article><article>{SECOND}</article></main>",
            f"Title\n{FIRST}\n{SECOND}",
            id="headline above the articles",
        ),
        pytest.param(
            f"<aside><article><h1>Teaser</h1><p>{OTHER}</article></aside>",
            "",
            id="only a sidebar",
        ),
        pytest.param(MENU_HTML, "", id="only a menu"),
        pytest.param("plain\ntext", "plain text", id="no markup"),
    ],
)
def test_extracts_main_text(page, text):
    assert LineBlockConfig().main_text(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<!--", "<script ", "<div>", "</b>", "<a b='", '<p x="y', "&#9", "9"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    LineBlockConfig().main_text("&#" + piece * 100_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    schema = "page_id BIGINT, html STRING"
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (None, "<nav>x"),
        (4, "<p>many words</p>" * 50_000),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, schema))
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, ""),
        (4, "\n".join(["many words"] * 50_000)),
    ]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(create_df(spark, [], schema)).collect() == []

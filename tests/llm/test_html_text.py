"""Test main text extraction on synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_unchanged,
    deterministic_settings,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from wedgework.llm.html_text import extract_main_text
from wedgework.llm.kernels.html_blocks import parse_blocks
from wedgework.llm.kernels.tag_paths import select_content

PAGES_SCHEMA = "page_id bigint, html string"
LONG_PARAGRAPH = " ".join(
    ["A sentence of the story, with a clause, goes on and on."] * 5
)
ARTICLE_HTML = f"<h1>Title</h1><p>{LONG_PARAGRAPH}<p>So.</p><h2>Part</h2><ul><li>one<li>two</ul><p>{LONG_PARAGRAPH}</p>"
ARTICLE_BLOCKS = ["Title", LONG_PARAGRAPH, "So.", "Part", "one", "two", LONG_PARAGRAPH]
LINKS_HTML = (
    "<ul>" + '<li><a href="/">Some other page, far away.</a></li>' * 30 + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<head><title>Site</title></head><body><header><h1>Site</h1></header>
        <nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}<div class="shareBar">Share this, now.</div>
        </article><aside><p>{LONG_PARAGRAPH}</p></aside></main><footer>{LONG_PARAGRAPH}""",
    "named_divisions": f"""<body class="comments-open"><div id="cookie-notice"><p>{LONG_PARAGRAPH}</p></div>
        <div class="with-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-2">Buy, buy.</div></div>
        <div class="sidebar">{LINKS_HTML}</div></div>""",
    "meaningless_names": f"""<body><div class="x"><div class="a">{LINKS_HTML}</div>
        <div class="b">Buy this thing, today.</div><div class="c">{ARTICLE_HTML}</div>
        <div class="d"><div><p>Nice, thanks!</p></div><div><p>I agree.</p></div></div></div>
        <div>Copyright by somebody, all rights reserved.</div>""",
    "flat": f"<body>{LINKS_HTML}<div>An offer, just for you.</div>{ARTICLE_HTML}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td class=story>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "inside_a_form": f"<form><div>{ARTICLE_HTML}</div></form><form><p>Your name, please.</p></form>",
    "longer_comments": f"""<article class="has-comments">{ARTICLE_HTML}</article>
        <section id="comments">{f"<article><p>{LONG_PARAGRAPH}</p></article>" * 9}</section>""",
    "title_apart": f"""<article><header><h1>Title</h1></header>
        <div class="text">{ARTICLE_HTML.removeprefix("<h1>Title</h1>")}</div></article>""",
    "teaser_in_an_article": f"<body><div>{ARTICLE_HTML}</div><article><p>Read on, here.</p></article>",
    "teaser_in_main": f"<body><main><p>Read on, here.</p></main><div>{ARTICLE_HTML}</div>",
}


def extract(html):
    return select_content(*parse_blocks(html), threshold=0.4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(LAYOUTS[layout]) == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a &amp;lt;\n\t&#233;&nbsp;&copy; <b>x</b>y </p>", ["a &lt; é © xy"]),
        ("<p><b>one<br><p>two<br/>three</i></div>", ["one", "two", "three"]),
        ('<p>a<script>x="</p>"</script><!-- <p>no --><style>p{}</style>b</p>', ["ab"]),
        (
            '<p>a<span hidden>x<span>y</span>z</span><i style="display: none">x</p><p>b',
            ["a", "b"],
        ),
        ('<p>See <a href="/">the long linked part</a>.', ["See the long linked part."]),
        ("<![bad[ x ]]><p>1 < 2", ["1 < 2"]),
        (f"<div>{LONG_PARAGRAPH}</div><article><p>Of</p></article>", [LONG_PARAGRAPH]),
        (f"<aside>{LONG_PARAGRAPH}</aside><article><p>Of</p></article>", ["Of"]),
        (
            f"<div>{LONG_PARAGRAPH}</div><article><p>{LONG_PARAGRAPH}</p></article>",
            [LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"<nav>{LINKS_HTML}</nav><article></article><footer>{LONG_PARAGRAPH}</footer>",
            [],
        ),
    ],
)
def test_markup(html, expected):
    assert extract(html) == expected


@pytest.mark.parametrize("tag", ["article", "main"])
def test_semantic_tag_excludes_lower_scoring_text_outside_it(tag):
    shorter_text = LONG_PARAGRAPH[: len(LONG_PARAGRAPH) // 2].strip()
    assert extract(f"<div><p>{LONG_PARAGRAPH}</p></div><div>{shorter_text}</div>") == [
        LONG_PARAGRAPH,
        shorter_text,
    ]
    assert extract(
        f"<{tag}><p>{LONG_PARAGRAPH}</p></{tag}><div>{shorter_text}</div>"
    ) == [LONG_PARAGRAPH]


@deterministic_settings
@given(
    st.lists(
        st.sampled_from([*"<>/&![-= a", "<p>", "</p>", "<li>", "<svg>", "</div>", "&#"])
    )
)
def test_malformed_html_yields_nonempty_trimmed_blocks(fragments):
    assert all(
        block and block == block.strip() for block in extract("".join(fragments))
    )


def test_edge_case_rows(spark):
    pages = [(1, None), (2, ""), (None, "plain"), *[(3, "<p>a<p>b")] * 2]
    pages += [(4, "<div>" * 30_000 + "deep"), (5, "<p>Long." * 50_000)]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA), "text")
    )
    assert collect_row_counts(extracted_df, "page_id", "text") == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "plain"): 1,
        (3, "a\nb"): 2,
        (4, "deep"): 1,
        (5, "\n".join(["Long."] * 50_000)): 1,
    }
    assert_extra_columns_unchanged(extracted_df)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []

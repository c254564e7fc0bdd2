"""Tests for main text extraction, using synthetic HTML layouts and the pages table."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import plans
from lanewise.llm.html_text import extract_main_text, html_to_main_text
from tests.llm.corpus import get_physical_plan, generate_text, add_conflicting_columns
from tests.support import collect_multiset, data_dir, make_df, collect_rows

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
THREE = generate_text(3, 70)
NOISE = generate_text(4, 18)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LAYOUTS = {
    "nothing but density to go by": (
        f"<div>{MENU_HTML}</div><div>{NOISE}</div><div><div><h1>Title</h1>{ARTICLE_HTML}{MENU_HTML}</div>"
        f"<div><p>{NOISE}</p>{MENU_HTML}</div></div><div>{NOISE} <a href='/'>Imprint</a></div>"
    ),
    "marked furniture that outweighs the article": (
        f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div>"
        f"<div class='ad-slot'>{NOISE}</div><form><p>{NOISE}</p></form></article>"
        f"<section id='comments'><article>{ARTICLE_HTML * 3}</article></section></main><aside>{ARTICLE_HTML * 2}</aside>"
    ),
    "a table with line breaks": (
        f"<table><tr><td>{MENU_HTML}<td><b>Title</b><br>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>{NOISE}</table>"
    ),
    "an article in parts": (
        f"{MENU_HTML}<div><h2>Title</h2><div class='part'><p>{ONE}<p>{TWO}</div><div class='promo'>{NOISE}</div>"
        f"<div class='part'><p>{THREE}</div><div class='part'><a href='/more'>More</a></div></div>"
    ),
    "a headline in a wrapper, an inline advert and a button that is never closed": (
        f"{MENU_HTML}<div><div class='post-header'><h1>Title</h1></div><p>{ONE} <span class='adBox'>{NOISE}</span></p>"
        f"<div><button>Share</div><p>{TWO}</p><p>{THREE}</p></div><div id='commentList'>{ARTICLE_HTML * 2}</div>"
    ),
    "a form around the whole page": (
        f"<form><div class='has-sidebar'>{MENU_HTML}<div><h1>Title</h1>{ARTICLE_HTML}</div>"
        f"<div class='sidebar'>{NOISE}</div></div></form>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("title", ["Site", "Title - Site"])
def test_extracts_article_from_each_layout(layout, title):
    page = f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert html_to_main_text(page).split("\n") == ["Title", ONE, TWO, THREE]


@pytest.mark.parametrize(
    "article",
    ["<h1>Title</h1><p>{}</p>", "<div><h1>Title</h1></div><div><p>{}</p></div>"],
)
def test_prefers_short_article_with_headline_over_long_unlabeled_comments(article):
    comments = f"<div><p>{THREE}</p></div>" * 4
    page = f"<title>Title | Site</title>{MENU_HTML}<div>{NOISE}</div><div>{article.format(TWO)}</div><div>{comments}</div>"
    assert html_to_main_text(page).split("\n") == ["Title", TWO]


def test_strips_markup_and_decodes_entities_once():
    page = (
        "<article><p> a\n\t<b>b</b>c <a href='x>y'>&lt;d&gt;</a> &amp;amp; &#x1F600;<script>s = '</p>'</script>"
        "<!-- <p>no --><span style='display: none'>no</span><svg><g>no</g></svg><p hidden>no<p>e<style>p{}</style>"
    )
    assert html_to_main_text(page) == "a bc <d> &amp; 😀\ne"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a\thref=x> </a> <li> <nav> <![ <!-- < > &# x </body>".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "</", '<a b="', "<?", "<script>", "<div cla"]
)
def test_drops_unterminated_markup_in_linear_time(unclosed):
    assert html_to_main_text("<p>1 < 2</p>" + unclosed * 200_000) == "1 < 2"


def test_handles_edge_case_rows_and_deep_nesting(spark):
    long_text = generate_text(5, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>x</nav>"),
        (4, "plain"),
        (4, "plain"),
        (None, "<div>" * 20_000 + long_text),
    ]
    rows += [(5, f"a &#{'9' * 5000}; b")]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id long, html string", rows), "text n_chars"
    )
    extracted_df = extract_main_text(pages_df)
    assert collect_multiset(extracted_df, "page_id", "text", "n_chars") == {
        (1, "", 0): 1,
        (2, "", 0): 1,
        (3, "", 0): 1,
        (4, "plain", 5): 2,
        (5, "a � b", 5): 1,
        (None, long_text, len(long_text)): 1,
    }
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_full_article_from_every_page_in_table(spark):
    input_dir = data_dir("sf0.1")
    expected = {}
    for page_id, page in collect_rows(
        plans.read_corpus_table(spark, input_dir, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected[page_id] = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
    assert (
        dict(
            collect_rows(plans.extract_page_texts(spark, input_dir), "page_id", "text")
        )
        == expected
    )

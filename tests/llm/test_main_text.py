"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmill.llm.html_blocks import FEATURES, extract_blocks
from promptmill.llm.html_examples import generate_example_pages
from promptmill.llm.main_text import (
    default_block_tree,
    extract_main_text,
    train_block_tree,
)
from promptmill.sources.tables import read_table
from tests.llm.texts import collect_by_key, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = generate_text(1, 80)
MARKUP_FRAGMENTS = [
    *"<>&;\"'/= x",
    "<p>",
    "</p>",
    "<a href=",
    "<!--",
    "-->",
    "<![",
    "<script>",
    "&#x",
]


@pytest.fixture(scope="module")
def tree(spark):
    return default_block_tree(spark)


def predict_main_blocks(tree, page):
    blocks = extract_blocks(page)
    return [
        text
        for text, is_main in zip(blocks.texts, tree.predict(blocks.features))
        if is_main
    ]


def test_extract_blocks_normalizes_text_and_computes_features():
    blocks = extract_blocks(
        "<title>no</title><script>x = '</p><p>no'</script><!-- <p>no --><p>A &amp;amp;\n <b>b</b>c"
        "&nbsp;&#x1F600;<p><a href='>'>link</a> text<svg><g>no</g></svg><br>last"
        "<div hidden>no</div><a hre"
    )
    assert blocks.texts == ["A &amp; bc 😀", "link text", "last"]
    features = dict(zip(FEATURES, blocks.features[1]))
    assert [features[name] for name in FEATURES[:6]] == [2, 0.5, 4, 0, 1, 0]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join))
def test_parser_handles_malformed_markup(page):
    assert all(
        text == " ".join(text.split()) != "" for text in extract_blocks(page).texts
    )


@pytest.mark.parametrize(
    "page",
    [
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header>"
        "<h1>Title</h1><p>By someone</header><p>{0}<div class=ad-slot>{0} buy</div><p>Short."
        "<section id=comments><article><p>{0} reply</article></section></article>"
        "<aside><p>{0} aside</aside></main><footer>{0} footer</footer>",
        "<body class='has-sidebar'><form><div class='cookieNotice'>{0} cookies</div>"
        "<div class='wrap with-sidebar'><div class='entry-content'><h2>Title</h2><p>{0}</p>"
        "<ul><li><a href=/>Read another story</a></ul><p>Short.</p></div><div class='comment'>"
        "<div class='content'>{0} reply</div></div></div></form>",
        "<div><a href=/>Home</a> <a href=/>News</a></div><div>We use cookies here.</div>"
        "<div><h1>Title</h1><p>{0}</p><p>Short.</p></div><div><p>Nice post, thanks!</p></div>"
        "<div>All rights reserved.</div>",
    ],
)
def test_removes_boilerplate_across_markup_styles(tree, page):
    assert predict_main_blocks(tree, page.format(LONG_TEXT)) == [
        "Title",
        LONG_TEXT,
        "Short.",
    ]


def test_tree_is_accurate_on_held_out_pages(tree):
    held_out = generate_example_pages(150, seed=1)
    is_correct = [
        "\n".join(predict_main_blocks(tree, page)) == text for page, text in held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_tree_fits_custom_labels(spark):
    page = f"<p>{LONG_TEXT}<p><a href=/>only links count</a>"
    labelled = [(page, "only links count")] * 10 + [(None, None)]
    labelled = spark.createDataFrame(labelled, "html string, main_text string")
    assert predict_main_blocks(train_block_tree(labelled), page) == ["only links count"]
    assert len(predict_main_blocks(train_block_tree(labelled.limit(0)), page)) == 2


def test_returns_one_row_per_edge_case_page(spark, tree):
    nested_html = "<article>" + "<div><b>" * 5000 + f"<p>{LONG_TEXT}" * 2000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", nested_html),
        *[(3, "v", "<article>😀 é")] * 2,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "n_chars"
    )
    expected_texts = ["", "", "\n".join([LONG_TEXT] * 2000), "😀 é", "😀 é"]
    assert [row[:4] for row in extract_main_text(pages, tree).collect()] == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, tables, tree):
    pages = read_table(spark, tables, "pages")
    actual = collect_by_key(extract_main_text(pages, tree), "page_id")
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page.page_id].text == "\n".join(filter(None, blocks))

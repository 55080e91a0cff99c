import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm.corpus import read_table
from nightledger.llm.pages.alignment import longest_common_subsequence
from nightledger.llm.pages.extraction import extract_main_text
from nightledger.llm.pages.lines import extract_page_lines
from nightledger.llm.queries import page_texts
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF
from tests.llm.samples import to_multiset, random_text, with_conflicting_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def run_extraction(spark, rows, **options):
    records = [dict(zip(PAGES_SCHEMA.names, row, strict=True)) for row in rows]
    pages_df = with_conflicting_columns(
        spark, pa.Table.from_pylist(records, PAGES_SCHEMA)
    )
    return to_multiset(extract_main_text(pages_df, **options), "page_id", "text")


def make_non_semantic_page(section, *blocks):
    """Build a synthetic page whose markup does not distinguish boilerplate from content."""
    content = "".join(f"<div>{block}</div>" for block in blocks)
    return f"<div>The Daily Sample</div><div>More {section}</div>{content}<div>Imprint</div>"


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(np.array(left), np.array(right))
    right_iter = iter(right)
    assert len(set(indices)) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;\n b&#33;<br>c<b>d</b> &lt;i&gt;<P>1 < 2",
            ["a & b! cd <i>", "1 < 2"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>c --><p title="a>b">d',
            ["d"],
        ),
        ("<nav>a</nav><div class='top ad'>b</div>c<form>d</form><footer>e", ["c"]),
        (
            "a<article><header><h1>b</h1></header>c<div id=comments>d</div></article>e",
            ["b", "c"],
        ),
        ("<article><p><b>a<br><p>b</p></article><footer>c", ["a", "b"]),
        (
            "<form><div class='has-sidebar'>a<main>b<aside>c</aside></main></div></form>",
            ["b"],
        ),
        (
            "<p class=notice>a<p>b<ul><li hidden>c<li>d<li><a href=/>e</a></ul></i>",
            ["b", "d"],
        ),
        ("<p>a</p><script>never closed <p>b", ["a"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
    ],
)
def test_extracts_page_lines(html, lines):
    assert [line.text for line in extract_page_lines(html)] == lines


@pytest.mark.parametrize(
    "damage", ["<", "<a ", '<a b="', "<div>", "</div>", "<!--", "&", "<b><p>"]
)
def test_parses_large_malformed_markup_in_one_pass(damage):
    assert extract_page_lines("<p>start</p>" + damage * 100_000)[0].text == "start"


def test_removes_lines_shared_with_nearest_page(spark, configure):
    configure({MIN_SLICE_ROWS_CONF: "10"})
    rows, expected = [], Counter()
    for i in range(200):
        section = ("news", "sport", "arts")[i % 3]
        blocks = [f"Title {i}", random_text(i, 20)]
        url = f"{'https' if i % 2 else 'http'}://Site.example:80/{section}/{i}?ref=x"
        rows.append((i, url, make_non_semantic_page(section, *blocks)))
        expected[i, "\n\n".join(blocks)] += 1
    assert run_extraction(spark, rows) == expected


def test_preserves_text_of_duplicate_pages_and_article_elements(spark):
    story_html = make_non_semantic_page("news", "A story")
    shared_html = "<p>Said twice</p><div>Print this</div>"
    rows = [
        (1, "http://a.example/1", story_html),
        (1, "http://a.example/1", story_html),
        (2, "http://a.example/1-again", story_html),
        (3, "http://a.example/2", make_non_semantic_page("news", "Another")),
        (4, "http://b.example/1", f"<article><p>One</p>{shared_html}</article>"),
        (5, "http://b.example/2", f"<article><p>Two</p>{shared_html}</article>"),
        (6, "http://c.example/1", make_non_semantic_page("news", "Alone")),
    ]
    assert sorted(run_extraction(spark, rows).elements()) == [
        *[(1, "A story")] * 2,
        (2, "A story"),
        (3, "Another"),
        (4, "One\n\nSaid twice"),
        (5, "Two\n\nSaid twice"),
        (6, "The Daily Sample\n\nMore news\n\nAlone\n\nImprint"),
    ]


def test_page_diff_extracts_content_without_trusting_markup(spark):
    template = "<article><p>Welcome</p></article><nav><a href=/>Home</a></nav><aside>Story {}</aside>"
    rows = [(i, f"http://a.example/{i}", template.format(i)) for i in (1, 2)]
    assert sorted(run_extraction(spark, rows, trust_markup=False)) == [
        (1, "Story 1"),
        (2, "Story 2"),
    ]


def test_handles_edge_case_rows(spark):
    large_pages = {name: [f"{name} {i}" for i in range(60_000)] for name in "ab"}
    rows = [
        (None, None, None),
        (1, "no url", "x"),
        (1, None, "x<p>y"),
        (2, "http://h/", ""),
    ]
    rows += [
        (3, f"http://h/{name}", make_non_semantic_page("news", *blocks))
        for name, blocks in large_pages.items()
    ]
    expected = [(None, ""), (1, "x"), (1, "x\n\ny"), (2, "")]
    expected += [(3, "\n\n".join(blocks)) for blocks in large_pages.values()]
    assert run_extraction(spark, rows) == Counter(expected)


def test_handles_empty_input(spark):
    assert not run_extraction(spark, [])


def test_query_returns_article_text(spark, medium_bank):
    pages_df = read_table(spark, medium_bank, "pages").select("page_id", "html")
    for row in (
        page_texts(spark, medium_bank).join(pages_df, "page_id", "full").collect()
    ):
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )

"""Tests for page-level and host-level main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm import hot_keys, jobs
from counterweight.llm.html_extraction import extract_main_text, select_content_paths
from counterweight.llm.html_outline import extract_page_text
from tests.llm.corpus import sorted_rows, read_rows, table

COLUMNS = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    *"<>/='\" x",
    "&amp",
    "<!--",
    *"<p> <div> </div> <a <li> <td> <nav> <h1> <script>".split(),
]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("bare  text, 1 < 2", "bare text, 1 < 2"),
        (
            "<p>a&amp;b &#233;&nbsp;&lt;i&gt;\n c<p><b>un</b>cut<br>up",
            "a&b é <i> c\n\nuncut up",
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c --><P>x',
            "x",
        ),
        ("<p title=\"a > b\" data-x='<p>'>x</p><script>never closed<p>y", "x"),
        ("<nav>menu</nav><article></article><footer>only clutter here</footer>", ""),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>One "
            '<span class="ad">buy</span><a href="/">two</a></p><div class="shareBar">x</div>'
            "<form><label>Mail</label></form><p hidden>x</p><section><p>Three</p></section>"
            '<section id="comments"><article><p>A long, long comment</p></article></section>'
            "</article><aside>x</aside>",
            "Title\n\nOne two\n\nThree",
        ),
        (
            "<form><div class='sidebar-layout'><main><p>Wrapped</p></main></div></form>",
            "Wrapped",
        ),
        (
            "<div><p>Text of the page</p><ul>" + "<li><a href=/>link</a>" * 3,
            "Text of the page",
        ),
        (
            '<h2 id="related">Related</h2><pre>x <i class="comment"># y</i>',
            "Related\n\nx # y",
        ),
        (
            "<div><h1>Title</h1><div><p>Some text</p></div></div><p>x",
            "Title\n\nSome text",
        ),
        (
            "<div><p>The story itself</p></div><div><p>Aside</p></div>",
            "The story itself",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(14),
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_page_text(page, [])[0] == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_blocks(fragments):
    text, _ = extract_page_text("".join(fragments), ["div"])
    assert (
        all(block == " ".join(block.split()) != "" for block in text.split("\n\n"))
        or not text
    )


def make_templated_page(item_id, content, boilerplate):
    content_div = f'<div class="item-{item_id + 100} x"><p>{content}</p></div>'
    return f'{content_div}<div class="y"><p>{boilerplate}</p></div>'


@pytest.mark.parametrize("broadcast_bytes", [hot_keys.MAX_BROADCAST_BYTES, 0])
def test_host_content_paths_override_page_heuristic(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    noisy_page = make_templated_page(9, "Short", "Far more chatter than story")
    long_text = "word " * 100_000 + "end"
    typical_rows = [
        (n, f"http://WWW.a.example/{n}", make_templated_page(n, "A long story", "Hi"))
        for n in range(3)
    ]
    rows = [
        *typical_rows,
        typical_rows[0],
        (3, "https://user@a.example:8080?q", noisy_page),
        (4, "https://b.example/", noisy_page),
        (5, "http://a.example/", f"<article>{long_text}</article>"),
        (6, None, "<p>No address"),
        (None, "http://a.example/", None),
    ]
    texts = ["A long story"] * 4 + [
        "Short",
        "Far more chatter than story",
        long_text,
        "No address",
        "",
    ]
    actual = extract_main_text(table(spark, rows, COLUMNS)).drop("path").collect()
    assert sorted_rows(actual) == sorted_rows(
        (*row[:2], t) for row, t in zip(rows, texts, strict=True)
    )


def test_content_paths_are_ranked_by_selection_rate(spark):
    def make_page(content_class, other_class="none"):
        return f"<div class={content_class}>the story</div><div class={other_class}>x</div>"

    pages = (
        [make_page("c")] * 20
        + [make_page("b", "c"), make_page("a", "c")] * 6
        + [make_page("rare")] * 2
    )
    rows = [(page_id, "//h.example", page) for page_id, page in enumerate(pages)]
    content_paths = select_content_paths(table(spark, rows, COLUMNS)).collect()
    assert content_paths == [("h.example", ["div.a", "div.b", "div.c"])]


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], COLUMNS)).isEmpty()


def test_job_extracts_article_text(spark, small_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(small_dir, "pages")
    }
    actual = jobs.page_texts(spark, small_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)

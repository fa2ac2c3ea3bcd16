"""Main-text extraction tests. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from shelfmate.llm import queries
from shelfmate.llm.style_tree import extract_main_text
from tests.comparing import assert_rows_equal, make_df, run_query
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_unlabelled_page(n):
    """Build a page with no semantic tags or class names that identify the article."""
    return f"""
    <body><div><p>The Daily Example, since 1901</p></div>
    <div class="x2"><a href="/">{prose(n, 2)}</a> <a href="/">{prose(-n, 2)}</a></div>
    <div><p>{prose(n)}</p><p>{prose(n + 100)}</p><p>The end.</p>
      <div class="x4"><p>Read {n} times. Tell your friends about us.</p></div></div>
    <div class="x5"><p>All rights of all kinds are reserved by the example company and its heirs.
      <div class="x6">{prose(n, 1)}</div></div></body>
    """


def extract_page_texts(spark, rows):
    extracted = extract_main_text(make_df(spark, PAGE_SCHEMA, rows)).collect()
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in sorted(extracted)]


MARKUP_BLOCK_CASES = [
    ("<p>a &amp; b&#33; &eacute;&lt;i&gt;</p>", ["a & b! é<i>"]),
    ("<p> a\n\t b<br>c<b>d</b>e </p><p></p>", ["a b cde"]),
    ("<p><b>open<br><p>next</i></p></div>rest", ["open", "next", "rest"]),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
    ('<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a', ["a"]),
    (
        "<nav>n</nav><header>h</header>a<aside>s</aside><form>f</form><footer>f</footer>",
        ["a"],
    ),
    (
        '<p class="cookie-notice">c<p>a<div id="userComments"><article>c</article></div>',
        ["a"],
    ),
    ('<p hidden>h</p><p style="display: none">h</p><p role="banner">b</p>', []),
    ('<div class="has-sidebar reading">a</div>', ["a"]),
    ("<form><main>a</main><button>b</button></form>", ["a"]),
    ("<article><header><h1>t</h1><p>by</p></header>a</article>", ["t", "a"]),
    ("<![broken]><p>a <", ["a <"]),
    ('<p>a<span class="ad">b</span></p><menu><li>m</menu><dialog>d</dialog>', ["a"]),
    ("<header><h1>A long name of a site</h1></header><div>a</div>", ["a"]),
    ('<div class="promo"><h1>A long offer</h1></div><article></article>', []),
    ("<div><h1>Title</h1></div><div>A short text.</div>", ["Title", "A short text."]),
    (
        "<div><h1>Site</h1><p>Hi</p></div><article>A short text.</article>",
        ["A short text."],
    ),
]


def test_extracts_text_blocks(spark):
    rows = [(n, f"{n}.org", markup) for n, (markup, _) in enumerate(MARKUP_BLOCK_CASES)]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(blocks) for _, blocks in MARKUP_BLOCK_CASES
    ]


def test_learns_template_per_host(spark, as_if_large):
    urls = ["https://Example.org/a", "http://me@example.org:80?b", "example.org/c"]
    rows = [(n, urls[n % 3], make_unlabelled_page(n)) for n in range(1, 10)]
    *host_texts, other_text = extract_page_texts(
        spark, [*rows, (10, "http://other.org", make_unlabelled_page(10))]
    )
    assert host_texts == [
        f"{prose(n)}\n\n{prose(n + 100)}\n\nThe end." for n in range(1, 10)
    ]
    assert (
        prose(10) in other_text
        and "Daily Example" in other_text
        and prose(-10, 2) not in other_text
    )


def test_drops_text_outside_article_even_if_unique(spark):
    article_page = (
        f"<div>{prose(1, 9)}</div><article><h1>T</h1><div>{prose(2)}</div></article>"
    )
    heading_page = (
        f"<div id=a><h1>T</h1><div>{prose(3)}</div></div><div id=b>{prose(4, 9)}</div>"
    )
    actual = extract_page_texts(
        spark, [(1, "a.org", article_page), (2, "b.org", heading_page)]
    )
    assert actual == [f"T\n\n{prose(2)}", f"T\n\n{prose(3)}"]


@pytest.mark.parametrize("wrapper", ["<form>", '<div class="page ad-free">'])
def test_keeps_article_inside_boilerplate_like_wrapper(spark, wrapper):
    template = (
        '{}<nav>Home</nav><div><h1>{}</h1><p>{}</p><div class="ad">{}</div></div>'
    )
    rows = [
        (n, "a.org", template.format(wrapper, prose(n, 3), prose(n), prose(-n, 9)))
        for n in (1, 2)
    ]
    assert extract_page_texts(spark, rows) == [
        f"{prose(n, 3)}\n\n{prose(n)}" for n in (1, 2)
    ]


def test_keeps_article_repeated_on_every_page_of_host(spark):
    rows = [
        (n, "a.org", f"<article><h1>T</h1><div>{prose(1)}</div></article>")
        for n in range(30)
    ]
    assert extract_page_texts(spark, rows) == [f"T\n\n{prose(1)}"] * 30


def test_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    markup = [None, "", "\U0001f600", "<div>" * 3_000 + "deep", f"<p>{long_text}"]
    rows = [
        *((n, None, page) for n, page in enumerate(markup)),
        *[(None, "", "same")] * 2,
    ]
    conflicting_cols = [
        f"'mine' AS {name}" for name in ("text", "n_chars", "page", "tree", "layout")
    ]
    actual = extract_main_text(
        make_df(spark, PAGE_SCHEMA, rows).selectExpr("*", *conflicting_cols)
    )
    texts = ["", "", "\U0001f600", "deep", long_text, "same", "same"]
    expected = [
        (*row[:2], t, len(t), "mine", "mine", "mine") for row, t in zip(rows, texts)
    ]
    assert_rows_equal(actual, expected)


def test_empty_input(spark):
    assert extract_page_texts(spark, []) == []


def expected_article_text(markup):
    article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", article_html)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
    )


def test_extracts_all_pages(spark, small_shop):
    pages = run_query(small_shop, "SELECT page_id, html FROM pages")
    actual = queries.page_texts(spark, small_shop).select("page_id", "text")
    assert_rows_equal(
        actual, [(page_id, expected_article_text(markup)) for page_id, markup in pages]
    )


def test_extracts_all_pages_without_semantic_tags_or_classes(spark, small_shop):
    def replace_semantic_tags(markup):
        return re.sub(
            r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", markup
        )

    pages = run_query(
        small_shop, "SELECT page_id, url, html FROM pages ORDER BY page_id"
    )
    actual = extract_page_texts(
        spark,
        [
            (page_id, url, replace_semantic_tags(markup))
            for page_id, url, markup in pages
        ],
    )
    assert actual == [expected_article_text(markup) for *_, markup in pages]

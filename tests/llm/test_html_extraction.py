"""Tests for main-text extraction on synthetic semantic and non-semantic HTML and sample data."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dailylake.llm.arrays import counts_to_offsets
from dailylake.llm.html_extraction import (
    BoilerplateConfig,
    extract_main_text,
    extract_host_texts,
)
from dailylake.llm.queries import page_texts
from dailylake.llm.suffix_array import count_sharing_streams, build_suffix_array
from dailylake.schemas import BIGINT, STRING, build_schema
from dailylake.session import create_small_dataframe
from tests.comparing import assert_rows, fetch_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = build_schema(page_id=BIGINT, url=STRING, html=STRING)
SINGLE_PAGE_CASES = {
    "<p>in<b>line</b> tags&nbsp;&amp;\n re&#102;erences<br>next": "inline tags & references next",
    "<title>t</title><script>'</p><p>'</script><STYLE>p{}</STYLE><!-- <p>c -->kept": "kept",
    "<p title='a > b'>1 < 2 &lt;b&gt;</p></div></span><p>cut <a href=\"x": "1 < 2 <b> cut",
    "<header>h</header><nav>n</nav><p>text<aside>a</aside><form>f</form><footer>f": "text",
    "<div>outside</div><article><h1>Title</h1><p><b>one<p>two</article>after": "Title one two",
    "<article><header><h1>Title</h1>by me</header>text<div class='adSlot'>ad</div>": "Title text",
    "<article>text</article><div id='comments'><article>a far longer comment</article>": "text",
    "<div class='has-sidebar'><p>text <span class='ad'>ad</span>on<p hidden>no</div>": "text on",
    "<form><div>outside</div><main><p>inside</p></main></form>": "inside",
    "<ul><li class='share'>share<li>item</ul><svg/><p style='display: none'>no": "item",
    "<div><p>one two<div class='quote'>nested</div><p>three<table><td>cell</table></div>": (
        "one two nested three cell"
    ),
    "<table><td><a href=x>menu</a><td><h1>Title</h1>the long text<td>aside": "Title the long text",
    "<li><a href=x>menu</a></li><p>text <a href=y>with a link</a><p>more": "text with a link more",
    "<a name=top><span><article>one <a href=x>two</a></span> three": "one two three",
    f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
    "<nav>only a menu</nav>": "",
    "<div>" * 20_000 + "deep": "deep",
}


def make_non_semantic_page(site_id: int, paragraphs: list[str], advert: int = 0) -> str:
    """Build a page with more boilerplate than article text and no markup to distinguish them."""
    menu, notice, promo, footer = (
        generate_text(-10 * site_id - part, 60) for part in range(1, 5)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in [*paragraphs, promo])
    parts = [menu, notice, body, generate_text(9000 + advert, 12), footer]
    return "".join(f"<div>{part}</div>" for part in parts)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 7))
def test_shared_substrings_are_counted_by_distinct_streams(streams, length):
    def max_stream_count(stream, pos):
        starts = range(max(pos - length + 1, 0), min(pos, len(stream) - length) + 1)
        windows = [stream[start : start + length] for start in starts]
        return max(
            (sum(window in other for other in streams) for window in windows), default=1
        )

    text = "".join(streams)
    symbols = np.frombuffer(text.encode(), np.uint8)
    prefixes = [
        text[start : start + length] for start in build_suffix_array(symbols, length)[0]
    ]
    assert prefixes == sorted(prefixes)
    counts = count_sharing_streams(
        symbols, counts_to_offsets(list(map(len, streams))), length
    )
    assert counts.tolist() == [
        max_stream_count(stream, pos)
        for stream in streams
        for pos in range(len(stream))
    ]


@pytest.mark.parametrize("page", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_main_text_from_single_page(page):
    assert extract_host_texts([page], BoilerplateConfig()) == [
        (SINGLE_PAGE_CASES[page], 0)
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 22, 60_000])
def test_detects_host_boilerplate_from_repetition_alone(spark, shard_bytes):
    rows, expected = [], []
    for page_id in range(400):
        site_id = 1 if page_id % 8 else 2
        # Some pairs of pages share the same article.
        article = [
            generate_text(1000 + 2 * (page_id - (page_id % 20 == 3)) + n, 15)
            for n in range(2)
        ]
        url = f"{['http://www.', 'HTTPS://'][page_id % 3 == 0]}site{site_id}.example/{page_id}"
        rows.append(
            (page_id, url, make_non_semantic_page(site_id, article, advert=page_id % 3))
        )
        expected.append((page_id, " ".join(article)))
    result_df = extract_main_text(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), shard_bytes=shard_bytes
    )
    assert_rows(result_df.select("page_id", "text"), expected)


@pytest.mark.parametrize(("shard_pages", "n_waves"), [(1000, 1), (40, 1), (6, 3)])
def test_counts_repeats_per_host_across_shards(spark, shard_pages, n_waves):
    # Each ad appears on only two pages, which are rarely in the same shard.
    articles = [(generate_text(n, 30), generate_text(500 + n, 20)) for n in range(120)]
    html_pages = [
        f"<article><p>{first}<div>{generate_text(-1 - n // 2, 10)}</div><p>{second}"
        for n, (first, second) in enumerate(articles)
    ]
    rows = [
        (n, f"http://a.example/{n}", page)
        for n, page in enumerate([*html_pages, None, "<p>few"])
    ]
    expected = [(" ".join(article), 10) for article in articles] + [("", 0), ("few", 0)]
    # Duplicate pages and pages from other hosts must not cause words to count as shared.
    rows += [
        (200 + n, f"http://a.example/copy{n}", html_pages[n < 3]) for n in range(100)
    ]
    expected += [expected[n < 3] for n in range(100)]
    rows.append((300, "http://b.example", html_pages[2]))
    expected.append((f" {generate_text(-2, 10)} ".join(articles[2]), 0))
    pages_df = create_small_dataframe(spark, rows, PAGE_SCHEMA)
    result_df = extract_main_text(pages_df, shard_pages=shard_pages, n_waves=n_waves)
    assert_rows(
        result_df, [(*row[:2], *extraction) for row, extraction in zip(rows, expected)]
    )


def test_handles_shards_with_no_long_substrings(spark):
    rows = [(n, "http://a.example", f"<p id={n}>{'word' * (n % 2)}") for n in range(12)]
    result_df = extract_main_text(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), shard_pages=1, n_waves=1
    )
    assert_rows(result_df, [(n, url, "word" * (n % 2), 0) for n, url, _ in rows])


def test_removes_inline_boilerplate_but_keeps_paragraphs_shared_by_few_pages():
    quote = generate_text(-1, 20)
    promo = generate_text(-2, 10)
    adverts = [generate_text(-3, 10), generate_text(-4, 10)]
    articles = [
        (generate_text(n, 30), quote if n < 3 else generate_text(n + 100, 20))
        for n in range(6)
    ]
    pages = [
        f"<article><p>{first}<div>{adverts[n % 2]}</div><p>{second}<p>{promo}"
        for n, (first, second) in enumerate(articles)
    ]
    assert [text for text, _ in extract_host_texts(pages, BoilerplateConfig())] == list(
        map(" ".join, articles)
    )


@pytest.mark.parametrize(
    ("tag", "others"), [("div", []), ("article", ["<article>another"])]
)
def test_keeps_article_duplicated_across_many_pages(tag, others):
    pages = [
        f"<nav>{n}</nav><{tag}><p>{generate_text(1, 30)}</{tag}>" for n in range(19)
    ]
    assert (
        extract_host_texts(pages + others, BoilerplateConfig())[:19]
        == [(generate_text(1, 30), 30)] * 19
    )


def test_handles_edge_case_pages(spark):
    text = generate_text(1, 20)
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "not a url", text),
        (None, None, f"<p>{text}"),
    ]
    rows += [(5, "http://a.example", text)] * 150 + [
        (6, "http://a.example/b", f"<p>{long_text}")
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_small_dataframe(spark, rows, PAGE_SCHEMA))
    )
    assert_rows(
        result_df, [(*row[:2], (row[2] or "").removeprefix("<p>"), 0) for row in rows]
    )


def test_sample_page_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page_id, url, page in fetch_rows(
        sample_dir, "SELECT page_id, url, html FROM pages"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, sample_dir).drop("n_shared_words"), expected)

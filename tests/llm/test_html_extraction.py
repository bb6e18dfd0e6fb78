"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    fit_token_weights,
    extract_main_text,
    sample_self_labelled_pages,
)

ARTICLE_HTML = (
    f"<h1>News</h1>\n<p>{generate_text(0)}<br>A&amp;B <b>bo</b>ld &lt;i&gt; 1 < 2<p>End"
)
EXPECTED_TEXT = f"News {generate_text(0)} A&B bold <i> 1 < 2 End"
NAV_LINKS_HTML = "<ul>" + '<li><a href="/a>b">Some page</a></li>' * 6 + "</ul>"
PAGES = {
    "landmarks": f"<title>T</title><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>F</footer>",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>(c) Us</div>",
    "unnamed notice and comments": (
        f"<div><p>{generate_text(1, 40)}</p></div><div>{ARTICLE_HTML}</div><div>"
        + "".join(
            f"<div><b>Reader</b><p>{generate_text(n, 30)}</p></div>" for n in range(8)
        )
    ),
    "classes": (
        f'<body class="has-sidebar"><div id=cookieNotice><p>{generate_text(1)}</div><div>{ARTICLE_HTML}</div>'
        f'<div class="col sidebar-left"><p>{generate_text(2)}</p></div>'
    ),
    "comments": (
        f"<MAIN><ARTICLE>{ARTICLE_HTML}</ARTICLE><section id='comments'>"
        f"<article><p>{generate_text(3, 500)}</p></article></section></MAIN>"
    ),
    "inserts": (
        '<article><div class="ad">Buy <div>now</div>!</div><!-- <p>old</p> -->'
        f'{ARTICLE_HTML}<script>s = "</article><p>x"</script><style>p{{}}</style>'
        "<form>Mail</form></article>"
    ),
    "all in a form": f"<form>Search{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article></form>",
    "own header": f"<article>{ARTICLE_HTML.replace('<h1>News</h1>', '<header><h1>News</h1></header>')}",
}


@pytest.fixture(scope="module")
def learned(spark, sample_data):
    return fit_token_weights(
        sample_self_labelled_pages(jobs.read_corpus_table(spark, sample_data, "pages"))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_each_layout(learned, name):
    assert TokenWeights().extract(PAGES[name]) == EXPECTED_TEXT
    assert learned.extract(PAGES[name]) == EXPECTED_TEXT


def test_fitted_weights_extract_content_without_markup_hints(spark):
    def make_labelled_page(seed):
        cells = [generate_text(seed + n, 2) for n in range(12)]
        table = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
        return (
            f"<table>{table}</table><div><p>{generate_text(seed, 30)}</p></div>",
            " ".join(cells),
        )

    labelled_df = spark.createDataFrame(
        [make_labelled_page(n) for n in range(60)], "html string, content string"
    )
    held_out_page, content = make_labelled_page(1000)
    assert (
        TokenWeights().extract(held_out_page)
        != content
        == fit_token_weights(labelled_df).extract(held_out_page)
    )


def test_page_texts_job_extracts_article_from_each_sample_page(spark, sample_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(jobs.read_corpus_table(spark, sample_data, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(jobs.page_texts(spark, sample_data)) == expected


def test_handles_empty_malformed_and_large_pages(spark):
    long_text = generate_text(0, 200_000)
    expected = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "just 😀 text": "just 😀 text",
        "<p>cut<a href='": "cut",
        "</div></p>x<!-- open": "x",
        "<div>" * 20_000 + "deep" + "<a b='" * 20_000: "deep",
        "<div>one</div><div>two</div>": "one",
        f"<article><p>{long_text}</p><p>last</p></article>": f"{long_text} last",
    }
    duplicate_id_rows = [(page_id, page) for page in expected for page_id in (1, None)]
    pages = create_corpus_df(spark, "pages", "page_id html", duplicate_id_rows)
    for df in (pages, pages.limit(0)):
        text_col = extract_main_text(
            df.html, fit_token_weights(sample_self_labelled_pages(df))
        )
        actual = df.select("html", text_col).collect()
        assert len(actual) == df.count() and all(
            expected[page] == text for page, text in actual
        )

"""Test article text extraction, using synthetic pages, comments and malformed HTML."""

import html
import math
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import main_text
from tallyfold.llm.main_text import (
    _extract_article_text,
    extract_main_text,
    html_extraction_query,
)
from tests.support import to_multiset, make_df, listed

LONG_PARAGRAPH = (
    "The river rose slowly through the night and by morning had covered the lower meadows. "
    * 3
)
ARTICLE_HTML = f"<p>{LONG_PARAGRAPH}</p><p>Yes.</p><h2>Later</h2><ul><li>Wet</li><li>Cold</li></ul><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{LONG_PARAGRAPH}Yes. Later Wet Cold {LONG_PARAGRAPH}".strip()
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ["Home", "News", "Sport"] * 3
)
COMMENT_TEXT = "I disagree with all of this, and here is why. " * 30

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header><h1>Flood</h1>"
        f"<p>By Ada</p></header>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside><footer>Tags</footer></article>"
        f"<section id='comments'><article><p>{COMMENT_TEXT}</p></article></section></main>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "class names": (
        f"<div class='page has-sidebar'><div id='cookieNotice'>{COMMENT_TEXT}</div><h1>Flood</h1>"
        f"<div class='body'>{ARTICLE_HTML}<div class='ad-slot'>{COMMENT_TEXT}</div></div>"
        f"<div class='comment-list'><p>{COMMENT_TEXT}</p></div></div>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "no hints at all": (
        f"<body><div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now</div><div><ul>{NAV_LINKS_HTML}</ul></div>"
        f"<div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div><div><b>All</b> <i>rights</i></div></body>",
        ARTICLE_TEXT,
    ),
    "no hints inside a wrapper": (
        f"<div><div><ul>{NAV_LINKS_HTML}</ul></div><div><p>Buy now</p></div><div>{ARTICLE_HTML}</div>"
        f"<div><ul>{NAV_LINKS_HTML}</ul><p>Imprint</p></div></div>",
        ARTICLE_TEXT,
    ),
    "unequal sections of the main part": (
        f"<nav>{NAV_LINKS_HTML}</nav><main><section>{ARTICLE_HTML * 10}</section><section>{ARTICLE_HTML}</section>"
        "<section><h2>Now</h2><p>Dry.</p></section></main>",
        " ".join([*[ARTICLE_TEXT] * 11, "Now Dry."]),
    ),
    "unequal boxes without hints": (
        f"<body><div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML * 10}</div><div>{ARTICLE_HTML}</div></body>",
        " ".join([ARTICLE_TEXT] * 11),
    ),
    "a table for layout": (
        f"<table><tr><td><a href=a>Home</a><br><a href=b>News</a><br>Since 1990<td>{ARTICLE_HTML}"
        "<tr><td><a href=c>Top</a></td><td>Imprint</td></table>",
        ARTICLE_TEXT,
    ),
    "a table of data": (
        f"<div><p>{LONG_PARAGRAPH}</p><table><tr><th>Day<td>Monday</table><p>{LONG_PARAGRAPH}</p></div>",
        f"{LONG_PARAGRAPH}Day Monday {LONG_PARAGRAPH}".strip(),
    ),
    "a form around the page": (
        f"<form><div class='sidebar-left'><main>{ARTICLE_HTML}</main></div></form>",
        ARTICLE_TEXT,
    ),
    "a form in the article": (
        f"<article>{ARTICLE_HTML}<form><label>{COMMENT_TEXT}</label><button>Go</button></form></article>",
        ARTICLE_TEXT,
    ),
    "a story beside a teaser": (
        f"<div>{ARTICLE_HTML}</div><article><h2><a href=x>Drought</a></h2><p>Read on.</p></article>",
        ARTICLE_TEXT,
    ),
    "an article that allows comments": (
        f"<nav>{NAV_LINKS_HTML}</nav><article class='post comments-open'>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "a wrapper named for its layout": (
        f"<p>Skip</p><div class='layout-sidebar-right'><div>{ARTICLE_HTML}</div>"
        f"<div class='sidebar'>{COMMENT_TEXT}</div></div>",
        ARTICLE_TEXT,
    ),
    "a page that is all misnamed": (
        f"<div class='sidebar'>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "the sections of a paper": (
        f"<article>{ARTICLE_HTML}<section id='related-work'><p>Others.</p></section>"
        f"<section id='discussion'><p>So.</p></section><div id='discussion'>{ARTICLE_HTML}</div>"
        "<div class='share-this-story'>Send it on</div></article>",
        f"{ARTICLE_TEXT} Others. So. {ARTICLE_TEXT}",
    ),
    "subheadings in headers": (
        f"<article><header><h1>Flood</h1><h2>Again</h2></header>{ARTICLE_HTML}"
        "<section><header><h3>Now</h3></header><p>Dry.</p></section></article>",
        f"Flood Again {ARTICLE_TEXT} Now Dry.",
    ),
    "a comment in code": (
        f"<div>{ARTICLE_HTML}<pre><code>x <span class='token comment'># why</span></code></pre></div>",
        f"{ARTICLE_TEXT} x # why",
    ),
    "unseen text": (
        "<title>T</title><style>p{}</style><script>x='</p><p>no'</script><article><!-- no -->"
        "<p>a<span hidden>no</span><span style='display: none'>no</span>b</p></article>",
        "ab",
    ),
    "references and white space": (
        "<article><p> caf&eacute;\n\t&amp;amp; <b>t</b>ea&#33;<br>&lt;b&gt; &#x10330;</article>",
        "café &amp; tea! <b> 𐌰",
    ),
    "unclosed and stray tags": (
        "<article></div><h1>A<p><b>b<p>c</i></p>d<![x[y]]>",
        "A b c d",
    ),
    "a link in a paragraph": (
        f"<article><p>{LONG_PARAGRAPH}</p><p><a href=x>Source</a></p><ul>{NAV_LINKS_HTML}</ul></article>",
        f"{LONG_PARAGRAPH}Source",
    ),
    "an endless reference": ("<p>a&#" + "9" * 5000 + ";", "a�"),
    "deep nesting": ("<div>" * 20_000 + "deep", "deep"),
    "a very long page": (
        f"<article>{ARTICLE_HTML * 4000}</article>",
        " ".join([ARTICLE_TEXT] * 4000),
    ),
    "plain text": ("just  words", "just words"),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{COMMENT_TEXT}</footer>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}
PAGE_SCHEMA = "url string, html string, text int, n_chars string"


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, 1, "mine") for name, (page, _) in PAGES.items()]
    return to_multiset(
        extract_main_text(
            make_df(spark, PAGE_SCHEMA, [*rows, *rows, (None, "x", None, None)])
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_each_duplicate_page(extracted, name):
    expected_text = PAGES[name][1]
    rows = [row for row in extracted.elements() if row[0] == name]
    assert rows == [(name, expected_text, len(expected_text))] * 2


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< > </ <! <? [ - & # ; = ' x p td a h1 main article".split())
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = _extract_article_text("".join(fragments), sigma=1.0)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "broken", ["<a ", "</a ", "<!-- >", "<a x='>", "<![x", "<?", "<", "&#"]
)
def test_parses_long_malformed_markup_within_time_limit(broken):
    start_time = time.process_time()
    assert _extract_article_text(ARTICLE_HTML + broken * 100_000, sigma=1.0).startswith(
        ARTICLE_TEXT
    )
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=12))
def test_smoothing_and_clustering_match_reference(numbers):
    def compute_gaussian_weights(center):
        offsets = (i - center for i in range(len(numbers)))
        return [
            math.exp(-offset * offset / 2) if abs(offset) <= 3 else 0
            for offset in offsets
        ]

    def sum_squared_errors(upper_mask):
        return (
            (values - np.where(upper_mask, values[upper_mask].mean(), 0)) ** 2
        ).sum()

    values = np.array(numbers, float)
    means = [
        np.average(values, weights=compute_gaussian_weights(center))
        for center in range(len(numbers))
    ]
    assert main_text._gaussian_smooth(values, 1.0) == pytest.approx(means)
    min_error = min(sum_squared_errors(values >= threshold) for threshold in numbers)
    assert sum_squared_errors(main_text._upper_cluster(values)) == pytest.approx(
        min_error
    )


def test_inverting_clusters_changes_extracted_sample_text(sample_dir, monkeypatch):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    texts = [_extract_article_text(page, 1.0) for page in pages]
    upper_cluster = main_text._upper_cluster
    monkeypatch.setattr(
        main_text, "_upper_cluster", lambda values: ~upper_cluster(values)
    )
    assert all(
        _extract_article_text(page, 1.0) != text for page, text in zip(pages, texts)
    )


def test_handles_empty_input(spark):
    assert listed(extract_main_text(make_df(spark, PAGE_SCHEMA, []))) == []


def test_query_matches_article_elements_of_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in listed(pq.read_table(f"{sample_dir}/pages.parquet")):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(html_extraction_query(spark, sample_dir)) == to_multiset(
        expected
    )

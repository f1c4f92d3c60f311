"""Extract article text from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Body text has many characters per tag, while menus and link lists have few. Per-line ratios are
Gaussian-smoothed, so that a short line scores closer to its neighbours, and split into a dense and
a sparse cluster. The page regions containing the dense lines are treated as the main content.
Tag and class names contribute only by down-weighting a line's character count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, make_valid_utf8

from tallyfold.llm.batches import map_slices
from tallyfold.llm.corpus import read_table
from tallyfold.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

_PAGE_LEVEL_TAGS = ("", "html", "body")
# Ratios are scaled to between 0 and 1, so that one huge paragraph does not make ordinary ones
# look sparse. This many characters per tag maps to a density of 0.5.
_HALF_DENSE = 20


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the article's ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, and whitespace runs and block breaks collapse to one
    space. ``sigma`` is the smoothing width in lines. Any region with a dense line counts as
    content, regardless of its relative size, and equal ratios fall in the same cluster.

    A null or empty page, or one without an article, produces empty text. Malformed markup is parsed
    on a best-effort basis, and runtime is linear in page length. Rows are processed independently,
    empty input produces empty output, and existing ``text`` and ``n_chars`` columns are replaced.
    """
    if sigma <= 0:
        raise ValueError("the smoothing needs a positive width")

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [_extract_article_text(html or "", sigma) for html in batch.to_pylist()]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn(
        "text", map_slices(extract_batch, make_valid_utf8("html"), "string")
    )
    return extracted.withColumn("n_chars", length("text").cast("long")).drop("html")


def html_extraction_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract plain article text from raw web pages."""
    return extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def _extract_article_text(html: str, sigma: float) -> str:
    lines, elements = parse_lines(html)
    char_counts = _count_weighted_characters(lines, elements)
    if not char_counts.any():
        return ""
    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    density = ratios / (ratios + _HALF_DENSE)
    dense_smoothed = _upper_cluster(_gaussian_smooth(density, sigma))
    dense_raw = _upper_cluster(density)
    # A line that is dense only after smoothing does not mark its region as content.
    seed_mask = (
        dense_smoothed & dense_raw if (dense_smoothed & dense_raw).any() else dense_raw
    )
    content = _find_content_elements(elements, compress(lines, seed_mask))

    keep_mask = [
        line.block in content and (is_dense or _is_prose(line))
        for line, is_dense in zip(lines, dense_smoothed & (char_counts > 0))
    ]
    # A headline often appears just outside the element that contains the article body.
    for index in reversed(range(len(lines) - 1)):
        block = lines[index].block
        is_headline = (
            block.tag in HEADING_TAGS and block.weight > 0 and not block.furniture
        )
        keep_mask[index] |= keep_mask[index + 1] and is_headline
    return " ".join(line.text for line in compress(lines, keep_mask))


def _count_weighted_characters(
    lines: Sequence[Line], elements: Sequence[Element]
) -> np.ndarray:
    """Count non-link characters per line, down-weighting likely boilerplate by tag or name."""
    char_counts = np.array([len(line.text) - line.linked_characters for line in lines])
    char_counts = char_counts * [not line.block.furniture for line in lines]
    weights = np.array([line.block.weight for line in lines])
    if (weighted := char_counts * weights).any():
        # Normalise by the top-scoring line's weight, so penalties shared with it cancel out.
        weighted = char_counts * np.minimum(weights / weights[weighted.argmax()], 1)
    if not any(element.tag in ("article", "main") for element in elements):
        # Fall back to unweighted counts if the name heuristics would discard the whole page.
        return weighted if weighted.any() else char_counts
    # The larger the share of text marked as main content, the more the rest is down-weighted.
    outside_main = np.array([not line.in_main for line in lines], bool)
    return (
        np.where(outside_main, weighted[outside_main].sum() / (weighted.sum() or 1), 1)
        * weighted
    )


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def _upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return the upper-cluster mask for the threshold that minimises within-cluster variance.

    The lower cluster is centred on zero, so a text-only page is not split in two.
    """
    sorted_values = np.sort(values)[::-1]
    explained_variance = np.cumsum(sorted_values) ** 2 / np.arange(1, len(values) + 1)
    return values >= sorted_values[explained_variance.argmax()]


def _find_content_elements(
    elements: Sequence[Element], seed_lines: Iterable[Line]
) -> set[Element]:
    """Return the regions containing ``seed_lines``, along with their descendants.

    An element weighted below its parent is included only if it also contains a seed line.
    """
    content, seed_ancestors = set(), set()
    for block in (line.block for line in seed_lines):
        # Top-level containers are independent of each other, so do not include their siblings.
        content.add(block if _is_page_container(block) else block.region)
        while block and block not in seed_ancestors:
            seed_ancestors.add(block)
            block = block.parent
    for element in elements[1:]:
        requires_seed = (
            _is_page_container(element) or element.weight < element.parent.weight
        )
        if element.parent in content and (
            element in seed_ancestors or not requires_seed
        ):
            content.add(element)
    return {element for element in content if not element.furniture}


def _is_page_container(element: Element) -> bool:
    return element.tag in ("div", "section") and element.region.tag in _PAGE_LEVEL_TAGS


def _is_prose(line: Line) -> bool:
    """Return whether a sparse line in a content region is prose rather than part of a link list."""
    is_paragraph = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    return 2 * line.linked_characters < len(line.text) or (
        is_paragraph and line.in_main
    )

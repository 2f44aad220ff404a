"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio, while boilerplate has a low one. Per-line ratios are
smoothed across neighbouring lines, then k-means clustering (k=2) sets the density threshold.
Regions containing dense lines are treated as content, and even their short lines are kept.

Markup is only used to weight the ratios. Lines with a class such as ``sidebar``, or outside the
container of the densest region, are down-weighted but can still be selected if the page has nothing
denser. Only standard boilerplate elements, such as ``nav`` and ``footer``, get zero weight.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length

from starsift.functions import ColumnOrName
from starsift.llm.html_layout import Layout, Region
from starsift.llm.html_lines import Line, read_lines
from starsift.llm.tasks import batched_arrow_column, sanitize_text

# The standard deviation of the Gaussian smoothing, in lines.
SMOOTHING_LINES = 1.0
# Cap on characters per tag. Lines above it are clearly prose, so extra length adds no density.
SATURATION_RATIO = 100
# Weights for link characters and for lines outside the container of the densest region.
LINK_WEIGHT = 0.1
UNFRAMED_WEIGHT = 0.25
# Score multiplier for regions that are marked as main content or follow a headline.
CONTENT_HINT_WEIGHT = 8

# Smoothing uses a half-line grid, where each region boundary adds one empty cell.
_KERNEL_RADIUS = math.ceil(6 * SMOOTHING_LINES)
_GAUSSIAN_WEIGHTS = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / 2 / SMOOTHING_LINES) ** 2
)
_KERNEL = 2 * _GAUSSIAN_WEIGHTS / _GAUSSIAN_WEIGHTS.sum()


class TagRatios:
    """Article extractor. Subclasses can override the ``smooth`` and ``cluster`` steps."""

    def smooth(self, ratios: np.ndarray, starts_region: np.ndarray) -> np.ndarray:
        """Return the Gaussian-smoothed log ratio of each line."""
        positions = 2 * np.arange(len(ratios)) + np.cumsum(starts_region)
        grid = np.zeros(positions[-1] + 1)
        grid[positions] = np.log1p(np.minimum(ratios, SATURATION_RATIO))
        return np.convolve(grid, _KERNEL)[positions + _KERNEL_RADIUS]

    def cluster(self, densities: np.ndarray) -> np.ndarray:
        """Split lines into two clusters and return a mask of the high-density one.

        The upper centroid is initialized to the maximum density. The lower centroid is fixed at
        zero to avoid splitting a page that contains only article text.
        """
        is_dense = densities == densities.max()
        while (
            (expanded := is_dense | (densities >= densities[is_dense].mean() / 2))
            != is_dense
        ).any():
            is_dense = expanded
        return is_dense

    def article_of(self, html: str) -> str:
        lines, elements = read_lines(html)
        if not lines or not (layout := Layout(lines, elements)).has_article():
            return ""
        starts_region = np.array(
            [False, *(a != b for a, b in pairwise(layout.regions))]
        )
        ratios = np.array(list(map(_text_to_tag_ratio, lines))) * (layout.weights > 0)
        smoothed = self.smooth(ratios, starts_region)
        is_peripheral = layout.beside_article()
        # Cap the density of surrounding text so comments cannot outrank a short <article>.
        max_density = np.where(
            is_peripheral, smoothed[layout.weights == 1].max(initial=0), np.inf
        )
        densities = np.minimum(smoothed, max_density) * layout.weights

        densest_region = _find_densest_region(
            layout, densities * (self.cluster(densities) & ~is_peripheral)
        )
        is_in_container = layout.frame_of(densest_region)
        is_dense = self.cluster(
            densities * np.where(is_in_container, 1, UNFRAMED_WEIGHT)
        )
        is_content = _select_content_lines(
            layout, is_dense, is_plain=is_in_container & (layout.weights == 1)
        )
        return "\n".join(lines[idx].text for idx in np.flatnonzero(is_content).tolist())

    def main_text(self, html: ColumnOrName) -> Column:
        """Extract article text, one block per line. Null or article-free pages yield ``""``."""

        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.article_of(page) for page in pages.to_pylist()], pa.string()
            )

        return batched_arrow_column(extract, "string", sanitize_text(html))

    def extract_pages(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the extracted ``text`` and its length ``n_chars`` per row.

        Reads only ``page_id``, ``url`` and ``html``. Rows are not deduplicated by id, and empty
        input yields empty output. There is no limit on page length or nesting depth, and malformed
        markup is parsed on a best-effort basis. Density ties go to the earlier region.
        """
        extracted_df = pages.select(
            "page_id", "url", self.main_text("html").alias("text")
        )
        return extracted_df.withColumn("n_chars", char_length("text").cast("bigint"))


def _text_to_tag_ratio(line: Line) -> float:
    return (len(line.text) - (1 - LINK_WEIGHT) * line.link_chars) / max(line.tags, 1)


def _find_densest_region(layout: Layout, densities: np.ndarray) -> Region:
    scores = Counter()
    headline_regions = set()
    follows_headline = False
    weights = (
        densities * layout.weights * np.where(layout.is_in_main, CONTENT_HINT_WEIGHT, 1)
    )
    for idx, (line, region) in enumerate(zip(layout.lines, layout.regions)):
        scores[region] += weights[idx] * len(line.text)
        if line.is_headline:
            follows_headline = layout.weights[idx] == 1
        elif follows_headline and weights[idx]:
            headline_regions.add(region)
            follows_headline = False
    return max(
        scores,
        key=lambda region: scores[region]
        * CONTENT_HINT_WEIGHT ** (region in headline_regions),
    )


def _select_content_lines(
    layout: Layout, is_dense: np.ndarray, is_plain: np.ndarray
) -> np.ndarray:
    """Return a mask of dense regions, plain lines between them, headings and bare paragraphs."""
    dense_regions = {layout.regions[idx] for idx in np.flatnonzero(is_dense).tolist()}
    is_content = is_dense | (
        ~layout.is_minor & [region in dense_regions for region in layout.regions]
    )
    is_content |= is_plain & layout.is_bare_paragraph
    is_heading = layout.is_heading
    span = slice(
        (is_content | (is_plain & is_heading)).argmax(), np.flatnonzero(is_content)[-1]
    )
    is_content[span] |= is_plain[span]
    # Drop a trailing heading if the rest of its section was excluded.
    last_idx = span.stop
    if span.start < last_idx and is_heading[last_idx]:
        is_content[last_idx] = (
            layout.lines[last_idx].block.parent.end_line == last_idx + 1
        )
    return is_content

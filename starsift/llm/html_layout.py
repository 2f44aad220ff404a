"""Group a page's lines into regions and weight them based on the markup."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

from starsift.llm.html_lines import CONTAINER_TAGS, HEADING_TAGS, Element, Line

# Weight applied to a line's ratio when its markup suggests boilerplate.
BOILERPLATE_HINT_WEIGHT = 0.15

# Lines with a higher fraction of link characters are classified as navigation rather than prose.
_MAX_LINK_DENSITY = 0.75
# Tag count of a single-link line: the previous end tag, its own start tag, <a> and </a>.
_MAX_SINGLE_LINK_TAGS = 4
# A headline separated from the article by more navigation lines is treated as the site name.
_MAX_HEADLINE_GAP = 2
# Longer lines in an article header are treated as the lead paragraph rather than a byline.
_MAX_BYLINE_CHARS = 80
_ROOT_TAGS = ("", "html", "body")
_INSETS = ("pre", "blockquote", "figure")
_TABLE_HEADS = ("th", "caption")


class Region(NamedTuple):
    """The lines directly inside the ``holder`` element, or in its children of a given ``kind``."""

    holder: Element
    kind: str | None = None


class Layout:
    """Per-line regions, weights and flags for minor content such as bylines and navigation."""

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines = lines
        self.is_headline = np.array([line.is_headline for line in lines])
        self.is_heading = self.is_headline | [
            line.block.tag in HEADING_TAGS for line in lines
        ]
        articles = [
            e for e in elements if e.tag == "article" and e.first_line < e.end_line
        ]
        self._is_signpost = self._find_signposts(articles)
        self._chars = [
            0,
            *accumulate(len(line.text) - line.link_chars for line in lines),
        ]
        self._headlines = [0, *accumulate(self.is_headline.tolist())]
        self._signposts = [0, *accumulate(self._is_signpost.tolist())]
        self._article = next(filter(self._has_headline, articles), None)

        root = elements[0]
        comment_candidates = set(filter(self._is_signed, elements[1:]))
        comment_counts = Counter(map(_get_sibling_region, comment_candidates))
        self._kinds = Counter(_get_sibling_region(e) for e in elements if e.classes)
        element_weights = {root: 1.0}
        element_regions = {root: Region(root)}
        self._main = {root: None}
        headers: dict[Element, Element] = {}
        for element in elements[1:]:
            parent = element.parent
            is_reply = (
                element in comment_candidates
                and comment_counts[_get_sibling_region(element)] > 1
            )
            own_weight = self._own_weight(element, is_reply)
            element_weights[element] = min(element_weights[parent], own_weight)
            ancestor = self._around(element) if element_weights[parent] == 1 else parent
            element_regions[element] = (
                self._own_region(element, own_weight < 1) or element_regions[ancestor]
            )
            self._main[element] = element if element.is_main else self._main[parent]
            if element.is_header or parent in headers:
                headers[element] = headers.get(parent, element)

        self.regions = [element_regions[line.block] for line in lines]
        self.is_in_main = np.array(
            [self._main[line.block] is not None for line in lines]
        )
        self.weights = np.array([element_weights[line.block] for line in lines])
        is_byline = [self._is_byline(line, headers.get(line.block)) for line in lines]
        self.is_minor = self._is_signpost | is_byline
        self.weights[self.is_minor] *= BOILERPLATE_HINT_WEIGHT
        self.is_bare_paragraph = self._find_bare_paragraphs(elements)

    def has_article(self) -> bool:
        """Return whether the page has content beyond menus and single-line boilerplate notices."""
        prose_indices = np.flatnonzero((self.weights > 0) & ~self.is_minor).tolist()
        return (self.weights == 1).any() or len(
            {self.regions[idx] for idx in prose_indices}
        ) < len(prose_indices)

    def beside_article(self) -> np.ndarray:
        """Return a mask of down-weighted lines outside a full-weight ``article`` with a headline."""
        is_inside = np.zeros(len(self.lines), bool)
        if self._article:
            is_inside[self._article.first_line : self._article.end_line] = True
        return (self.weights < 1) & ~is_inside & (self.weights[is_inside] == 1).any()

    def headline_of(self, region: Region) -> int | None:
        """Return the line index of the last headline introducing the text of ``region``, if any."""
        region_indices = (
            idx for idx, line_region in enumerate(self.regions) if line_region == region
        )
        start = next(
            (idx for idx in region_indices if not self.is_headline[idx]),
            len(self.lines),
        )
        for idx in np.flatnonzero((self.is_headline & (self.weights == 1))[:start])[
            -1:
        ]:
            all_in_main = self.is_in_main[idx : start + 1].all()
            if (
                all_in_main
                or self._signposts[start] - self._signposts[idx] <= _MAX_HEADLINE_GAP
            ):
                return idx
        return None

    def frame_of(self, region: Region) -> np.ndarray:
        """Return a mask of the lines in the container enclosing ``region`` and its headline.

        The container expands until it would include another menu or headline, or the whole page.
        """
        container = region.holder
        headline_idx = self.headline_of(region)
        if (main := self._main[container]) and main.tag == "article":
            container = main
        while (
            headline_idx is not None
            and not container.first_line <= headline_idx < container.end_line
        ):
            container = container.parent
        while self._may_widen(container):
            container = container.parent

        is_in_container = np.array(
            [line_region == region for line_region in self.regions]
        )
        if container.tag not in _ROOT_TAGS:
            is_in_container[container.first_line : container.end_line] = True
        elif headline_idx is not None:
            region_indices = np.flatnonzero(is_in_container)
            is_in_container[headline_idx : max(region_indices[0], headline_idx + 1)] = (
                True
            )
            is_in_container[
                region_indices[-1] : self._end_of_prose(region_indices[-1] + 1)
            ] = True
        return is_in_container

    def _may_widen(self, container: Element) -> bool:
        if (
            container.is_main
            or container.tag in _ROOT_TAGS
            or container.parent.tag in _ROOT_TAGS
        ):
            return False
        prefix_sums = self._signposts, self._headlines
        container_counts, parent_counts = (
            [
                counts[element.end_line] - counts[element.first_line]
                for counts in prefix_sums
            ]
            for element in (container, container.parent)
        )
        return container_counts == parent_counts

    def _end_of_prose(self, start: int) -> int:
        """Return the end index of the run of multi-line, navigation-free regions at ``start``."""
        for _, run in groupby(self.regions[start:]):
            end = start + len(list(run))
            if end - start < 2 or self._signposts[end] > self._signposts[start]:
                break
            start = end
        return start

    def _find_signposts(self, articles: list[Element]) -> np.ndarray:
        is_prose = self.is_headline | [
            line.link_chars <= _MAX_LINK_DENSITY * len(line.text) for line in self.lines
        ]
        # Treat a single link between two prose lines as prose.
        is_single_link = np.array(list(map(_may_be_single_link, self.lines)))
        is_prose[1:-1] |= is_single_link[1:-1] & is_prose[:-2] & is_prose[2:]
        # On a single-article page, a linked title is a permalink rather than navigation.
        if len(articles) == 1:
            title_idx = articles[0].first_line
            is_prose[title_idx] |= self.is_heading[title_idx]
        return ~is_prose

    def _find_bare_paragraphs(self, elements: list[Element]) -> np.ndarray:
        """Return a mask of the ``article`` lines whose container has only ``p`` tags."""
        mixed_parents = {element.parent for element in elements if element.tag != "p"}

        def is_bare_paragraph(block: Element) -> bool:
            has_only_paragraphs = block.tag == "p" and mixed_parents.isdisjoint(
                (block, block.parent)
            )
            return has_only_paragraphs and self._is_in_article(block)

        return np.array([is_bare_paragraph(line.block) for line in self.lines])

    def _is_byline(self, line: Line, header: Element | None) -> bool:
        """Return whether a header line is metadata, such as a byline.

        Headlines never are. Headings and the lead are also exempt in a header within the content.
        """
        if header is None or line.is_headline:
            return False
        if self._main[header] is None and not self._headlines[header.first_line]:
            return True
        return (
            line.block.tag not in HEADING_TAGS and len(line.text) <= _MAX_BYLINE_CHARS
        )

    def _is_in_article(self, element: Element) -> bool:
        main = self._main[element.parent]
        return main is not None and main.tag == "article"

    def _is_signed(self, element: Element) -> bool:
        """Return whether a container resembles a comment: an author link followed by prose."""
        has_prose = self._chars[element.end_line] > self._chars[element.first_line]
        return (
            has_prose
            and element.tag in CONTAINER_TAGS
            and self._is_signpost[element.first_line]
        )

    def _own_weight(self, element: Element, is_reply: bool) -> float:
        is_nested = element.tag == "article" and self._is_in_article(element)
        if element.is_header and element.parent.tag in _ROOT_TAGS:
            return 0.0 if element.tag == "header" else BOILERPLATE_HINT_WEIGHT
        if element.is_furniture:
            if self._holds_article(element, lines_before=0):
                return 1.0
            return (
                BOILERPLATE_HINT_WEIGHT
                if element.tag == "form" and self._has_most_text(element)
                else 0.0
            )
        if element.is_hinted or is_reply or is_nested:
            return (
                1.0
                if self._holds_article(element, lines_before=1)
                else BOILERPLATE_HINT_WEIGHT
            )
        return 1.0

    def _holds_article(self, element: Element, lines_before: int) -> bool:
        """Return whether ``element`` has a headline and most of the page's text.

        This detects content mislabelled as boilerplate, such as a page-wide form. If an ``article``
        element has a headline, all other headlines are ignored.
        """
        first = max(element.first_line - lines_before, 0)
        last = element.end_line - 1
        headline_range = range(self._headlines[first], self._headlines[last])
        if article := self._article:
            is_after_article = element.first_line >= article.end_line
            if (
                is_after_article
                or self._headlines[article.first_line] not in headline_range
            ):
                return False
        return self._has_most_text(element) and bool(headline_range)

    def _has_most_text(self, element: Element) -> bool:
        n_chars = self._chars[element.end_line] - self._chars[element.first_line]
        return 2 * n_chars > self._chars[-1]

    def _own_region(self, element: Element, is_downweighted: bool) -> Region | None:
        """Return the element's region, or None if it inherits one.

        Siblings share a region if they have the same class, act as paragraphs or share a headline.
        """
        is_single_line = element.end_line - element.first_line < 2
        if is_downweighted or element.is_header or element.is_main:
            return Region(element)
        if element.tag not in CONTAINER_TAGS or (
            element.tag == "td" and is_single_line
        ):
            return None
        is_unique = self._kinds[_get_sibling_region(element)] < 2
        if element.tag != "div" or (is_unique and self._has_headline(element)):
            return Region(element)
        if is_single_line and not element.classes:
            return Region(element.parent, "paragraphs")
        groups_with_siblings = element.classes or self._has_headline(element.parent)
        return _get_sibling_region(element) if groups_with_siblings else Region(element)

    def _around(self, element: Element) -> Element:
        """Return the parent, skipping divs that only wrap a figure, quote, code or data table."""
        ancestor = element.parent
        span = (element.first_line, element.end_line)
        if ancestor.tag != "div" or element.tag == "div" or span[0] == span[1]:
            return ancestor
        if element.tag in _INSETS or self.lines[span[0]].block.tag in _TABLE_HEADS:
            while ancestor.tag == "div" and span == (
                ancestor.first_line,
                ancestor.end_line,
            ):
                ancestor = ancestor.parent
        return ancestor

    def _has_headline(self, element: Element) -> bool:
        return self._headlines[element.end_line] > self._headlines[element.first_line]


def _may_be_single_link(line: Line) -> bool:
    tag = line.block.tag
    return tag in HEADING_TAGS or (
        line.tags <= _MAX_SINGLE_LINK_TAGS and tag not in CONTAINER_TAGS
    )


def _get_sibling_region(element: Element) -> Region:
    return Region(element.parent, f"{element.tag}.{element.classes}")

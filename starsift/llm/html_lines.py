"""Parse HTML into text lines with tag counts in a single pass."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object audio video select textarea "
    "button datalist".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Container tags define page regions; other block tags only contain or arrange lines.
CONTAINER_TAGS = frozenset(
    "html body main article div td center header footer nav aside form".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "p section blockquote pre ul ol li dl dt dd table thead tbody tfoot tr th caption figure "
        "figcaption address details summary fieldset legend menu dialog br hr".split()
    )
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "main": ({"header", "nav"}, set()),
}

# Standard HTML tags and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alertdialog "
    "alert".split()
)
# Class and id keywords that suggest boilerplate. Only the last word is checked, so "share-price"
# does not match. Generic container words are skipped, so "share-bar" does.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion "
    "banner nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager masthead "
    "footer foot copyright legal sidebar side aside rail widget related recommended trending "
    "popular share sharing social cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe signup login comment comments commentlist reply replies respond "
    "responses disqus".split()
)
_CONTAINER_WORDS = frozenset(
    "area articles bar block body bottom box buttons card container content form icons inner item "
    "items links list panel posts section slot stories text thread top unit wrap wrapper".split()
)
# Class prefixes that suggest boilerplate regardless of what follows, e.g. "ad-leaderboard".
_BOILERPLATE_PREFIXES = frozenset(
    "ad ads advert advertisement sponsored promo cookie newsletter".split()
)
# Names such as "has-sidebar" or "tag-social" describe the page rather than the element.
_QUALIFIER_WORDS = frozenset("has with no without and tag category".split())
_NON_BOILERPLATE_TAGS = HEADING_TAGS | {"html", "body", "main"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile("<[a-zA-Z/!?]")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``first_line`` to ``end_line`` (exclusive).

    ``is_furniture`` marks boilerplate declared by tag or ARIA role. ``is_hinted`` marks likely
    boilerplate inferred from the class or id.
    """

    tag: str
    parent: Element | None = None
    first_line: int = 0
    end_line: int = 0
    depth: int = 0
    block_depth: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_hinted: bool = False
    is_header: bool = False
    is_main: bool = False
    is_unseen: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its link character count and the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element
    is_headline: bool


class _LineReader(HTMLParser):
    """Parser that collects lines and elements, indexing open elements by tag for O(1) lookup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._path = self.elements.copy()
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0
        self._block: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
            if (
                tag != "br"
                and self._path[self._nearest("p")].is_unseen == self._path[-1].is_unseen
            ):
                self._close(self._nearest("p"))
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                self._nearest(*tags) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            self._close(close_depth, scope_depth)
        elif tag == "a":
            self._close(self._nearest("a"), self._path[-1].block_depth)
        if tag not in _VOID_TAGS:
            self._open(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        can_close_blocks = _is_block(tag) or tag in _INVISIBLE_TAGS
        self._close(
            self._nearest(tag), 0 if can_close_blocks else self._path[-1].block_depth
        )

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if self._block is None and data.strip():
                self._block = self._path[element.block_depth]
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def finish(self) -> None:
        # Skip close() if an unterminated tag or comment is buffered, as it would be emitted as text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_line()
        for element in self._path:
            element.end_line = len(self.lines)

    def _open(self, tag: str, attrs: Iterable[tuple[str, str | None]]) -> None:
        parent, depth = self._path[-1], len(self._path)
        element = Element(tag, parent, len(self.lines), depth=depth)
        element.block_depth = depth if _is_block(tag) else parent.block_depth
        element.is_unseen = parent.is_unseen or tag in _INVISIBLE_TAGS
        element.is_link = parent.is_link
        element.is_furniture = tag in _BOILERPLATE_TAGS
        element.is_header = tag == "header"
        element.is_main = tag in ("main", "article")
        if attrs:
            _apply_attributes(element, {name: value or "" for name, value in attrs})
        self._depths[tag].append(depth)
        self._path.append(element)
        self.elements.append(element)

    def _nearest(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, depth: int, scope_depth: int = 0) -> None:
        """Close the element at ``depth`` and its descendants if it is deeper than ``scope_depth``."""
        while scope_depth < depth < len(self._path):
            element = self._path.pop()
            element.end_line = len(self.lines)
            self._depths[element.tag].pop()

    def _end_line(self) -> None:
        if self._block:
            text = " ".join("".join(self._pieces).split())
            is_headline = bool(self._depths["h1"])
            self.lines.append(
                Line(text, self._link_chars, self._tags, self._block, is_headline)
            )
            self._tags = 0
        self._pieces, self._link_chars, self._block = [], 0, None


def _is_block(tag: str) -> bool:
    """Return whether ``tag`` is a block. Custom elements count, but their tags do not end lines."""
    return tag in _BLOCK_TAGS or "-" in tag


def _apply_attributes(element: Element, attributes: dict[str, str]) -> None:
    element.classes, role = attributes.get("class", ""), attributes.get("role")
    if element.tag == "a" and "href" in attributes:
        is_heading_anchor = element.parent.tag in HEADING_TAGS and attributes[
            "href"
        ].startswith("#")
        element.is_link |= not is_heading_anchor
    element.is_main |= role == "main" or attributes.get("itemprop") == "articleBody"
    if element.tag not in _NON_BOILERPLATE_TAGS:
        keywords = _extract_keywords(
            element.classes, _BOILERPLATE_PREFIXES
        ) | _extract_keywords(attributes.get("id", ""))
        element.is_furniture |= role in _BOILERPLATE_ROLES
        element.is_hinted = not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        element.is_header |= element.tag == "div" and not keywords.isdisjoint(
            ("header", "head")
        )
        # Treat inline boilerplate as link text: it stays in the sentence but lowers the line's ratio.
        element.is_link |= element.is_hinted and not _is_block(element.tag)
        hidden_style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        element.is_unseen |= "hidden" in attributes or hidden_style_match is not None


@lru_cache(maxsize=4096)
def _extract_keywords(
    names: str, openings: frozenset[str] = frozenset()
) -> frozenset[str]:
    keywords = set()
    for name in names.split():
        words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
        if _QUALIFIER_WORDS.isdisjoint(words):
            keywords.update(
                [word for word in words if word not in _CONTAINER_WORDS][-1:]
            )
            keywords.update(openings.intersection(words[:1]))
    return frozenset(keywords)


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order, starting with the root."""
    reader = _LineReader()
    # Escape marked sections: older parsers fail on unknown ones, whereas browsers skip them.
    reader.feed(html.replace("<![", "<!_["))
    reader.finish()
    return reader.lines, reader.elements

"""Converts standard library HTML parser events into text lines annotated with markup metadata."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that end a line.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "article aside body br center dialog div fieldset footer form header hr html main menu nav "
    "section".split()
)
_SECTION_TAGS = frozenset(["article", "main", "section"])
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements without content, and elements whose content is not visible page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo recommended related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Words that indicate boilerplate on some pages and article content on others.
_AMBIGUOUS_WORDS = frozenset(["discussion", "feedback", "responses"])
# Words that only describe position or layout and do not affect how a name is classified.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container form global inline inner item left "
    "links list main page panel posts primary reader right section site slot stories text thread "
    "top unit user wrap wrapper".split()
)
# The weight of text under a name that only partly matches boilerplate, e.g. "layout-sidebar-right".
_SUSPECTED_BOILERPLATE_WEIGHT = 0.2
# Class names such as "has-sidebar" or "tag-cookies" describe an article rather than boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:\w+-)?(?:has|with|without|no|tag|category)[-_]"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_FEED_CHARACTERS = 1 << 20


@dataclass(eq=False)
class Element:
    """An HTML element and the content ``region`` it belongs to.

    ``furniture`` flags definite boilerplate, based on tags. ``weight`` is a heuristic content score
    from 0 to 1, based on class, role and id. These are ignored on elements that wrap the article.
    """

    tag: str
    parent: Element | None = None
    unseen: bool = False
    furniture: bool = False
    weight: float = 1.0
    wraps_article: bool = False
    block: Element | None = None
    region: Element | None = None


@dataclass(frozen=True)
class Line:
    """The text between two block boundaries, with the number of ``tags`` since the previous line."""

    text: str
    linked_characters: int
    tags: int
    block: Element
    in_main: bool


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse HTML into non-empty lines and all elements, in document order. Accepts any string."""
    # Python rejects integers with thousands of digits; eight already exceed every code point.
    html = _LONG_CHARREF_PATTERN.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    parser, start = _LineParser(), 0
    while start < len(html):
        # The parser rescans an incomplete tag on every feed, so grow the chunk with its buffer.
        end = start + max(_FEED_CHARACTERS, len(parser.rawdata))
        parser.feed(html[start:end])
        start = end
    # As in a browser, an unterminated tag or comment consumes the rest of the page. Closing the
    # parser would instead rescan the remaining input from each "<" in it.
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_line()
    for element in parser.elements[1:]:
        is_headline = element.tag in HEADING_TAGS and element.parent.tag == "header"
        is_section_heading = (
            is_headline
            and {element.region.tag, element.parent.parent.tag} & _SECTION_TAGS
        )
        ancestor = element.parent.parent if is_section_heading else element.parent
        element.furniture |= ancestor.furniture
        element.weight = ancestor.weight * (
            1 if element.wraps_article else element.weight
        )
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.current.block = self.current.region = self.current
        self.elements = [self.current]
        self.lines = []
        self.open_tags = Counter()
        self.fragments = []
        self.linked_characters = 0
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self.current.unseen:
            self.end_line()
            while tag != "br" and self.current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self.current.block.tag)
        self.tags += 1
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCK_TAGS and not self.current.unseen:
            self.end_line()
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.fragments.append(data)
            self.linked_characters += len(data.strip()) if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self.fragments).split()):
            in_main = bool(self.open_tags["article"] or self.open_tags["main"])
            linked_characters = min(self.linked_characters, len(text))
            self.lines.append(
                Line(text, linked_characters, self.tags, self.current.block, in_main)
            )
            self.tags = 0
        self.fragments, self.linked_characters = [], 0

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.current
        in_article = self.open_tags["article"]
        element = Element(
            tag, parent, parent.unseen or tag in _SKIPPED_TAGS, tag in _BOILERPLATE_TAGS
        )
        if attributes and tag not in ("html", "body"):
            in_code = self.open_tags["pre"] or self.open_tags["code"]
            element.weight = (
                1 if in_code else _compute_attribute_weight(tag, attributes)
            )
            element.unseen |= _is_hidden(attributes) or not (
                element.weight or tag in _BLOCK_TAGS
            )
        element.weight *= tag != "form"
        element.block = element if tag in _BLOCK_TAGS else parent.block
        # An <article> forms one region, as does the rest of <main>. Elsewhere, a block shares a
        # region with its siblings.
        in_content = in_article or (self.open_tags["main"] and tag != "article")
        if (
            in_content
            or tag not in _BLOCK_TAGS
            or parent.block.tag in _PROSE_TAGS - {"td"}
        ):
            element.region = parent.region
        else:
            element.region = element if tag in ("article", "main") else parent.block
        if tag == "main" or tag == "h1" and (in_article or self.open_tags["form"]):
            wrapper = element
            while wrapper and not wrapper.wraps_article:
                wrapper.wraps_article, wrapper = True, wrapper.parent
        self.current = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            closed = self.current
            if closed.tag in _BLOCK_TAGS and not closed.unseen:
                self.end_line()
            self.current = closed.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return


def _compute_attribute_weight(tag: str, attributes: dict[str, str | None]) -> float:
    """Score class, role and id: 0 for clear boilerplate, a low weight if suspected, otherwise 1."""
    # Heading and section ids are usually generated from their text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    weight = 1.0
    for name in " ".join(filter(None, map(attributes.get, keys))).split():
        words = (
            set()
            if _MODIFIER_CLASS_PATTERN.match(name)
            else set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
        )
        if (
            words & _BOILERPLATE_WORDS
            and not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        ):
            return 0.0
        if tag != "section" and (
            words & _BOILERPLATE_WORDS or words & _AMBIGUOUS_WORDS
        ):
            weight = _SUSPECTED_BOILERPLATE_WEIGHT
    return weight


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
